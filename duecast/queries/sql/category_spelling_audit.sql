WITH counts AS (
    SELECT feature, category, count(*) AS n_rows
    FROM (
        SELECT feature, category
        FROM $clean_outcomes UNPIVOT (category FOR feature IN (product, division, segment))
        UNION ALL
        SELECT feature, category
        FROM $active_payments UNPIVOT (category FOR feature IN (bank_adjustment))
        UNION ALL
        SELECT feature, category
        FROM customer_profiles
        UNPIVOT (category FOR feature IN (customer_type, party_status, subsegment, office_region))
    )
    GROUP BY ALL
)
SELECT *, first_value(category) OVER alike AS usual_spelling,
       first_value(n_rows) OVER alike AS usual_rows
FROM counts
WINDOW alike AS (
    PARTITION BY feature, trim(regexp_replace(strip_accents(upper(category)), '\s+', ' ', 'g'))
    ORDER BY n_rows DESC, category)
QUALIFY category <> usual_spelling
