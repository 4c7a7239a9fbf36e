WITH cells AS (
    SELECT *, text IS NULL OR (kind = 'DOUBLE' AND text LIKE '%nan') AS is_missing
    FROM $table_cells
), counts AS (
    SELECT table_name, 'raw' AS stage, column_name, count(*) FILTER (is_missing) AS n_missing
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, 'cleaned', column_name,
           count(*) FILTER (is_missing AND seq IN (SELECT seq FROM $active_payments))
    FROM cells WHERE table_name = 'loan_payments' GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, 'cleaned', column_name,
           count(*) FILTER (is_missing AND seq IN (SELECT seq FROM $complete_outcomes)
                            AND column_name NOT IN ('month_paid_pct', 'n_agreements', 'n_actions'))
    FROM cells WHERE table_name = 'loan_outcomes' GROUP BY table_name, column_name
)
SELECT *, row_number() OVER (
              PARTITION BY table_name, stage ORDER BY n_missing DESC, column_name)::INT AS rank_no
FROM counts
