WITH contributions AS (
    SELECT seq, c.feature, c.category, sum(weight) AS contribution
    FROM $scoring_categories c
    JOIN scorecard w ON w.feature = c.feature AND w.category IS NOT DISTINCT FROM c.category
    WHERE isfinite(weight)
    GROUP BY ALL
)
SELECT seq,
       row_number() OVER (PARTITION BY seq ORDER BY abs(contribution) DESC, feature)::INT
           AS reason_no,
       feature, category, contribution
FROM contributions
WHERE contribution <> 0
QUALIFY reason_no <= 3
