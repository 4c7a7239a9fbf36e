WITH sweep AS (
    SELECT pct::INT AS threshold_pct,
           count(*) FILTER (probability > pct / 100 AND label = 1) AS tp,
           count(*) FILTER (probability > pct / 100 AND label = 0) AS fp,
           count(*) FILTER (probability <= pct / 100 AND label = 1) AS fn,
           count(*) FILTER (probability <= pct / 100 AND label = 0) AS tn,
           if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1
    FROM range(1, 100) thresholds(pct) LEFT JOIN $scored_training_rows ON true
    GROUP BY pct
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM sweep
