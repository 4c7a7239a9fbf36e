WITH weights AS (
    SELECT * FROM scorecard WHERE isfinite(weight)
), logits AS (
    SELECT seq, id,
           coalesce(sum(weight), 0)
               + (SELECT coalesce(sum(weight), 0) FROM weights WHERE feature = 'intercept') AS logit
    FROM $scoring_categories c
    LEFT JOIN weights w ON w.feature = c.feature AND w.category IS NOT DISTINCT FROM c.category
    GROUP BY seq, id
)
SELECT *, 1 / (1 + exp(-logit)) AS probability, (logit > 0)::INT AS prediction FROM logits
