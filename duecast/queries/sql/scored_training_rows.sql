-- Shared step: the scorecard applied to every labelled training row.
WITH weights AS (
    SELECT * FROM scorecard WHERE isfinite(weight)
), logits AS (
    SELECT seq, label, max(c.category) FILTER (c.feature = 'segment') AS segment,
           coalesce(sum(weight), 0)
               + (SELECT coalesce(sum(weight), 0) FROM weights WHERE feature = 'intercept') AS logit
    FROM $training_categories c
    LEFT JOIN weights w ON w.feature = c.feature AND w.category IS NOT DISTINCT FROM c.category
    GROUP BY seq, label
)
SELECT *, 1 / (1 + exp(-logit)) AS probability FROM logits
