WITH counts AS (
    SELECT feature, category, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive
    FROM $training_categories
    GROUP BY ALL
), shares AS (
    SELECT *, (n_positive + 0.5)::DOUBLE / sum(n_positive + 0.5) OVER categories AS p,
           (n_rows - n_positive + 0.5)::DOUBLE / sum(n_rows - n_positive + 0.5) OVER categories AS q
    FROM counts
    WINDOW categories AS (PARTITION BY feature)
)
SELECT feature, category, n_rows, n_positive, n_positive / n_rows AS acceptance_rate,
       ln(p / q) AS evidence,
       sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS information_value
FROM shares
