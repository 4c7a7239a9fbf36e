WITH counts AS (
    SELECT feature, category, count(label) AS train_rows, count(id) AS scoring_rows
    FROM (FROM $training_categories UNION ALL BY NAME FROM $scoring_categories)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(train_rows) OVER categories AS n_train,
           sum(scoring_rows) OVER categories AS n_scoring,
           greatest(train_rows / n_train, 0.0001) AS t,
           greatest(scoring_rows / n_scoring, 0.0001) AS s
    FROM counts
    WINDOW categories AS (PARTITION BY feature)
)
SELECT feature, category, train_rows, scoring_rows, train_rows = 0 AS is_unseen,
       sum(if(n_train > 0 AND n_scoring > 0, (s - t) * ln(s / t), NULL))
           OVER (PARTITION BY feature) AS stability_index
FROM shares
