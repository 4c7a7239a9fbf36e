SELECT least(floor(probability * 10), 9)::INT * 10 AS from_pct, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg(label) AS acceptance_rate,
       avg((probability - label) * (probability - label)) AS brier_score
FROM $scored_training_rows
GROUP BY ALL
