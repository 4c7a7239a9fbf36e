WITH numbers AS (
    SELECT table_name, column_name, if(isfinite(text::DOUBLE), text::DOUBLE, NULL) AS x
    FROM $table_cells
    WHERE kind <> 'VARCHAR'
)
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers
GROUP BY ALL
