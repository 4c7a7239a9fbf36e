WITH records AS (
    SELECT table_name,
           list(text ORDER BY column_name) FILTER (column_name IN (
               'customer_id', 'obligation_id', 'period', 'cutoff', 'score_cutoff',
               'ingestion_year', 'ingestion_month', 'ingestion_day')) AS record_key,
           list(if(kind = 'DOUBLE', (nullif(text::DOUBLE, 'NaN') + 0)::VARCHAR, text)
                ORDER BY column_name) AS content
    FROM $table_cells
    GROUP BY table_name, seq
), per_key AS (
    SELECT table_name, count(*) AS n, count(DISTINCT content) AS n_versions
    FROM records
    GROUP BY table_name, record_key
)
SELECT table_name, sum(n)::BIGINT AS n_rows, sum(n - n_versions)::BIGINT AS repeated_rows,
       count(*) AS n_keys, count(*) FILTER (n > 1) AS repeated_keys,
       count(*) FILTER (n_versions > 1) AS conflicting_keys
FROM per_key
GROUP BY table_name
