WITH flags AS (
    SELECT period, cutoff // 100 >= period AS payment, score_cutoff >= period AS score,
           100 * ingestion_year::BIGINT + ingestion_month >= period AS profile
    FROM $training_table LEFT JOIN $latest_profiles USING (customer_id)
    WHERE period IS NOT NULL
)
SELECT period, count(*) AS n_rows, count(*) FILTER (payment) AS future_payments,
       count(*) FILTER (score) AS future_scores, count(*) FILTER (profile) AS future_profiles,
       count(*) FILTER (payment OR score OR profile) AS future_any
FROM flags
GROUP BY period
