SELECT seq,
       row_number() OVER (
           ORDER BY customer_id NULLS LAST, ingestion_year DESC NULLS LAST,
                    ingestion_month DESC NULLS LAST, ingestion_day DESC NULLS LAST, seq) AS row_no,
       customer_id, ingestion_year, ingestion_month, ingestion_day
FROM customer_profiles
