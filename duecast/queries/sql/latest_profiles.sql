SELECT * FROM customer_profiles
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ingestion_year DESC NULLS LAST, ingestion_month DESC NULLS LAST,
             ingestion_day DESC NULLS LAST, seq) = 1
