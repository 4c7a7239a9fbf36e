SELECT 'rows' AS measure, 'all' AS item, count(*) AS n FROM customer_profiles
UNION ALL SELECT 'customers', 'all', count(DISTINCT customer_id) FROM customer_profiles
UNION ALL SELECT 'load_rows', 'all', count(*) FROM customer_profiles
          WHERE ingestion_year = 2023 AND ingestion_month = 12 AND ingestion_day = 31
UNION ALL SELECT 'latest_rows', 'all', count(*) FROM $latest_profiles
UNION ALL SELECT 'office_region', office_region, count(*) FROM $latest_profiles
          WHERE office_region IS NOT NULL GROUP BY 2
