WITH complete AS $complete_outcomes, clean AS $clean_outcomes, measures AS (
    SELECT 'rows' AS measure, 'all' AS item, count(*) AS n FROM loan_outcomes
    UNION ALL SELECT 'customers', 'all', count(DISTINCT customer_id) FROM loan_outcomes
    UNION ALL SELECT 'complete_rows', 'all', count(*) FROM complete
    UNION ALL SELECT 'repeated_rows', 'all', (SELECT count(*) FROM complete) - count(*)
              FROM (SELECT DISTINCT * EXCLUDE (seq) FROM complete)
    UNION ALL SELECT 'period', period::VARCHAR, count(*) FROM complete GROUP BY 2
    UNION ALL SELECT 'raw_product', product, count(*) FROM complete GROUP BY 2
    UNION ALL SELECT 'product', product, count(*) FROM clean GROUP BY 2
    UNION ALL SELECT 'segment_customers', segment, count(DISTINCT [customer_id])
              FROM clean GROUP BY 2
    UNION ALL SELECT 'division_customers', division, count(DISTINCT [customer_id])
              FROM clean GROUP BY 2
)
FROM measures WHERE item IS NOT NULL
