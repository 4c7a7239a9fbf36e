WITH active AS (
    SELECT * FROM loan_payments WHERE (installment = 0 AND total_paid = 0) IS NOT TRUE
), measures AS (
    SELECT 'rows' AS measure, 'all' AS item, count(*) AS n FROM loan_payments
    UNION ALL SELECT 'customers', 'all', count(DISTINCT customer_id) FROM loan_payments
    UNION ALL SELECT 'active_rows', 'all', count(*) FROM active
    UNION ALL SELECT 'cutoff', cutoff::VARCHAR, count(*) FROM loan_payments GROUP BY 2
    UNION ALL SELECT 'raw_product', product, count(*) FROM active GROUP BY 2
    UNION ALL SELECT 'segment', segment, count(*) FROM active GROUP BY 2
    UNION ALL SELECT 'source_app', source_app, count(*) FROM active GROUP BY 2
    UNION ALL SELECT 'bank_adjustment', bank_adjustment, count(*) FROM active GROUP BY 2
    UNION ALL SELECT 'product', product, count(*) FROM $active_payments GROUP BY 2
    UNION ALL SELECT 'segment_customers', segment, count(DISTINCT [customer_id])
              FROM active GROUP BY 2
    UNION ALL SELECT 'cadence', cadence, count(*) FROM $payment_cadence GROUP BY 2
)
FROM measures WHERE item IS NOT NULL
