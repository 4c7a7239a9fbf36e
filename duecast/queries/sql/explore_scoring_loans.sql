SELECT 'rows' AS measure, 'all' AS item, count(*) AS n FROM scoring_loans
UNION ALL SELECT 'customers', 'all', count(DISTINCT customer_id) FROM scoring_loans
UNION ALL
SELECT 'repeated_rows', 'all',
       count(*) - count(DISTINCT (customer_id, original_id, obligation_id, period))
FROM scoring_loans
UNION ALL
SELECT 'nulls', column_name, n_missing FROM $null_ranking WHERE table_name = 'scoring_loans'
UNION ALL
SELECT 'period', period::VARCHAR, count(*) FROM scoring_loans WHERE period IS NOT NULL GROUP BY 2
