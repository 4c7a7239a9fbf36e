SELECT 'scoring_loans' AS table_name, 4 AS n_columns, count(*) AS rows_read, count(*) AS rows_kept
FROM scoring_loans
UNION ALL
SELECT 'loan_outcomes', 32, count(*), (SELECT count(*) FROM $complete_outcomes) FROM loan_outcomes
UNION ALL
SELECT 'loan_payments', 13, count(*), (SELECT count(*) FROM $monthly_payments) FROM loan_payments
UNION ALL
SELECT 'customer_profiles', 13, count(*), (SELECT count(*) FROM $latest_profiles)
FROM customer_profiles
UNION ALL
SELECT 'loan_scores', 7, count(*), count(*) FROM loan_scores
