SELECT 'first_paid_on' AS date_column, total_paid, count(*) AS n_rows
FROM $active_payments WHERE first_paid_on IS NULL GROUP BY total_paid
UNION ALL
SELECT 'last_paid_on', total_paid, count(*)
FROM $active_payments WHERE last_paid_on IS NULL GROUP BY total_paid
