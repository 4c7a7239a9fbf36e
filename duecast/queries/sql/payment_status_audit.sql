SELECT reported_status, count(*) AS n_rows,
       row_number() OVER (ORDER BY count(*) DESC, reported_status)::INT AS rank_no,
       reported_status = 'IGUAL' AS as_expected
FROM $active_payments
WHERE total_paid = installment AND reported_status IS NOT NULL
GROUP BY reported_status
