-- Shared step: the newest payment of each monthly loan.
SELECT * FROM $monthly_payments
QUALIFY row_number() OVER (PARTITION BY customer_id, obligation_id ORDER BY cutoff DESC, seq) = 1
