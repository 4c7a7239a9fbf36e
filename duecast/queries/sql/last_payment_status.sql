SELECT customer_id, obligation_id, seq, cutoff, installment, total_paid, paid_pct,
       CASE WHEN paid_pct = 100 THEN 'IGUAL' WHEN paid_pct < 100 THEN 'PAGO_MENOS'
            ELSE 'PAGO_MAS' END AS payment_status
FROM $last_monthly_payments
