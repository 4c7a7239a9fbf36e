-- Shared step: each loan's last active bill of every month.
SELECT *, if(isfinite(installment), installment, 0) AS due,
       if(isfinite(total_paid), total_paid, 0) AS paid,
       CASE WHEN paid_pct = 100 THEN 'IGUAL' WHEN paid_pct < 100 THEN 'PAGO_MENOS'
            ELSE 'PAGO_MAS' END AS status
FROM (SELECT *, cutoff // 10000 * 12 + cutoff // 100 % 100 AS month_no FROM $active_payments)
WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL AND cutoff IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, obligation_id, month_no ORDER BY cutoff DESC, seq) = 1
