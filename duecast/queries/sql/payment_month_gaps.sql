WITH dates AS (
    SELECT DISTINCT customer_id, obligation_id, cutoff,
           cutoff // 10000 * 12 + cutoff // 100 % 100 AS month_no
    FROM $active_payments
    WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL AND cutoff IS NOT NULL
), steps AS (
    SELECT customer_id, obligation_id, cutoff, lag(cutoff) OVER loan AS previous_cutoff,
           month_no - lag(month_no) OVER loan AS gap_months
    FROM dates
    WINDOW loan AS (PARTITION BY customer_id, obligation_id ORDER BY cutoff)
)
SELECT *,
       (SELECT count(DISTINCT p.cutoff) FROM loan_payments p
        WHERE p.customer_id = steps.customer_id AND p.obligation_id = steps.obligation_id
          AND p.installment = 0 AND p.total_paid = 0
          AND p.cutoff > steps.previous_cutoff AND p.cutoff < steps.cutoff) AS idle_cutoffs
FROM steps
WHERE gap_months <> 1
