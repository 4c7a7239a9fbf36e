WITH bills AS (
    SELECT customer_id, obligation_id, cutoff,
           if(isfinite(installment) AND installment > 0, installment, 0) AS due,
           if(isfinite(total_paid), total_paid, 0) AS paid,
           2023 * 12 + 12 - (cutoff // 10000 * 12 + cutoff // 100 % 100) AS age
    FROM $active_payments
    WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL AND cutoff <= 20231231
    QUALIFY seq = min(seq) OVER (PARTITION BY customer_id, obligation_id, cutoff)
), settled AS (
    SELECT *, due - greatest(sum(paid) OVER loan - coalesce(sum(due) OVER older, 0), 0) AS remainder
    FROM bills
    WINDOW loan AS (PARTITION BY customer_id, obligation_id),
           older AS (loan ORDER BY cutoff ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, obligation_id, count(*) AS n_open_bills, min(cutoff) AS oldest_cutoff,
       sum(remainder) AS unpaid, sum(if(age <= 0, remainder, 0)) AS unpaid_0,
       sum(if(age = 1, remainder, 0)) AS unpaid_1, sum(if(age = 2, remainder, 0)) AS unpaid_2,
       sum(if(age >= 3, remainder, 0)) AS unpaid_3_plus
FROM settled
WHERE remainder >= 0.005
GROUP BY customer_id, obligation_id
