WITH bills AS $monthly_bills, decisions AS (
    SELECT customer_id, obligation_id, period, arg_min(label, seq) AS label,
           period // 100 * 12 + period % 100 + 1 AS month_no
    FROM loan_outcomes
    WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL AND period IS NOT NULL
      AND label IN (0, 1)
    GROUP BY ALL
)
SELECT period, label, count(*) AS n_loans, count(seq) AS n_billed,
       count(*) FILTER (status = 'PAGO_MENOS') AS n_short,
       sum(paid) / nullif(sum(due), 0) AS paid_ratio
FROM decisions LEFT JOIN bills USING (customer_id, obligation_id, month_no)
GROUP BY ALL
