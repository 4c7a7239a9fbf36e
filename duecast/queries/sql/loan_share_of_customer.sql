SELECT seq, customer_id, obligation_id, cutoff, count(*) OVER peers AS customer_loans,
       sum(due) OVER peers AS customer_due, due / nullif(customer_due, 0) AS due_share,
       row_number() OVER (peers ORDER BY due DESC, obligation_id) AS rank_no
FROM $monthly_bills
WINDOW peers AS (PARTITION BY customer_id, month_no)
