WITH bills AS $monthly_bills
SELECT bill.seq, customer_id, obligation_id, bill.cutoff, count(*)::INT AS n_bills,
       (count(*) FILTER (recent.paid_pct < 100))::INT AS n_short, sum(recent.due) AS due_3m,
       sum(recent.paid) AS paid_3m, paid_3m / nullif(due_3m, 0) AS paid_ratio
FROM bills bill JOIN bills recent USING (customer_id, obligation_id)
WHERE bill.month_no - recent.month_no BETWEEN 0 AND 2
GROUP BY bill.seq, customer_id, obligation_id, bill.cutoff
