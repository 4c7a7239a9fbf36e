SELECT (4 - bit_count(grouping(period, division, segment, product)))::INT AS depth,
       period, division, segment, product, count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers, sum(contacts)::BIGINT AS n_contacts,
       coalesce(sum(overdue) FILTER (isfinite(overdue)), 0) AS total_overdue,
       avg(label) FILTER (label IN (0, 1)) AS acceptance_rate
FROM $clean_outcomes JOIN (SELECT seq, overdue FROM loan_outcomes) USING (seq)
GROUP BY ROLLUP (period, division, segment, product)
HAVING count(*) > 0
