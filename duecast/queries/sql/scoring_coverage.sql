SELECT o.seq IS NOT NULL AS has_outcome, p.seq IS NOT NULL AS has_payment,
       c.seq IS NOT NULL AS has_profile, s.seq IS NOT NULL AS has_score,
       count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
FROM scoring_loans
LEFT JOIN $latest_outcomes o USING (customer_id, obligation_id)
LEFT JOIN $last_monthly_payments p USING (customer_id, obligation_id)
LEFT JOIN $latest_scores s USING (customer_id, obligation_id)
LEFT JOIN $latest_profiles c USING (customer_id)
GROUP BY ALL
