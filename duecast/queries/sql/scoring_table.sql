SELECT s.seq, customer_id, s.original_id, obligation_id, s.period, o.period AS outcome_period,
       o.product, division, o.segment, contacts, n_options, cutoff, installment, total_paid,
       paid_pct, bank_adjustment, doc_type, customer_type, party_status, age, education,
       profile_segment, subsegment, niche, office_region, score_cutoff, batch, p_pay, p_arrears,
       p_cure
FROM scoring_loans s
LEFT JOIN $latest_outcomes o USING (customer_id, obligation_id)
LEFT JOIN $last_monthly_payments USING (customer_id, obligation_id)
LEFT JOIN $latest_scores USING (customer_id, obligation_id)
LEFT JOIN $latest_profiles USING (customer_id)
