SELECT p.seq, customer_id, original_id, obligation_id, period, label, o.product, division,
       o.segment, contacts, n_options, cutoff, installment, total_paid, paid_pct, bank_adjustment,
       doc_type, customer_type, party_status, age, education, profile_segment, subsegment, niche,
       office_region, score_cutoff, batch, p_pay, p_arrears, p_cure
FROM $monthly_payments p
JOIN $latest_outcomes o USING (customer_id, obligation_id)
JOIN $latest_scores USING (customer_id, obligation_id)
LEFT JOIN $latest_profiles USING (customer_id)
