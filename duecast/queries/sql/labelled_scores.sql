-- Shared step: each labelled loan's latest outcome beside its latest scores.
SELECT o.seq, label, p_pay, p_arrears, p_cure
FROM $latest_outcomes o JOIN $latest_scores USING (customer_id, obligation_id)
WHERE label IN (0, 1)
