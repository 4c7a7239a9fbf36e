SELECT customer_id, obligation_id, seq, original_id, period, label, product, division, segment,
       contacts, n_options
FROM $clean_outcomes
WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, obligation_id ORDER BY period DESC NULLS LAST, seq) = 1
