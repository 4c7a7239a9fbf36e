SELECT customer_id, obligation_id, seq, score_cutoff, batch, if(isnan(p_pay), NULL, p_pay) AS p_pay,
       if(isnan(p_arrears), NULL, p_arrears) AS p_arrears, if(isnan(p_cure), NULL, p_cure) AS p_cure
FROM loan_scores
WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, obligation_id ORDER BY score_cutoff DESC NULLS LAST, seq) = 1
