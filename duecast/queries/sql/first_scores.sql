SELECT seq, customer_id, obligation_id, score_cutoff, batch, if(isnan(p_pay), NULL, p_pay) AS p_pay,
       if(isnan(p_arrears), NULL, p_arrears) AS p_arrears, if(isnan(p_cure), NULL, p_cure) AS p_cure
FROM loan_scores
WHERE seq IN (SELECT min(seq) FROM loan_scores GROUP BY customer_id, obligation_id)
