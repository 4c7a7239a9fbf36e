SELECT o.seq, p.seq AS payment_seq,
       if(isfinite(o.installment), o.installment, NULL) AS outcome_installment,
       if(isfinite(p.installment), p.installment, NULL) AS billed_installment,
       CASE WHEN p.seq IS NULL THEN 'no_bill'
            WHEN outcome_installment IS NULL OR billed_installment IS NULL THEN 'no_amount'
            WHEN abs(outcome_installment - billed_installment) < 0.005 THEN 'equal'
            ELSE 'different' END AS verdict
FROM loan_outcomes o
LEFT JOIN loan_payments p
  ON p.customer_id = o.customer_id AND p.obligation_id = o.obligation_id
 AND p.cutoff // 100 = o.period
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY p.cutoff DESC, p.seq) = 1
