SELECT seq, customer_id, original_id, obligation_id, period, label,
       if(upper(product) = 'TARJETAS DE CREDITO', 'TARJETA DE CREDITO', upper(product)) AS product,
       upper(division) AS division, upper(segment) AS segment, contacts, n_options, amount,
       paid_before_due, installment, month_paid_pct, n_agreements, n_actions
FROM $complete_outcomes
