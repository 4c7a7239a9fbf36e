SELECT seq, customer_id, original_id, obligation_id, period, label,
       nullif(label_type, '') AS label_type, nullif(division, '') AS division,
       nullif(segment, '') AS segment, nullif(product, '') AS product,
       if(isnan(amount), NULL, amount) AS amount, if(isnan(overdue), NULL, overdue) AS overdue,
       if(isnan(principal), NULL, principal) AS principal,
       if(isnan(total_debt), NULL, total_debt) AS total_debt, n_options, any_action,
       any_promise_kept, any_agreement, nullif(option_applied, '') AS option_applied,
       if(isnan(installment), NULL, installment) AS installment,
       if(isnan(paid_before_due), NULL, paid_before_due) AS paid_before_due,
       if(isnan(installment_paid_pct), NULL, installment_paid_pct) AS installment_paid_pct,
       if(isnan(month_paid), NULL, month_paid) AS month_paid,
       if(isnan(month_paid_pct), NULL, month_paid_pct) AS month_paid_pct,
       nullif(option_reply, '') AS option_reply, nullif(option_reply_orig, '') AS option_reply_orig
FROM loan_outcomes
