-- Shared step: complete outcomes, with NaN as null and missing activity as zero.
SELECT * REPLACE (
    coalesce(if(isnan(month_paid_pct), NULL, month_paid_pct), 0) AS month_paid_pct,
    coalesce(n_agreements, 0) AS n_agreements,
    coalesce(n_actions, 0) AS n_actions,
    if(isnan(overdue), NULL, overdue) AS overdue,
    if(isnan(principal), NULL, principal) AS principal,
    if(isnan(total_debt), NULL, total_debt) AS total_debt,
    if(isnan(installment_paid_pct), NULL, installment_paid_pct) AS installment_paid_pct,
    if(isnan(month_paid), NULL, month_paid) AS month_paid
)
FROM loan_outcomes
WHERE NOT (isnan(amount) OR isnan(paid_before_due) OR isnan(installment)) AND contacts IS NOT NULL
