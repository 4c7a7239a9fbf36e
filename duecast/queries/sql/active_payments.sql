-- Shared step: payments that are not idle, with NaN as null and the product in one spelling.
SELECT * REPLACE (
    if(isnan(installment), NULL, installment) AS installment,
    if(isnan(total_paid), NULL, total_paid) AS total_paid,
    if(isnan(paid_pct), NULL, paid_pct) AS paid_pct,
    if(upper(product) = 'TARJETA DE CRÉDITO', 'TARJETA DE CREDITO', upper(product)) AS product
)
FROM loan_payments
WHERE (installment = 0 AND total_paid = 0) IS NOT TRUE
