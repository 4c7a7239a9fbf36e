SELECT 'products_per_segment' AS sheet, * FROM $products_per_segment
UNION ALL BY NAME
SELECT 'payment_cadence' AS sheet, * FROM $payment_cadence
