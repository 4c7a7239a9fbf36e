SELECT payments.*
FROM $active_payments payments JOIN $payment_cadence USING (customer_id, obligation_id)
WHERE gap_months = 1
