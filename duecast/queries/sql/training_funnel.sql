WITH known AS (
    SELECT DISTINCT customer_id, obligation_id FROM loan_outcomes
    WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL
),
complete AS (FROM known INTERSECT SELECT customer_id, obligation_id FROM $complete_outcomes),
billed AS (FROM complete INTERSECT SELECT customer_id, obligation_id FROM $active_payments),
monthly AS (FROM billed INTERSECT SELECT customer_id, obligation_id FROM $monthly_payments),
scored AS (FROM monthly INTERSECT SELECT customer_id, obligation_id FROM loan_scores)
SELECT 1 AS stage_no, 'has_outcome' AS stage, count(*) AS n_loans,
       count(DISTINCT customer_id) AS n_customers
FROM known
UNION ALL SELECT 2, 'complete_outcome', count(*), count(DISTINCT customer_id) FROM complete
UNION ALL SELECT 3, 'has_payment', count(*), count(DISTINCT customer_id) FROM billed
UNION ALL SELECT 4, 'monthly', count(*), count(DISTINCT customer_id) FROM monthly
UNION ALL SELECT 5, 'has_score', count(*), count(DISTINCT customer_id) FROM scored
