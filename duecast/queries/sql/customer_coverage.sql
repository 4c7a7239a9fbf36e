WITH members AS (
    SELECT 'scoring' AS source, customer_id FROM scoring_loans
    UNION SELECT 'outcomes', customer_id FROM $complete_outcomes
    UNION SELECT 'profiles', customer_id FROM customer_profiles
)
SELECT one || '_not_in_' || other AS comparison, count(a.customer_id) AS n_customers,
       count(a.customer_id) - count(b.customer_id) AS n_missing
FROM (VALUES ('outcomes', 'profiles'), ('scoring', 'profiles'), ('scoring', 'outcomes'))
     pairs(one, other)
LEFT JOIN members a ON a.source = one
LEFT JOIN members b ON b.source = other AND b.customer_id = a.customer_id
GROUP BY one, other
