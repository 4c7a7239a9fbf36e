WITH triples AS (
    SELECT 'loan_outcomes' AS table_name, customer_id, original_id, obligation_id FROM loan_outcomes
    UNION SELECT 'scoring_loans', customer_id, original_id, obligation_id FROM scoring_loans
), matches AS (
    SELECT table_name,
           EXISTS (FROM loan_scores s WHERE s.customer_id = t.customer_id
                                        AND s.obligation_id = t.obligation_id) AS by_new,
           EXISTS (FROM loan_scores s WHERE s.customer_id = t.customer_id
                                        AND s.obligation_id = t.original_id) AS by_original
    FROM triples t
    WHERE customer_id IS NOT NULL AND original_id <> obligation_id
)
SELECT table_name, count(by_new) AS n_restructured,
       count(*) FILTER (by_new AND NOT by_original) AS new_only,
       count(*) FILTER (by_original AND NOT by_new) AS original_only,
       count(*) FILTER (by_new AND by_original) AS both_ids,
       count(*) FILTER (NOT by_new AND NOT by_original) AS neither_id
FROM (VALUES ('loan_outcomes'), ('scoring_loans')) listed(table_name)
LEFT JOIN matches USING (table_name)
GROUP BY table_name
