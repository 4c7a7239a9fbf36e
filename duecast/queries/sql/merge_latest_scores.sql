WITH old_rows AS (
    SELECT * FROM loan_scores
    WHERE 2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM loan_scores)
)
SELECT *,
       CASE WHEN seq IN (SELECT seq FROM old_rows) THEN 'kept'
            WHEN EXISTS (FROM old_rows o WHERE o.customer_id = best.customer_id
                                           AND o.obligation_id = best.obligation_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM $latest_scores best
