WITH best AS (
    SELECT DISTINCT ON (customer_id) customer_id, scored.*
    FROM $apply_scorecard scored JOIN scoring_loans USING (seq)
    WHERE customer_id IS NOT NULL
    ORDER BY logit DESC, seq
)
SELECT customer_id, office_region,
       row_number() OVER (PARTITION BY office_region ORDER BY logit DESC, best.seq)::INT AS rank_no,
       best.seq, id, probability
FROM best LEFT JOIN $latest_profiles USING (customer_id)
QUALIFY rank_no <= 100
