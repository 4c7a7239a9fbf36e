WITH RECURSIVE loans AS (
    SELECT obligation_id,
           nullif(first(original_id ORDER BY period DESC NULLS LAST, seq)
                      FILTER (original_id IS NOT NULL), obligation_id) AS parent_id
    FROM loan_outcomes
    WHERE obligation_id IS NOT NULL
    GROUP BY obligation_id
), roots AS (
    SELECT coalesce(parent_id, obligation_id) AS root_id FROM loans
    EXCEPT SELECT obligation_id FROM loans WHERE parent_id IS NOT NULL
), descendants AS (
    SELECT root_id AS obligation_id, root_id, 0 AS n_restructurings FROM roots
    UNION ALL
    SELECT loans.obligation_id, root_id, n_restructurings + 1
    FROM descendants JOIN loans ON parent_id = descendants.obligation_id
)
SELECT *, root_id IS NULL AS is_circular FROM loans LEFT JOIN descendants USING (obligation_id)
