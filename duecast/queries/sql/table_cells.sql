-- Shared step: every value of the five tables as text, with its column's type.
SELECT 'scoring_loans' AS table_name, seq, column_name, unnest(cell)
FROM (SELECT seq, {'kind': typeof(COLUMNS(* EXCLUDE (seq))),
                   'text': COLUMNS(* EXCLUDE (seq))::VARCHAR} FROM scoring_loans)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
UNION ALL
SELECT 'loan_outcomes' AS table_name, seq, column_name, unnest(cell)
FROM (SELECT seq, {'kind': typeof(COLUMNS(* EXCLUDE (seq))),
                   'text': COLUMNS(* EXCLUDE (seq))::VARCHAR} FROM loan_outcomes)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
UNION ALL
SELECT 'loan_payments' AS table_name, seq, column_name, unnest(cell)
FROM (SELECT seq, {'kind': typeof(COLUMNS(* EXCLUDE (seq))),
                   'text': COLUMNS(* EXCLUDE (seq))::VARCHAR} FROM loan_payments)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
UNION ALL
SELECT 'customer_profiles' AS table_name, seq, column_name, unnest(cell)
FROM (SELECT seq, {'kind': typeof(COLUMNS(* EXCLUDE (seq))),
                   'text': COLUMNS(* EXCLUDE (seq))::VARCHAR} FROM customer_profiles)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
UNION ALL
SELECT 'loan_scores' AS table_name, seq, column_name, unnest(cell)
FROM (SELECT seq, {'kind': typeof(COLUMNS(* EXCLUDE (seq))),
                   'text': COLUMNS(* EXCLUDE (seq))::VARCHAR} FROM loan_scores)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
