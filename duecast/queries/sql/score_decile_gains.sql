WITH loans AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY p_pay DESC, seq) - 1) // count(*) OVER () AS tenth
    FROM $labelled_scores
    WHERE p_pay BETWEEN 0 AND 1
)
SELECT (tenth + 1)::INT AS decile, count(*) AS n_loans, sum(label)::BIGINT AS n_positive,
       avg(p_pay) AS mean_p_pay, n_positive / n_loans AS acceptance_rate,
       sum(sum(label)) OVER (ORDER BY tenth) / nullif(sum(sum(label)) OVER (), 0) AS captured_share
FROM loans
GROUP BY tenth
