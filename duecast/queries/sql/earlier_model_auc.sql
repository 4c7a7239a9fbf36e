WITH ranked AS (
    SELECT score_name, label, (rank() OVER upward + count(*) OVER upward) / 2 AS midrank,
           sum(label) OVER upward / sum(label) OVER (PARTITION BY score_name)
               - sum(1 - label) OVER upward / sum(1 - label) OVER (PARTITION BY score_name) AS gap
    FROM $labelled_scores UNPIVOT (probability FOR score_name IN (p_pay, p_arrears, p_cure))
    WHERE probability BETWEEN 0 AND 1
    WINDOW upward AS (PARTITION BY score_name ORDER BY probability)
)
SELECT score_name, count(label) AS n_loans, count(*) FILTER (label = 1) AS n_positive,
       CASE WHEN n_positive BETWEEN 1 AND n_loans - 1
            THEN (avg(midrank) FILTER (label = 1) - (n_positive + 1) / 2) / (n_loans - n_positive)
       END AS auc,
       CASE WHEN n_positive BETWEEN 1 AND n_loans - 1 THEN max(abs(gap)) END AS ks
FROM (VALUES ('p_pay'), ('p_arrears'), ('p_cure')) listed(score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
