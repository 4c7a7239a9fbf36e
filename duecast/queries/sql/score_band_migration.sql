WITH months AS (
    SELECT *, score_cutoff // 100 * 12 + score_cutoff % 100 AS month_no
    FROM loan_scores
    QUALIFY seq = min(seq) OVER (PARTITION BY customer_id, obligation_id, month_no)
), bands AS (
    SELECT *, CASE WHEN p < 0 THEN 'none' WHEN p <= 0.4 THEN 'Baja' WHEN p <= 0.7 THEN 'Media'
                   WHEN p <= 1 THEN 'Alta' ELSE 'none' END AS band
    FROM months UNPIVOT INCLUDE NULLS (p FOR score_name IN (p_pay, p_arrears, p_cure))
)
SELECT score_name, later.score_cutoff, earlier.band AS from_band, later.band AS to_band,
       count(*) AS n_loans
FROM bands earlier JOIN bands later USING (customer_id, obligation_id, score_name)
WHERE later.month_no = earlier.month_no + 1
GROUP BY ALL
