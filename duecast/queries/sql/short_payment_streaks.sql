WITH marked AS (
    SELECT *, max(month_no) OVER (PARTITION BY customer_id, obligation_id) AS last_month,
           (lag(paid_pct) OVER loan < 100 AND lag(month_no) OVER loan = month_no - 1) IS NOT TRUE
               AS starts
    FROM $monthly_bills
    WINDOW loan AS (PARTITION BY customer_id, obligation_id ORDER BY month_no)
), numbered AS (
    SELECT *, sum(starts::INT) OVER loan AS streak
    FROM marked
    WHERE paid_pct < 100
    WINDOW loan AS (PARTITION BY customer_id, obligation_id ORDER BY month_no)
)
SELECT customer_id, obligation_id, first(cutoff ORDER BY month_no) AS first_cutoff,
       last(cutoff ORDER BY month_no) AS last_cutoff, count(*)::INT AS n_months,
       sum(due - paid) AS shortfall, max(month_no) = max(last_month) AS is_open
FROM numbered
GROUP BY customer_id, obligation_id, streak
HAVING count(*) >= 3
