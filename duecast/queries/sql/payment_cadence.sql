WITH dates AS (
    SELECT DISTINCT customer_id, obligation_id, cutoff,
           cutoff // 10000 * 12 + cutoff // 100 % 100 AS month_no
    FROM $active_payments
    WHERE customer_id IS NOT NULL AND obligation_id IS NOT NULL
), steps AS (
    SELECT *, month_no - lag(month_no) OVER loan AS gap
    FROM dates
    WINDOW loan AS (PARTITION BY customer_id, obligation_id ORDER BY cutoff)
)
SELECT customer_id, obligation_id,
       coalesce(list(cutoff ORDER BY cutoff) FILTER (cutoff IS NOT NULL), []) AS cutoffs,
       CASE WHEN count(*) = count(cutoff) AND min(gap) = max(gap) THEN min(gap) END AS gap_months,
       CASE WHEN count(*) > 1 THEN coalesce(gap_months::VARCHAR, 'Variable') END AS cadence
FROM steps
GROUP BY customer_id, obligation_id
