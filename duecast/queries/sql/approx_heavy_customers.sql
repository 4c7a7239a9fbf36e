SELECT customer_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM loan_payments
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY 200 * estimated_rows >= total_rows
