SELECT segment, list(product ORDER BY first_seq) AS products, count(product) AS n_products
FROM (SELECT segment, product, min(seq) AS first_seq FROM $active_payments GROUP BY ALL)
WHERE segment IS NOT NULL
GROUP BY segment
