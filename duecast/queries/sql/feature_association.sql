WITH cells AS MATERIALIZED (FROM $training_categories),
features AS (
    SELECT column_name AS feature FROM (DESCRIBE FROM $training_features)
    WHERE column_name NOT IN ('seq', 'id', 'label')
), margins AS (
    SELECT feature, [category] AS category, count(*) AS n_rows,
           sum(count(*)) OVER (PARTITION BY feature) AS n
    FROM cells GROUP BY feature, cells.category
), observed AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, [a.category] AS category_a,
           [b.category] AS category_b, count(*) AS together
    FROM cells a JOIN cells b ON a.seq = b.seq AND a.feature < b.feature
    GROUP BY ALL
), expected AS (
    SELECT fa.feature AS feature_a, fb.feature AS feature_b, a.category AS category_a,
           b.category AS category_b, a.n, a.n_rows * b.n_rows / a.n AS by_chance
    FROM features fa JOIN features fb ON fa.feature < fb.feature
    LEFT JOIN margins a ON a.feature = fa.feature LEFT JOIN margins b ON b.feature = fb.feature
), tables AS (
    SELECT feature_a, feature_b, count(DISTINCT category_a) AS n_categories_a,
           count(DISTINCT category_b) AS n_categories_b, count(together) AS n_combinations,
           sum((coalesce(together, 0) - by_chance) ^ 2 / by_chance) AS statistic, max(n) AS n
    FROM expected LEFT JOIN observed USING (feature_a, feature_b, category_a, category_b)
    GROUP BY feature_a, feature_b
)
SELECT * EXCLUDE (statistic, n),
       if(least(n_categories_a, n_categories_b) > 1, statistic, NULL) AS chi_square,
       sqrt(chi_square / n / (least(n_categories_a, n_categories_b) - 1)) AS cramers_v
FROM tables
