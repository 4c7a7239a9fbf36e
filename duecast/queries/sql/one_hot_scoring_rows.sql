WITH vocabulary AS $one_hot_vocabulary
SELECT seq, id, (SELECT count(*) FROM vocabulary)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
       (count(*) - count(slot))::INT AS n_unseen
FROM $scoring_categories c
LEFT JOIN vocabulary v ON v.feature = c.feature AND v.category IS NOT DISTINCT FROM c.category
GROUP BY seq, id
