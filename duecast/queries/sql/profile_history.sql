WITH snapshots AS (
    SELECT customer_id,
           10000 * ingestion_year::BIGINT + 100 * ingestion_month::BIGINT + ingestion_day AS loaded,
           struct_pack(doc_type, customer_type, party_status, age, education, profile_segment,
                       subsegment, niche, office_region) AS attributes
    FROM customer_profiles
    WHERE customer_id IS NOT NULL AND loaded IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY customer_id, loaded)
), marked AS (
    SELECT *, attributes IS DISTINCT FROM
                  lag(attributes) OVER (PARTITION BY customer_id ORDER BY loaded) AS starts
    FROM snapshots
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY loaded)::INT AS version_no
    FROM marked
)
SELECT customer_id, version_no, min(loaded) AS valid_from,
       lead(min(loaded)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
       count(*) AS n_snapshots, unnest(first(attributes))
FROM numbered
GROUP BY customer_id, version_no
