WITH RECURSIVE listed AS (
    SELECT original_id AS a, obligation_id AS b FROM loan_outcomes
    UNION SELECT original_id, obligation_id FROM scoring_loans
), links AS (
    SELECT a, b FROM listed UNION SELECT b, a FROM listed
), reachable AS (
    SELECT a AS loan_id, a AS relative FROM links WHERE a IS NOT NULL
    UNION
    SELECT loan_id, b FROM reachable JOIN links ON a = relative WHERE b IS NOT NULL
)
SELECT loan_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY loan_id
