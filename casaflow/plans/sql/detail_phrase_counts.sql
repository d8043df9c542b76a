-- Occurrences and distinct listings of every feature phrase.
WITH t AS (SELECT id, unnest(detail) AS phrase FROM raw_listings WHERE detail IS NOT NULL)
SELECT phrase, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM t WHERE phrase IS NOT NULL GROUP BY ALL
