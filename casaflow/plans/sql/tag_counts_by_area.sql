-- Badge occurrences and distinct listings per area and badge.
WITH t AS (SELECT freguesia, id, unnest(tags) AS tag FROM raw_listings WHERE tags IS NOT NULL)
SELECT freguesia, tag, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM t WHERE tag IS NOT NULL GROUP BY ALL
