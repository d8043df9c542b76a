-- Captured pages described without parsing.
SELECT url, attempt, fetched_at, CAST(length(html) AS BIGINT) AS html_chars, html IS NULL AS is_timeout
FROM page_snapshots
