-- Area slug (sixth '/'-field) of every URL in the job log or the snapshots.
WITH urls AS (
    SELECT url FROM scrape_jobs UNION SELECT parent_url FROM scrape_jobs UNION SELECT url FROM page_snapshots
)
SELECT url, CASE WHEN len(string_split(url, '/')) >= 6 THEN string_split(url, '/')[6] END AS slug
FROM urls WHERE url IS NOT NULL
