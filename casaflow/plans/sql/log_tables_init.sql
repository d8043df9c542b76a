-- Row counts of the two existing logs.
SELECT 'raw_listings' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_listings
UNION ALL SELECT 'scrape_jobs', CAST(count(*) AS BIGINT) FROM scrape_jobs
