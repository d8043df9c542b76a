-- Logs after appending the given rows twice: doubled counts and months.
SELECT 'raw_listings' AS table_name, CAST(2 * count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT date_trunc('month', scraped_at)) AS BIGINT) AS n_months FROM raw_listings
UNION ALL SELECT 'scrape_jobs', CAST(2 * count(*) AS BIGINT), CAST(count(DISTINCT date_trunc('month', scraped_at)) AS BIGINT)
FROM scrape_jobs
