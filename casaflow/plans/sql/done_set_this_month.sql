-- URLs with a success row in January 2025 and the count of the latest one.
WITH done AS (
    SELECT url, arg_max(page_count, (scraped_at, coalesce(page_count, -2147483648))) AS page_count
    FROM scrape_jobs
    WHERE status = 'success'
      AND scraped_at >= TIMESTAMP '2025-01-01 00:00:00' AND scraped_at < TIMESTAMP '2025-02-01 00:00:00'
    GROUP BY url
)
SELECT url, page_count FROM done
