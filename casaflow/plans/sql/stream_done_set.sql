-- Final done set of January 2025 from the streamed job log.
SELECT url, arg_max(page_count, (scraped_at, coalesce(page_count, -2147483648))) AS page_count
FROM scrape_jobs
WHERE status = 'success'
  AND scraped_at >= TIMESTAMP '2025-01-01 00:00:00' AND scraped_at < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY url
