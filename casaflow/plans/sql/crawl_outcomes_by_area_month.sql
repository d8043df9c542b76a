-- Crawl health per URL slug and month.
SELECT
    CASE WHEN len(string_split(url, '/')) >= 6 THEN string_split(url, '/')[6] END AS slug,
    CAST(year(scraped_at) AS BIGINT) AS job_year,
    CAST(month(scraped_at) AS BIGINT) AS job_month,
    CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS n_success_rows,
    CAST(count(*) FILTER (WHERE status = 'failure') AS BIGINT) AS n_failure_rows,
    CAST(count(DISTINCT url) AS BIGINT) AS n_urls,
    CAST(count(DISTINCT url) FILTER (WHERE status = 'success') AS BIGINT) AS n_success_urls
FROM scrape_jobs
GROUP BY ALL
