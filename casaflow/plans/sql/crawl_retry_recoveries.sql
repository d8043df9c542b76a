-- URLs that failed and later succeeded within the same month.
WITH j AS (
    SELECT *, CAST(year(scraped_at) AS BIGINT) AS job_year, CAST(month(scraped_at) AS BIGINT) AS job_month
    FROM scrape_jobs
),
f AS (
    SELECT url, job_year, job_month, min(scraped_at) AS first_failure
    FROM j WHERE status = 'failure' GROUP BY ALL
),
r AS (
    SELECT f.*, min(j.scraped_at) AS recovered_at
    FROM f JOIN j ON j.url = f.url AND j.job_year = f.job_year AND j.job_month = f.job_month
        AND j.status = 'success' AND j.scraped_at > f.first_failure
    GROUP BY ALL
)
SELECT url, job_year, job_month, first_failure, recovered_at,
    CAST(epoch_us(recovered_at) - epoch_us(first_failure) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM r
