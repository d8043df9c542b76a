-- Announced result pages without a success row, per seed and month.
WITH ok AS (
    SELECT *, CAST(year(scraped_at) AS BIGINT) AS job_year, CAST(month(scraped_at) AS BIGINT) AS job_month
    FROM scrape_jobs WHERE status = 'success'
),
expected AS (
    SELECT parent_url, job_year, job_month,
        arg_max(page_count, (scraped_at, page_count)) AS expected_pages
    FROM ok WHERE url = parent_url AND page_count IS NOT NULL
    GROUP BY ALL
),
pages AS (
    SELECT e.*, n,
        CASE WHEN n = 1 THEN parent_url ELSE parent_url || 'pagina-' || CAST(n AS VARCHAR) END AS url
    FROM expected e, range(1, greatest(expected_pages, 0) + 1) r(n)
),
done AS (
    SELECT p.parent_url, p.job_year, p.job_month, count(DISTINCT p.n) AS pages_done
    FROM pages p
    WHERE EXISTS (SELECT 1 FROM ok WHERE ok.url = p.url AND ok.job_year = p.job_year AND ok.job_month = p.job_month)
    GROUP BY ALL
)
SELECT e.parent_url, e.job_year, e.job_month, e.expected_pages,
    CAST(coalesce(d.pages_done, 0) AS BIGINT) AS pages_done,
    CAST(e.expected_pages - coalesce(d.pages_done, 0) AS BIGINT) AS missing_pages
FROM expected e LEFT JOIN done d USING (parent_url, job_year, job_month)
