-- Follow-on page URLs implied by every logged seed page count.
WITH pairs AS (
    SELECT DISTINCT parent_url, page_count FROM scrape_jobs
    WHERE url = parent_url AND page_count >= 2
)
SELECT parent_url, page_count, CAST(n AS INTEGER) AS page_number, parent_url || 'pagina-' || CAST(n AS VARCHAR) AS url
FROM pairs, range(2, page_count + 1) r(n)
