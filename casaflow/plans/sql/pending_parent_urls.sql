-- Seed URLs without a success row in January 2025.
WITH done AS (
    SELECT url, arg_max(page_count, (scraped_at, coalesce(page_count, -2147483648))) AS page_count
    FROM scrape_jobs
    WHERE status = 'success'
      AND scraped_at >= TIMESTAMP '2025-01-01 00:00:00' AND scraped_at < TIMESTAMP '2025-02-01 00:00:00'
    GROUP BY url
),
seeds AS (
    SELECT DISTINCT slug,
        'https://www.arrendar-casa.example/arrendar-casas/vila-de-sarrel/' || slug || '/' AS url
    FROM area_map WHERE slug IS NOT NULL
)
SELECT url, slug AS freguesia FROM seeds WHERE url NOT IN (SELECT url FROM done)
