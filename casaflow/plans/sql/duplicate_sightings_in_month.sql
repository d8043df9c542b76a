-- Listings recorded more than once in one month.
SELECT id, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
    CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT freguesia) AS BIGINT) AS n_areas,
    min(scraped_at) AS first_at, max(scraped_at) AS last_at
FROM raw_listings GROUP BY ALL HAVING count(*) >= 2
