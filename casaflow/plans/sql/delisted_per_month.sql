-- Last sightings before the latest collected month, per area and month.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, freguesia ASC) AS rn
    FROM raw_listings
),
last AS (SELECT id, freguesia, scraped_at FROM ranked WHERE rn = 1),
latest_month AS (SELECT max((year(scraped_at) * 12 + month(scraped_at) - 1)) AS m FROM raw_listings)
SELECT freguesia, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
    CAST(count(*) AS BIGINT) AS n_gone
FROM last WHERE (year(scraped_at) * 12 + month(scraped_at) - 1) < (SELECT m FROM latest_month)
GROUP BY ALL
