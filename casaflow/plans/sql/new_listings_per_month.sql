-- First sightings per area and month.
WITH f AS (
    SELECT id, arg_min(freguesia, (scraped_at, freguesia)) AS freguesia, min(scraped_at) AS scraped_at
    FROM raw_listings GROUP BY id
)
SELECT freguesia, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
    CAST(count(*) AS BIGINT) AS n_new
FROM f GROUP BY ALL
