-- Listings seen, first seen and last seen per area slug and month.
WITH latest AS (SELECT max((year(scraped_at) * 12 + month(scraped_at) - 1)) AS m FROM raw_listings),
firsts AS (
    SELECT id, arg_min(freguesia, (scraped_at, freguesia)) AS freguesia, min(scraped_at) AS scraped_at
    FROM raw_listings GROUP BY id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, freguesia ASC) AS rn FROM raw_listings
),
lasts AS (SELECT freguesia, scraped_at FROM ranked WHERE rn = 1 AND (year(scraped_at) * 12 + month(scraped_at) - 1) < (SELECT m FROM latest)),
seen AS (
    SELECT freguesia, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
        CAST(count(DISTINCT id) AS BIGINT) AS n_listed
    FROM raw_listings GROUP BY ALL
),
new AS (
    SELECT freguesia, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
        count(*) AS n_new
    FROM firsts GROUP BY ALL
),
gone AS (
    SELECT freguesia, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
        count(*) AS n_gone
    FROM lasts GROUP BY ALL
)
SELECT s.freguesia, s.listing_year, s.listing_month, s.n_listed,
    CAST(coalesce(n.n_new, 0) AS BIGINT) AS n_new, CAST(coalesce(g.n_gone, 0) AS BIGINT) AS n_gone
FROM seen s
LEFT JOIN new n USING (freguesia, listing_year, listing_month)
LEFT JOIN gone g USING (freguesia, listing_year, listing_month)
