-- Listings compared with their previous seen month and the share that got cheaper.
WITH c AS (
    SELECT id, freguesia, scraped_at, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price_c,
        CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month
    FROM raw_listings
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id, listing_year, listing_month
        ORDER BY scraped_at DESC, price_c ASC NULLS LAST, freguesia ASC) AS rn
    FROM c
),
m AS (
    SELECT id, listing_year, listing_month, freguesia, price_c AS price,
        lag(price_c) OVER (PARTITION BY id ORDER BY listing_year, listing_month) AS prev_price
    FROM r WHERE rn = 1
)
SELECT freguesia, listing_year, listing_month, CAST(count(*) AS BIGINT) AS n_compared,
    CAST(count(*) FILTER (WHERE price < prev_price) AS BIGINT) AS n_dropped,
    CAST(count(*) FILTER (WHERE price < prev_price) AS DOUBLE) / count(*) AS drop_share
FROM m WHERE price IS NOT NULL AND prev_price IS NOT NULL
GROUP BY ALL
