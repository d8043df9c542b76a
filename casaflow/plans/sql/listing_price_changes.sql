-- Changes of a listing's monthly price between consecutive seen months.
WITH c AS (
    SELECT id, scraped_at, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price_c,
        CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month
    FROM raw_listings
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id, listing_year, listing_month
        ORDER BY scraped_at DESC, price_c ASC NULLS LAST) AS rn
    FROM c
),
m AS (
    SELECT id, listing_year, listing_month, price_c AS month_price,
        lag(price_c) OVER (PARTITION BY id ORDER BY listing_year, listing_month) AS old_price
    FROM r WHERE rn = 1
)
SELECT id, listing_year, listing_month, old_price, month_price AS new_price
FROM m WHERE old_price IS NOT NULL AND month_price IS NOT NULL AND old_price <> month_price
