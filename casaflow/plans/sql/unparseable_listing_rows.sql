-- Raw rows whose price, rooms or size cannot be read.
WITH c AS (
    SELECT id, scraped_at, price,
        TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) IS NULL AS bad_price,
        TRY_CAST(regexp_extract(array_to_string(detail, ' '), 'T([0-9]+)', 1) AS INTEGER) IS NULL AS bad_rooms,
        TRY_CAST(regexp_extract(array_to_string(detail, ' '), '([0-9]+) m²', 1) AS INTEGER) IS NULL AS bad_sqm
    FROM raw_listings
)
SELECT * FROM c WHERE bad_price OR bad_rooms OR bad_sqm
