-- Final result of the streamed sightings and average rent per slug and month.
SELECT freguesia, CAST(year(scraped_at) AS BIGINT) AS listing_year, CAST(month(scraped_at) AS BIGINT) AS listing_month,
    CAST(count(*) AS BIGINT) AS n_sightings,
    CAST(avg(TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER)) AS DOUBLE) AS avg_price
FROM raw_listings GROUP BY ALL
