-- Raw rows stored more than once with identical values.
SELECT id, freguesia, scraped_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_listings
GROUP BY id, price, title, detail, tags, freguesia, scraped_at
HAVING count(*) >= 2
