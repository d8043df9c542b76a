-- Raw rows whose slug is not in the area map, per slug.
SELECT freguesia, CAST(count(*) AS BIGINT) AS n_rows, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM raw_listings r
WHERE NOT EXISTS (SELECT 1 FROM area_map m WHERE m.slug = r.freguesia)
GROUP BY freguesia
