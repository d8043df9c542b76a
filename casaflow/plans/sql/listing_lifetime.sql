-- First and last sighting, sightings, months and areas per listing.
SELECT id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
    CAST(count(*) AS BIGINT) AS n_sightings,
    CAST(count(DISTINCT (year(scraped_at) * 12 + month(scraped_at) - 1)) AS BIGINT) AS n_months,
    CAST(max((year(scraped_at) * 12 + month(scraped_at) - 1)) - min((year(scraped_at) * 12 + month(scraped_at) - 1)) + 1 AS BIGINT) AS months_spanned,
    CAST(count(DISTINCT freguesia) AS BIGINT) AS n_areas
FROM raw_listings GROUP BY id
