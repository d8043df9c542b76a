-- Listings recorded under more than one area slug.
SELECT id, CAST(count(DISTINCT freguesia) AS BIGINT) AS n_areas, list_sort(list(DISTINCT freguesia)) AS areas
FROM raw_listings WHERE freguesia IS NOT NULL
GROUP BY id HAVING count(DISTINCT freguesia) >= 2
