-- Mean months on the market per area of the last sighting.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, freguesia ASC) AS rn
    FROM raw_listings
),
last AS (SELECT id, freguesia, scraped_at FROM ranked WHERE rn = 1),
latest_month AS (SELECT max((year(scraped_at) * 12 + month(scraped_at) - 1)) AS m FROM raw_listings),
spans AS (
    SELECT id, max((year(scraped_at) * 12 + month(scraped_at) - 1)) - min((year(scraped_at) * 12 + month(scraped_at) - 1)) + 1 AS months_spanned FROM raw_listings GROUP BY id
)
SELECT l.freguesia, CAST(count(*) AS BIGINT) AS n_ids, CAST(avg(s.months_spanned) AS DOUBLE) AS avg_months,
    CAST(count(*) FILTER (WHERE (year(l.scraped_at) * 12 + month(l.scraped_at) - 1) = (SELECT m FROM latest_month)) AS BIGINT) AS still_listed
FROM last l JOIN spans s USING (id)
GROUP BY l.freguesia
