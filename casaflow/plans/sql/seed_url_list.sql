-- First result-page URL of every distinct area slug.
SELECT DISTINCT slug,
    'https://www.arrendar-casa.example/arrendar-casas/vila-de-sarrel/' || slug || '/' AS url
FROM area_map WHERE slug IS NOT NULL
