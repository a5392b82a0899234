-- uses model
cand AS (
    SELECT wikidata_id_lugar, latitud, longitud FROM silver_lugar
    WHERE id_nuts3 IS NULL AND latitud BETWEEN -90 AND 90 AND longitud BETWEEN -180 AND 180
),
src AS (
    SELECT wikidata_id_lugar, latitud, longitud, id_nuts3 FROM silver_lugar
    WHERE id_nuts3 IS NOT NULL AND latitud BETWEEN -90 AND 90 AND longitud BETWEEN -180 AND 180
),
pairs AS (
    SELECT c.wikidata_id_lugar AS cid, s.wikidata_id_lugar AS sid, s.id_nuts3,
           2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin((radians(s.latitud) - radians(c.latitud)) / 2), 2)
               + cos(radians(c.latitud)) * cos(radians(s.latitud))
                 * pow(sin((radians(s.longitud) - radians(c.longitud)) / 2), 2)))) AS d
    FROM cand c, src s
),
best AS (
    SELECT cid, arg_min(id_nuts3, (d, sid)) AS id_nuts3, min(d) AS d FROM pairs WHERE d <= 50 GROUP BY cid
)
SELECT c.wikidata_id_lugar, b.id_nuts3 AS id_nuts3_imputado, b.d AS distancia_km
FROM cand c LEFT JOIN best b ON c.wikidata_id_lugar = b.cid
