-- uses model
medals AS (
    SELECT DISTINCT coalesce(nullif(country_medal_wikidata_id, 'NA'), 'N/A') AS id_pais, nullif(medalist_wikidata_id, 'NA') AS id_atleta,
           nullif(event_wikidata_id, 'NA') AS evento, medal
    FROM bronze WHERE nullif(medalist_wikidata_id, 'NA') IS NOT NULL AND nullif(event_wikidata_id, 'NA') IS NOT NULL
),
counts AS (
    SELECT id_pais, id_atleta, count(*) FILTER (medal = 'gold') AS oro, count(*) FILTER (medal = 'silver') AS plata,
           count(*) FILTER (medal = 'bronze') AS bronce, count(*) AS total
    FROM medals GROUP BY id_pais, id_atleta
)
SELECT c.id_pais, c.id_atleta, a.nombre, c.oro, c.plata, c.bronce, c.total, CAST(c.posicion AS INTEGER) AS posicion
FROM (SELECT *, rank() OVER (PARTITION BY id_pais ORDER BY total DESC, oro DESC, plata DESC) AS posicion FROM counts) c
LEFT JOIN silver_atleta a ON a.wikidata_id_atleta = c.id_atleta
WHERE c.posicion <= 10
