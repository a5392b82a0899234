-- uses model
medals AS (
    SELECT DISTINCT source_file, medalist_wikidata_id AS atleta, event_wikidata_id AS evento
    FROM bronze WHERE nullif(medalist_wikidata_id, 'NA') IS NOT NULL AND nullif(event_wikidata_id, 'NA') IS NOT NULL
)
SELECT f.source_file, count(*) AS filas,
       (SELECT count(*) FROM bronze b WHERE b.source_file = f.source_file) AS aceptadas,
       (SELECT count(*) FROM medals m WHERE m.source_file = f.source_file) AS medallas,
       (SELECT count(*) FROM medals m
        WHERE m.source_file = f.source_file
          AND (m.atleta, m.evento) IN (SELECT (atleta, evento) FROM medals GROUP BY atleta, evento HAVING count(*) = 1)
       ) AS medallas_unicas
FROM medal_feed f GROUP BY f.source_file
