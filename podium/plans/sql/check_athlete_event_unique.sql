-- uses model
SELECT wikidata_id_atleta, wikidata_id_evento, CAST(count(*) AS BIGINT) AS occurrences
FROM silver_medalla GROUP BY wikidata_id_atleta, wikidata_id_evento HAVING count(*) > 1
