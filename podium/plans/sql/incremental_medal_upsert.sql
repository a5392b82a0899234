-- uses model
m AS (
    SELECT md5(a || '|' || e) AS id_medalla, a AS wikidata_id_atleta, e AS wikidata_id_evento,
           d AS wikidata_id_delegacion, p AS wikidata_id_pais, tipo, stage_day, extracted_at
    FROM (
        SELECT nullif(medalist_wikidata_id, 'NA') AS a, nullif(event_wikidata_id, 'NA') AS e,
               nullif(delegation_wikidata_id, 'NA') AS d, coalesce(nullif(country_medal_wikidata_id, 'NA'), 'N/A') AS p,
               medal AS tipo, stage_day, extracted_at
        FROM bronze)
    WHERE a IS NOT NULL AND e IS NOT NULL
)
SELECT id_medalla, wikidata_id_atleta, wikidata_id_evento, wikidata_id_delegacion, wikidata_id_pais, tipo, stage_day, extracted_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_medalla
        ORDER BY stage_day DESC, extracted_at DESC, wikidata_id_atleta DESC NULLS LAST, wikidata_id_evento DESC NULLS LAST,
                 wikidata_id_delegacion DESC NULLS LAST, wikidata_id_pais DESC NULLS LAST, tipo DESC NULLS LAST) AS rn
    FROM m)
WHERE rn = 1
