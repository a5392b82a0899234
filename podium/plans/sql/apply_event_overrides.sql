-- uses model
fixes AS (
    SELECT event_wikidata_id, arg_min(discipline_wikidata_id, (-epoch_us(decided_at), discipline_wikidata_id)) AS disc
    FROM event_overrides GROUP BY event_wikidata_id
)
SELECT DISTINCT
    nullif(b.event_wikidata_id, 'NA') AS wikidata_id_evento,
    nullif(b.event_name, 'NA') AS nombre,
    nullif(b.event_link, 'NA') AS enlace,
    coalesce(f.disc, coalesce(CASE WHEN b.event_part_of_wikidata_id IN ('NA', '') THEN NULL ELSE b.event_part_of_wikidata_id END, 'N/A')) AS wikidata_id_disciplina
FROM bronze b LEFT JOIN fixes f ON nullif(b.event_wikidata_id, 'NA') = f.event_wikidata_id
WHERE nullif(b.event_wikidata_id, 'NA') IS NOT NULL
