-- uses model
SELECT 'silver_pais' AS tabla, wikidata_id_pais AS id FROM silver_pais
WHERE wikidata_id_pais IS NOT NULL AND NOT starts_with(wikidata_id_pais, 'Q') AND wikidata_id_pais <> 'N/A'
UNION ALL SELECT 'silver_deporte', wikidata_id_deporte FROM silver_deporte
WHERE wikidata_id_deporte IS NOT NULL AND NOT starts_with(wikidata_id_deporte, 'Q') AND wikidata_id_deporte <> 'N/A'
UNION ALL SELECT 'silver_disciplina', wikidata_id_disciplina FROM silver_disciplina
WHERE wikidata_id_disciplina IS NOT NULL AND NOT starts_with(wikidata_id_disciplina, 'Q') AND wikidata_id_disciplina <> 'N/A'
UNION ALL SELECT 'silver_atleta', wikidata_id_atleta FROM silver_atleta
WHERE wikidata_id_atleta IS NOT NULL AND NOT starts_with(wikidata_id_atleta, 'Q')
UNION ALL SELECT 'silver_evento', wikidata_id_evento FROM silver_evento
WHERE wikidata_id_evento IS NOT NULL AND NOT starts_with(wikidata_id_evento, 'Q')
