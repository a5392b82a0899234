-- uses model
rejected AS (SELECT * FROM medal_feed WHERE NOT (medalist_name IS NOT NULL AND coalesce(medal IN ('gold', 'silver', 'bronze'), false)))
SELECT 'medal_feed' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS null_key_rows FROM medal_feed
UNION ALL SELECT 'bronze_medalists_raw', count(*), 0 FROM bronze
UNION ALL SELECT 'bronze_medalists_rejected', count(*), 0 FROM rejected
UNION ALL SELECT 'silver_pais', count(*), count(*) FILTER (WHERE wikidata_id_pais IS NULL) FROM silver_pais
UNION ALL SELECT 'silver_delegacion', count(*), count(*) FILTER (WHERE wikidata_id_delegacion IS NULL) FROM silver_delegacion
UNION ALL SELECT 'silver_deporte', count(*), count(*) FILTER (WHERE wikidata_id_deporte IS NULL) FROM silver_deporte
UNION ALL SELECT 'silver_disciplina', count(*), count(*) FILTER (WHERE wikidata_id_disciplina IS NULL) FROM silver_disciplina
UNION ALL SELECT 'silver_evento', count(*), count(*) FILTER (WHERE wikidata_id_evento IS NULL) FROM silver_evento
UNION ALL SELECT 'silver_region_nuts', count(*), count(*) FILTER (WHERE id_nuts IS NULL) FROM silver_region_nuts
UNION ALL SELECT 'silver_lugar', count(*), count(*) FILTER (WHERE wikidata_id_lugar IS NULL) FROM silver_lugar
UNION ALL SELECT 'silver_atleta', count(*), count(*) FILTER (WHERE wikidata_id_atleta IS NULL) FROM silver_atleta
UNION ALL SELECT 'silver_medalla', count(*), count(*) FILTER (WHERE id_medalla IS NULL) FROM silver_medalla
UNION ALL SELECT 'dim_pais', count(*), count(*) FILTER (WHERE id_pais IS NULL) FROM dim_pais
UNION ALL SELECT 'dim_atleta', count(*), count(*) FILTER (WHERE id_atleta IS NULL) FROM dim_atleta
UNION ALL SELECT 'dim_evento', count(*), count(*) FILTER (WHERE id_evento IS NULL) FROM dim_evento
UNION ALL SELECT 'dim_nuts', count(*), count(*) FILTER (WHERE id_nuts3 IS NULL) FROM dim_nuts
UNION ALL SELECT 'fact_medalla', count(*), count(*) FILTER (WHERE id_medalla IS NULL) FROM fact_medalla
