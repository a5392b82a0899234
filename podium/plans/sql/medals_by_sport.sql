-- uses model
SELECT nombre_deporte, CAST(count(*) AS BIGINT) AS medallas FROM fact_medalla GROUP BY nombre_deporte
