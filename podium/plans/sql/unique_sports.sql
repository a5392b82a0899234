-- uses model
SELECT CAST(count(DISTINCT {'v': nombre_deporte}) AS BIGINT) AS deportes FROM fact_core
