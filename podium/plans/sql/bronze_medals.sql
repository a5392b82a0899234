-- uses model
SELECT CAST(count(*) FILTER (WHERE tipo_medalla = 'bronze') AS BIGINT) AS bronce FROM fact_core
