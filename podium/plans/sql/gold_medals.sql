-- uses model
SELECT CAST(count(*) FILTER (WHERE tipo_medalla = 'gold') AS BIGINT) AS oro FROM fact_core
