-- uses model
SELECT CAST(count(*) FILTER (WHERE tipo_medalla = 'silver') AS BIGINT) AS plata FROM fact_core
