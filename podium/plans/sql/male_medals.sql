-- uses model
SELECT CAST(count(*) FILTER (WHERE sexo = 'male') AS BIGINT) AS masculinas FROM fact_core
