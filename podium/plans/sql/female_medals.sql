-- uses model
SELECT CAST(count(*) FILTER (WHERE sexo = 'female') AS BIGINT) AS femeninas FROM fact_core
