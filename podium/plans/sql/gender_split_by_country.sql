-- uses model
agg AS (
    SELECT id_pais, count(*) AS medallas, count(*) FILTER (WHERE sexo = 'female') AS femeninas,
           count(*) FILTER (WHERE sexo = 'male') AS masculinas
    FROM fact_core GROUP BY id_pais
)
SELECT id_pais, CAST(medallas AS BIGINT) AS medallas, CAST(femeninas AS BIGINT) AS femeninas,
       CAST(masculinas AS BIGINT) AS masculinas, CAST(medallas - femeninas - masculinas AS BIGINT) AS otras,
       coalesce(femeninas / nullif(medallas, 0), 0.0) AS cuota_femenina
FROM agg
