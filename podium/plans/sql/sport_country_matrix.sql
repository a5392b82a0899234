-- uses model
SELECT nombre_deporte, id_pais,
       CAST(count(*) FILTER (WHERE tipo_medalla = 'gold') AS BIGINT) AS oro,
       CAST(count(*) FILTER (WHERE tipo_medalla = 'silver') AS BIGINT) AS plata,
       CAST(count(*) FILTER (WHERE tipo_medalla = 'bronze') AS BIGINT) AS bronce,
       CAST(count(*) AS BIGINT) AS total
FROM fact_medalla GROUP BY nombre_deporte, id_pais
