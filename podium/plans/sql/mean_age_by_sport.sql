-- uses model
SELECT nombre_deporte, CAST(count(*) AS BIGINT) AS medallas, CAST(count(fecha_nacimiento) AS BIGINT) AS con_edad,
       avg(2024 - year(fecha_nacimiento)) AS edad_media
FROM fact_medalla GROUP BY nombre_deporte
