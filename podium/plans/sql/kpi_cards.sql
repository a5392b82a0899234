-- uses model
paises AS (SELECT count(DISTINCT {'v': nombre}) AS n FROM dim_pais)
SELECT CAST(count(*) AS BIGINT) AS total_medallas,
       CAST((SELECT n FROM paises) AS BIGINT) AS paises_representados,
       avg(2024 - year(fecha_nacimiento)) AS edad_media,
       CAST(count(*) FILTER (WHERE sexo = 'female') AS BIGINT) AS medallas_femeninas,
       CAST(count(*) FILTER (WHERE sexo = 'male') AS BIGINT) AS medallas_masculinas
FROM fact_core
