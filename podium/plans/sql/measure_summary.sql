-- uses model
paises AS (SELECT count(DISTINCT {'v': nombre}) AS n FROM dim_pais),
agg AS (
    SELECT count(*) AS total, count(DISTINCT id_atleta) AS atletas, (SELECT n FROM paises) AS paises,
           count(DISTINCT {'v': nombre_deporte}) AS deportes,
           count(*) FILTER (WHERE tipo_medalla = 'gold') AS oro,
           count(*) FILTER (WHERE tipo_medalla = 'silver') AS plata,
           count(*) FILTER (WHERE tipo_medalla = 'bronze') AS bronce,
           avg(2024 - year(fecha_nacimiento)) AS edad_media,
           count(*) FILTER (WHERE sexo = 'female') AS femeninas,
           count(*) FILTER (WHERE sexo = 'male') AS masculinas
    FROM fact_core
)
SELECT CAST(total AS BIGINT) AS total, CAST(atletas AS BIGINT) AS atletas, CAST(paises AS BIGINT) AS paises,
       CAST(deportes AS BIGINT) AS deportes, CAST(oro AS BIGINT) AS oro, CAST(plata AS BIGINT) AS plata,
       CAST(bronce AS BIGINT) AS bronce, edad_media, CAST(femeninas AS BIGINT) AS femeninas,
       CAST(masculinas AS BIGINT) AS masculinas,
       coalesce(femeninas / nullif(total, 0), 0.0) AS cuota_femenina,
       coalesce(total / nullif(atletas, 0), 0.0) AS medallas_por_atleta,
       coalesce(oro / nullif(total, 0), 0.0) AS cuota_oro
FROM agg
