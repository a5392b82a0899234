-- uses model
mapped AS (
    SELECT CAST(floor(lat_nacimiento / 10) * 10 AS INTEGER) AS lat_desde, CAST(floor(lon_nacimiento / 10) * 10 AS INTEGER) AS lon_desde,
           tipo_medalla, id_atleta
    FROM fact_core WHERE lat_nacimiento BETWEEN -90 AND 90 AND lon_nacimiento BETWEEN -180 AND 180
)
SELECT lat_desde, lon_desde, count(*) AS medallas, count(*) FILTER (tipo_medalla = 'gold') AS oro,
       count(*) FILTER (tipo_medalla = 'silver') AS plata, count(*) FILTER (tipo_medalla = 'bronze') AS bronce,
       count(DISTINCT id_atleta) AS atletas
FROM mapped GROUP BY lat_desde, lon_desde
