-- uses model
per_athlete AS (
    SELECT nombre_atleta, tipo_medalla, id_atleta, count(*) AS n, max(lat_nacimiento) AS lat, max(lon_nacimiento) AS lon
    FROM fact_core GROUP BY nombre_atleta, tipo_medalla, id_atleta
)
SELECT nombre_atleta, tipo_medalla, CAST(sum(n) AS BIGINT) AS medallas, avg(lat) AS lat, avg(lon) AS lon
FROM per_athlete GROUP BY nombre_atleta, tipo_medalla
