-- uses model
a AS (SELECT DISTINCT id_pais, id_atleta FROM fact_medalla)
SELECT a.id_pais, CAST(count(*) AS BIGINT) AS atletas,
       avg(CASE WHEN d.lat_nacimiento BETWEEN -90 AND 90 THEN d.lat_nacimiento END) AS lat,
       avg(CASE WHEN d.lon_nacimiento BETWEEN -180 AND 180 THEN d.lon_nacimiento END) AS lon
FROM a LEFT JOIN dim_atleta d ON a.id_atleta = d.id_atleta
GROUP BY a.id_pais
