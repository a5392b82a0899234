-- uses model
a AS (SELECT id_atleta, CAST(2024 - year(fecha_nacimiento) AS INTEGER) AS edad FROM dim_atleta)
SELECT id_atleta, edad,
       CASE WHEN edad IS NOT NULL THEN printf('%02d-%02d', CAST(floor(edad / 5) * 5 AS INTEGER), CAST(floor(edad / 5) * 5 + 4 AS INTEGER)) END AS banda_edad
FROM a
