-- uses model
SELECT min(fecha_nacimiento) AS fecha_min, max(fecha_nacimiento) AS fecha_max FROM dim_atleta
