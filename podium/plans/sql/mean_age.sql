-- uses model
SELECT avg(2024 - year(fecha_nacimiento)) AS edad_media FROM fact_core
