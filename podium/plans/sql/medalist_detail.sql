-- uses model
SELECT DISTINCT f.nombre_atleta, f.tipo_medalla, f.nombre_deporte, f.nombre_evento, p.nombre AS nombre_pais
FROM fact_medalla f JOIN dim_pais p ON f.id_pais = p.id_pais
