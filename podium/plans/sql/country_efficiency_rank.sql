-- uses model
paired AS (SELECT p.nombre AS nombre_pais, f.id_atleta FROM fact_medalla f JOIN dim_pais p ON f.id_pais = p.id_pais)
SELECT nombre_pais, coalesce(count(*) / nullif(count(DISTINCT id_atleta), 0), 0.0) AS medallas_por_atleta
FROM paired GROUP BY nombre_pais
