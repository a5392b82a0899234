-- uses model
paired AS (
    SELECT p.nombre AS nombre_pais, f.id_atleta, f.tipo_medalla
    FROM fact_medalla f JOIN dim_pais p ON f.id_pais = p.id_pais
),
agg AS (
    SELECT nombre_pais, count(DISTINCT id_atleta) AS atletas, count(*) AS medallas,
           count(*) FILTER (WHERE tipo_medalla = 'gold') AS oro
    FROM paired GROUP BY nombre_pais
)
SELECT nombre_pais, CAST(atletas AS BIGINT) AS atletas, CAST(medallas AS BIGINT) AS medallas,
       coalesce(medallas / nullif(atletas, 0), 0.0) AS medallas_por_atleta,
       coalesce(oro / nullif(medallas, 0), 0.0) AS cuota_oro
FROM agg
