-- uses model
per AS (
    SELECT id_atleta,
           count(*) FILTER (WHERE tipo_medalla = 'gold') AS oro,
           count(*) FILTER (WHERE tipo_medalla = 'silver') AS plata,
           count(*) FILTER (WHERE tipo_medalla = 'bronze') AS bronce,
           count(*) AS total
    FROM fact_medalla GROUP BY id_atleta
),
ranked AS (SELECT *, rank() OVER (ORDER BY total DESC, oro DESC, plata DESC) AS posicion FROM per)
SELECT r.id_atleta, d.nombre, CAST(r.oro AS BIGINT) AS oro, CAST(r.plata AS BIGINT) AS plata,
       CAST(r.bronce AS BIGINT) AS bronce, CAST(r.total AS BIGINT) AS total, CAST(r.posicion AS INTEGER) AS posicion
FROM ranked r LEFT JOIN dim_atleta d ON r.id_atleta = d.id_atleta
WHERE r.posicion <= 100
