-- uses model
SELECT coalesce(count(*) / nullif(count(DISTINCT id_atleta), 0), 0.0) AS medallas_por_atleta FROM fact_core
