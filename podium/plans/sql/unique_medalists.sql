-- uses model
SELECT CAST(count(DISTINCT id_atleta) AS BIGINT) AS atletas FROM fact_core
