-- uses model
SELECT DISTINCT nombre_atleta FROM fact_medalla
