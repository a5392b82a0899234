-- uses model
SELECT * FROM fact_medalla
