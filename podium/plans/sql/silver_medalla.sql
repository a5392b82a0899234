-- uses model
SELECT * FROM silver_medalla
