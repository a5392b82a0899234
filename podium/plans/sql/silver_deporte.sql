-- uses model
SELECT * FROM silver_deporte
