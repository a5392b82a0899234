-- uses model
SELECT * FROM silver_lugar
