-- uses model
SELECT * FROM silver_pais
