-- uses model
SELECT * FROM silver_atleta
