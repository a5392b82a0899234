-- uses model
SELECT * FROM silver_evento
