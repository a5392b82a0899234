-- uses model
SELECT * FROM dim_pais
