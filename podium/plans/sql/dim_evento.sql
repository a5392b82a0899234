-- uses model
SELECT * FROM dim_evento
