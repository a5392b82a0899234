-- uses model
SELECT * FROM dim_atleta
