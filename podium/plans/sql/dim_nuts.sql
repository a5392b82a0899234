-- uses model
SELECT * FROM dim_nuts
