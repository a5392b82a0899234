-- uses model
SELECT CAST(count(DISTINCT {'v': nombre}) AS BIGINT) AS paises FROM dim_pais
