-- uses model
SELECT CAST(count(*) AS BIGINT) AS total FROM fact_core
