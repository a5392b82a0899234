-- uses model
s AS (SELECT count(*) AS n FROM silver_medalla), g AS (SELECT count(*) AS n FROM fact_medalla)
SELECT CAST(abs(s.n - g.n) AS BIGINT) AS diferencia FROM s, g WHERE s.n <> g.n
