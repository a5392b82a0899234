-- uses model
b AS (SELECT count(*) AS n FROM bronze), s AS (SELECT count(*) AS n FROM silver_medalla)
SELECT CAST(abs(b.n - s.n) AS BIGINT) AS diferencia FROM b, s WHERE b.n <> s.n
