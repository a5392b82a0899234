-- uses model
m AS (SELECT id_nuts2, count(*) AS medals FROM fact_medalla WHERE id_nuts2 IS NOT NULL GROUP BY id_nuts2),
s AS (SELECT id_nuts2, max(poblacion_nuts2) AS poblacion, max(pib_nuts2) AS pib FROM dim_nuts GROUP BY id_nuts2)
SELECT m.id_nuts2, CAST(m.medals AS BIGINT) AS medals, s.poblacion, s.pib,
       CASE WHEN s.poblacion <> 0 THEN m.medals * 1000000.0 / s.poblacion END AS medals_per_million,
       CASE WHEN s.pib <> 0 THEN m.medals * 1000.0 / s.pib END AS medals_per_gdp_billion
FROM m LEFT JOIN s ON m.id_nuts2 = s.id_nuts2
