-- uses model
medals AS (
    SELECT DISTINCT nullif(event_wikidata_id, 'NA') AS ev, nullif(delegation_wikidata_id, 'NA') AS wikidata_id_delegacion, medal
    FROM bronze
    WHERE nullif(event_wikidata_id, 'NA') IS NOT NULL AND nullif(delegation_wikidata_id, 'NA') IS NOT NULL
),
t AS (
    SELECT wikidata_id_delegacion,
           count(*) FILTER (WHERE medal = 'gold') AS gold,
           count(*) FILTER (WHERE medal = 'silver') AS silver,
           count(*) FILTER (WHERE medal = 'bronze') AS bronze,
           count(*) AS total
    FROM medals GROUP BY wikidata_id_delegacion
),
n AS (SELECT wikidata_id_delegacion, min(nombre) AS nombre FROM silver_delegacion GROUP BY wikidata_id_delegacion)
SELECT t.wikidata_id_delegacion, n.nombre, CAST(gold AS BIGINT) AS gold, CAST(silver AS BIGINT) AS silver,
       CAST(bronze AS BIGINT) AS bronze, CAST(total AS BIGINT) AS total,
       CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM t LEFT JOIN n ON t.wikidata_id_delegacion = n.wikidata_id_delegacion
