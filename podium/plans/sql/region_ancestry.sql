WITH RECURSIVE
bronze AS (
    SELECT * FROM medal_feed
    WHERE medalist_name IS NOT NULL AND coalesce(medal IN ('gold', 'silver', 'bronze'), false)
),
edges AS (
    SELECT DISTINCT nullif(nuts1_id, 'NA') AS c, nullif(nuts0_id, 'NA') AS p FROM bronze
    UNION SELECT DISTINCT nullif(nuts2_id, 'NA'), nullif(nuts1_id, 'NA') FROM bronze
    UNION SELECT DISTINCT nullif(nuts3_id, 'NA'), nullif(nuts2_id, 'NA') FROM bronze
),
e AS (SELECT DISTINCT c, p FROM edges WHERE c IS NOT NULL AND p IS NOT NULL AND c <> p),
walk(node, ancestor, distance) AS (
    SELECT c, p, 1 FROM e
    UNION
    SELECT w.node, e.p, w.distance + 1 FROM walk w JOIN e ON w.ancestor = e.c
    WHERE w.distance < (SELECT count(*) FROM e)
)
SELECT node AS id_nuts, ancestor AS ancestro, CAST(min(distance) AS INTEGER) AS distancia
FROM walk WHERE node <> ancestor GROUP BY node, ancestor
