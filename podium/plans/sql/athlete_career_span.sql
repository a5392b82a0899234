-- uses model
medals AS (
    SELECT nullif(medalist_wikidata_id, 'NA') AS wikidata_id_atleta, nullif(event_wikidata_id, 'NA') AS ev, medal,
           min(nullif(sport_wikidata_id, 'NA')) AS sport, min(stage_day) AS first_day, max(stage_day) AS last_day
    FROM bronze
    WHERE nullif(medalist_wikidata_id, 'NA') IS NOT NULL AND nullif(event_wikidata_id, 'NA') IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT wikidata_id_atleta,
       CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
       CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
       CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(DISTINCT ev) AS BIGINT) AS eventos,
       CAST(count(DISTINCT sport) AS BIGINT) AS deportes,
       min(first_day) AS primer_dia,
       max(last_day) AS ultimo_dia
FROM medals
GROUP BY 1
