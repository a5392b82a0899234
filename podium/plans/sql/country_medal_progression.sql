-- uses model
per_day AS (
    SELECT coalesce(nullif(country_medal_wikidata_id, 'NA'), 'N/A') AS wikidata_id_pais, stage_day, count(*) AS n
    FROM bronze
    WHERE nullif(medalist_wikidata_id, 'NA') IS NOT NULL AND nullif(event_wikidata_id, 'NA') IS NOT NULL
    GROUP BY ALL
)
SELECT wikidata_id_pais, stage_day, CAST(n AS BIGINT) AS medallas_dia,
       CAST(sum(n) OVER (PARTITION BY wikidata_id_pais ORDER BY stage_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS medallas_acumuladas
FROM per_day
