-- uses model
medals AS (
    SELECT nullif(event_wikidata_id, 'NA') AS id_evento, nullif(event_name, 'NA') AS nombre,
           nullif(delegation_wikidata_id, 'NA') AS delegacion, medal
    FROM bronze WHERE nullif(event_wikidata_id, 'NA') IS NOT NULL
)
SELECT id_evento, min(nombre) AS nombre_evento,
       coalesce(list_sort(list(DISTINCT delegacion) FILTER (medal = 'gold' AND delegacion IS NOT NULL)), []) AS oro,
       coalesce(list_sort(list(DISTINCT delegacion) FILTER (medal = 'silver' AND delegacion IS NOT NULL)), []) AS plata,
       coalesce(list_sort(list(DISTINCT delegacion) FILTER (medal = 'bronze' AND delegacion IS NOT NULL)), []) AS bronce
FROM medals GROUP BY id_evento
