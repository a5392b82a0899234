-- uses model
rows_ AS (
    SELECT nullif(country_medal_wikidata_id, 'NA') AS wikidata_id_pais, stage_day, extracted_at,
           nullif(country_medal, 'NA') AS nombre, nullif(country_medal_code2, 'NA') AS codigo_iso2,
           nullif(country_medal_code3, 'NA') AS codigo_iso3, nullif(country_medal_ioc_country_code, 'NA') AS codigo_coi
    FROM bronze WHERE nullif(country_medal_wikidata_id, 'NA') IS NOT NULL
),
daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY wikidata_id_pais, stage_day
            ORDER BY extracted_at DESC, nombre ASC NULLS FIRST, codigo_iso2 ASC NULLS FIRST,
                     codigo_iso3 ASC NULLS FIRST, codigo_coi ASC NULLS FIRST) AS rn
        FROM rows_) WHERE rn = 1
),
marked AS (
    SELECT *, lag({'a': nombre, 'b': codigo_iso2, 'c': codigo_iso3, 'd': codigo_coi})
              OVER (PARTITION BY wikidata_id_pais ORDER BY stage_day) AS prev
    FROM daily
),
starts AS (
    SELECT * FROM marked
    WHERE prev IS NULL OR prev IS DISTINCT FROM {'a': nombre, 'b': codigo_iso2, 'c': codigo_iso3, 'd': codigo_coi}
)
SELECT wikidata_id_pais, nombre, codigo_iso2, codigo_iso3, codigo_coi, stage_day AS valid_from,
       lead(stage_day) OVER (PARTITION BY wikidata_id_pais ORDER BY stage_day) AS valid_to,
       lead(stage_day) OVER (PARTITION BY wikidata_id_pais ORDER BY stage_day) IS NULL AS is_current
FROM starts
