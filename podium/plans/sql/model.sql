bronze AS (
    SELECT * FROM medal_feed
    WHERE medalist_name IS NOT NULL AND coalesce(medal IN ('gold', 'silver', 'bronze'), false)
),
silver_pais AS (
    SELECT DISTINCT
        nullif(country_medal_wikidata_id, 'NA') AS wikidata_id_pais,
        nullif(country_medal, 'NA') AS nombre,
        nullif(country_medal_code2, 'NA') AS codigo_iso2,
        nullif(country_medal_code3, 'NA') AS codigo_iso3,
        nullif(country_medal_ioc_country_code, 'NA') AS codigo_coi,
        true AS es_pais_conocido
    FROM bronze WHERE nullif(country_medal_wikidata_id, 'NA') IS NOT NULL
    UNION ALL
    SELECT 'N/A', 'País Desconocido', NULL, NULL, NULL, false
),
silver_delegacion AS (
    SELECT DISTINCT
        nullif(delegation_wikidata_id, 'NA') AS wikidata_id_delegacion,
        nullif(delegation_name, 'NA') AS nombre,
        nullif(delegation_link, 'NA') AS enlace,
        nullif(country_medal_wikidata_id, 'NA') AS wikidata_id_pais
    FROM bronze WHERE nullif(delegation_wikidata_id, 'NA') IS NOT NULL
),
silver_deporte AS (
    SELECT DISTINCT nullif(sport_wikidata_id, 'NA') AS wikidata_id_deporte, nullif(sport, 'NA') AS nombre
    FROM bronze WHERE nullif(sport_wikidata_id, 'NA') IS NOT NULL
    UNION ALL
    SELECT 'N/A', 'Deporte Desconocido'
),
disciplina_rows AS (
    SELECT
        nullif(event_part_of_wikidata_id, 'NA') AS wikidata_id_disciplina,
        nullif(event_part_of, 'NA') AS nombre,
        nullif(sport_wikidata_id, 'NA') AS wikidata_id_deporte
    FROM bronze WHERE nullif(event_part_of_wikidata_id, 'NA') IS NOT NULL
),
silver_disciplina AS (
    SELECT wikidata_id_disciplina, nombre, wikidata_id_deporte FROM (
        SELECT *, row_number() OVER (
            PARTITION BY wikidata_id_disciplina
            ORDER BY nombre ASC NULLS LAST, wikidata_id_deporte ASC NULLS LAST) AS rn
        FROM disciplina_rows)
    WHERE rn = 1
    UNION ALL
    SELECT 'N/A', 'Disciplina Desconocida', 'N/A'
),
silver_evento AS (
    SELECT DISTINCT
        nullif(event_wikidata_id, 'NA') AS wikidata_id_evento,
        nullif(event_name, 'NA') AS nombre,
        nullif(event_link, 'NA') AS enlace,
        CASE WHEN nullif(event_wikidata_id, 'NA') = 'Q128645552' THEN 'Q109317225'
             ELSE coalesce(CASE WHEN event_part_of_wikidata_id IN ('NA', '') THEN NULL ELSE event_part_of_wikidata_id END, 'N/A')
        END AS wikidata_id_disciplina
    FROM bronze WHERE nullif(event_wikidata_id, 'NA') IS NOT NULL
),
region_levels AS (
    SELECT nullif(nuts0_id, 'NA') AS id_nuts, 0 AS nivel, nullif(nuts0_name, 'NA') AS nombre,
           CAST(NULL AS VARCHAR) AS id_nuts_padre, CAST(NULL AS DOUBLE) AS poblacion, CAST(NULL AS DOUBLE) AS pib
    FROM bronze
    UNION ALL
    SELECT nullif(nuts1_id, 'NA'), 1, nullif(nuts1_name, 'NA'), nullif(nuts0_id, 'NA'), NULL, NULL FROM bronze
    UNION ALL
    SELECT nullif(nuts2_id, 'NA'), 2, nullif(nuts2_name, 'NA'), nullif(nuts1_id, 'NA'),
           CASE WHEN regexp_full_match(nuts2_population, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(nuts2_population AS DOUBLE) END,
           CASE WHEN regexp_full_match(nuts2_gdp, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(nuts2_gdp AS DOUBLE) END
    FROM bronze
    UNION ALL
    SELECT nullif(nuts3_id, 'NA'), 3, nullif(nuts3_name, 'NA'), nullif(nuts2_id, 'NA'),
           CASE WHEN regexp_full_match(nuts3_population, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(nuts3_population AS DOUBLE) END,
           CASE WHEN regexp_full_match(nuts3_gdp, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(nuts3_gdp AS DOUBLE) END
    FROM bronze
),
silver_region_nuts AS (
    SELECT id_nuts, CAST(nivel AS INTEGER) AS nivel, nombre, id_nuts_padre, max(poblacion) AS poblacion, max(pib) AS pib
    FROM region_levels WHERE id_nuts IS NOT NULL
    GROUP BY id_nuts, nivel, nombre, id_nuts_padre
),
lugar_rows AS (
    SELECT
        nullif(place_of_birth_wikidata_id, 'NA') AS wikidata_id_lugar,
        nullif(place_of_birth, 'NA') AS nombre,
        nullif(place_of_birth_located_in_wikidata_id, 'NA') AS wikidata_id_ubicado_en,
        nullif(place_of_birth_located_in, 'NA') AS nombre_ubicado_en,
        CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(lat AS DOUBLE) END AS latitud,
        CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(lon AS DOUBLE) END AS longitud,
        nullif(nuts3_id, 'NA') AS id_nuts3
    FROM bronze WHERE nullif(place_of_birth_wikidata_id, 'NA') IS NOT NULL
),
silver_lugar AS (
    SELECT wikidata_id_lugar, nombre, wikidata_id_ubicado_en, nombre_ubicado_en, latitud, longitud, id_nuts3 FROM (
        SELECT *, row_number() OVER (
            PARTITION BY wikidata_id_lugar
            ORDER BY latitud ASC NULLS LAST, nombre ASC NULLS LAST, wikidata_id_ubicado_en ASC NULLS LAST,
                     nombre_ubicado_en ASC NULLS LAST, latitud ASC NULLS LAST, longitud ASC NULLS LAST,
                     id_nuts3 ASC NULLS LAST) AS rn
        FROM lugar_rows)
    WHERE rn = 1
),
atleta_rows AS (
    SELECT
        nullif(medalist_wikidata_id, 'NA') AS wikidata_id_atleta,
        nullif(medalist_name, 'NA') AS nombre,
        nullif(medalist_link, 'NA') AS enlace,
        CASE WHEN regexp_full_match(nullif(date_of_birth, 'NA'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS fecha_nacimiento,
        nullif(sex_or_gender, 'NA') AS sexo,
        nullif(place_of_birth_wikidata_id, 'NA') AS wikidata_id_lugar
    FROM bronze
),
silver_atleta AS (
    SELECT wikidata_id_atleta, nombre, enlace, fecha_nacimiento, sexo, wikidata_id_lugar FROM (
        SELECT *, row_number() OVER (
            PARTITION BY wikidata_id_atleta
            ORDER BY fecha_nacimiento ASC NULLS LAST, nombre ASC NULLS LAST, enlace ASC NULLS LAST,
                     fecha_nacimiento ASC NULLS LAST, sexo ASC NULLS LAST, wikidata_id_lugar ASC NULLS LAST) AS rn
        FROM atleta_rows)
    WHERE rn = 1
),
silver_medalla AS (
    SELECT md5(a || '|' || e) AS id_medalla, a AS wikidata_id_atleta, e AS wikidata_id_evento,
           d AS wikidata_id_delegacion, p AS wikidata_id_pais, tipo
    FROM (
        SELECT nullif(medalist_wikidata_id, 'NA') AS a, nullif(event_wikidata_id, 'NA') AS e,
               nullif(delegation_wikidata_id, 'NA') AS d,
               coalesce(nullif(country_medal_wikidata_id, 'NA'), 'N/A') AS p, medal AS tipo
        FROM bronze)
    WHERE a IS NOT NULL AND e IS NOT NULL AND p IN (SELECT wikidata_id_pais FROM silver_pais)
),
dim_pais AS (
    SELECT p.wikidata_id_pais AS id_pais, p.nombre, p.codigo_iso2, p.codigo_iso3, p.codigo_coi, p.es_pais_conocido,
           CAST(coalesce(c.total, 0) AS BIGINT) AS total_medallas,
           CAST(coalesce(c.oro, 0) AS BIGINT) AS medallas_oro,
           CAST(coalesce(c.plata, 0) AS BIGINT) AS medallas_plata,
           CAST(coalesce(c.bronce, 0) AS BIGINT) AS medallas_bronce
    FROM silver_pais p LEFT JOIN (
        SELECT wikidata_id_pais, count(*) AS total, count(*) FILTER (WHERE tipo = 'gold') AS oro,
               count(*) FILTER (WHERE tipo = 'silver') AS plata, count(*) FILTER (WHERE tipo = 'bronze') AS bronce
        FROM silver_medalla GROUP BY wikidata_id_pais) c
    ON p.wikidata_id_pais = c.wikidata_id_pais
),
dim_atleta AS (
    SELECT a.wikidata_id_atleta AS id_atleta, a.nombre, a.enlace, a.fecha_nacimiento, a.sexo,
           l.nombre AS lugar_nacimiento, l.nombre_ubicado_en AS region_nacimiento,
           l.latitud AS lat_nacimiento, l.longitud AS lon_nacimiento, l.id_nuts3 AS id_nuts3_nacimiento
    FROM silver_atleta a LEFT JOIN silver_lugar l ON a.wikidata_id_lugar = l.wikidata_id_lugar
),
dim_evento AS (
    SELECT e.wikidata_id_evento AS id_evento, e.nombre AS nombre_evento, e.enlace AS enlace_evento,
           d.wikidata_id_disciplina AS id_disciplina, d.nombre AS nombre_disciplina,
           s.wikidata_id_deporte AS id_deporte, s.nombre AS nombre_deporte
    FROM silver_evento e
    LEFT JOIN silver_disciplina d ON e.wikidata_id_disciplina = d.wikidata_id_disciplina
    LEFT JOIN silver_deporte s ON d.wikidata_id_deporte = s.wikidata_id_deporte
),
dim_nuts AS (
    SELECT n3.id_nuts AS id_nuts3, n3.nombre AS nombre_nuts3, n3.poblacion AS poblacion_nuts3, n3.pib AS pib_nuts3,
           n2.id_nuts AS id_nuts2, n2.nombre AS nombre_nuts2, n2.poblacion AS poblacion_nuts2, n2.pib AS pib_nuts2,
           n1.id_nuts AS id_nuts1, n1.nombre AS nombre_nuts1, n0.id_nuts AS id_nuts0, n0.nombre AS nombre_nuts0
    FROM silver_region_nuts n3
    LEFT JOIN silver_region_nuts n2 ON n3.id_nuts_padre = n2.id_nuts
    LEFT JOIN silver_region_nuts n1 ON n2.id_nuts_padre = n1.id_nuts
    LEFT JOIN silver_region_nuts n0 ON n1.id_nuts_padre = n0.id_nuts
    WHERE n3.nivel = 3
),
fact_core AS (
    SELECT m.id_medalla, m.tipo AS tipo_medalla, a.id_atleta, a.nombre AS nombre_atleta, a.fecha_nacimiento,
           a.sexo, a.lugar_nacimiento, a.region_nacimiento, a.lat_nacimiento, a.lon_nacimiento, a.id_nuts3_nacimiento,
           p.id_pais, p.nombre AS nombre_pais, p.codigo_iso2 AS codigo_iso2_pais, p.codigo_iso3 AS codigo_iso3_pais,
           p.codigo_coi AS codigo_coi_pais, m.wikidata_id_delegacion AS id_delegacion,
           e.id_evento, e.nombre_evento, e.nombre_disciplina, e.nombre_deporte,
           n.id_nuts3, n.nombre_nuts3, n.id_nuts2, n.nombre_nuts2, n.id_nuts1, n.nombre_nuts1,
           n.id_nuts0, n.nombre_nuts0 AS nombre_pais_nuts
    FROM silver_medalla m
    JOIN dim_atleta a ON m.wikidata_id_atleta = a.id_atleta
    JOIN dim_pais p ON m.wikidata_id_pais = p.id_pais
    JOIN dim_evento e ON m.wikidata_id_evento = e.id_evento
    LEFT JOIN dim_nuts n ON a.id_nuts3_nacimiento = n.id_nuts3
),
fact_medalla AS (
    SELECT id_medalla, tipo_medalla, id_atleta, nombre_atleta, fecha_nacimiento, id_pais, id_delegacion, id_evento,
           nombre_evento, nombre_disciplina, nombre_deporte, id_nuts3, id_nuts2, id_nuts1, id_nuts0
    FROM fact_core
),
