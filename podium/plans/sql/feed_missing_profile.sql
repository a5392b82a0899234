SELECT 'medalist_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "medalist_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "medalist_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "medalist_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("medalist_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "medalist_wikidata_id") FILTER (WHERE "medalist_wikidata_id" <> 'NA' AND "medalist_wikidata_id" <> '' AND NOT regexp_full_match("medalist_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'medalist_link' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "medalist_link" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "medalist_link" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "medalist_link" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("medalist_link", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "medalist_link") FILTER (WHERE "medalist_link" <> 'NA' AND "medalist_link" <> '' AND NOT regexp_full_match("medalist_link", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'medalist_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "medalist_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "medalist_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "medalist_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("medalist_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "medalist_name") FILTER (WHERE "medalist_name" <> 'NA' AND "medalist_name" <> '' AND NOT regexp_full_match("medalist_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'medal' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "medal" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "medal" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "medal" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("medal", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "medal") FILTER (WHERE "medal" <> 'NA' AND "medal" <> '' AND NOT regexp_full_match("medal", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'delegation_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "delegation_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "delegation_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "delegation_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("delegation_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "delegation_wikidata_id") FILTER (WHERE "delegation_wikidata_id" <> 'NA' AND "delegation_wikidata_id" <> '' AND NOT regexp_full_match("delegation_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'delegation_link' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "delegation_link" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "delegation_link" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "delegation_link" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("delegation_link", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "delegation_link") FILTER (WHERE "delegation_link" <> 'NA' AND "delegation_link" <> '' AND NOT regexp_full_match("delegation_link", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'delegation_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "delegation_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "delegation_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "delegation_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("delegation_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "delegation_name") FILTER (WHERE "delegation_name" <> 'NA' AND "delegation_name" <> '' AND NOT regexp_full_match("delegation_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'country_medal_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "country_medal_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "country_medal_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "country_medal_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("country_medal_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "country_medal_wikidata_id") FILTER (WHERE "country_medal_wikidata_id" <> 'NA' AND "country_medal_wikidata_id" <> '' AND NOT regexp_full_match("country_medal_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'country_medal' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "country_medal" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "country_medal" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "country_medal" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("country_medal", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "country_medal") FILTER (WHERE "country_medal" <> 'NA' AND "country_medal" <> '' AND NOT regexp_full_match("country_medal", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'country_medal_code2' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "country_medal_code2" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "country_medal_code2" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "country_medal_code2" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("country_medal_code2", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "country_medal_code2") FILTER (WHERE "country_medal_code2" <> 'NA' AND "country_medal_code2" <> '' AND NOT regexp_full_match("country_medal_code2", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'country_medal_code3' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "country_medal_code3" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "country_medal_code3" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "country_medal_code3" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("country_medal_code3", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "country_medal_code3") FILTER (WHERE "country_medal_code3" <> 'NA' AND "country_medal_code3" <> '' AND NOT regexp_full_match("country_medal_code3", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'country_medal_ioc_country_code' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "country_medal_ioc_country_code" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "country_medal_ioc_country_code" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "country_medal_ioc_country_code" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("country_medal_ioc_country_code", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "country_medal_ioc_country_code") FILTER (WHERE "country_medal_ioc_country_code" <> 'NA' AND "country_medal_ioc_country_code" <> '' AND NOT regexp_full_match("country_medal_ioc_country_code", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'country_medal_nuts_code' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "country_medal_nuts_code" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "country_medal_nuts_code" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "country_medal_nuts_code" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("country_medal_nuts_code", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "country_medal_nuts_code") FILTER (WHERE "country_medal_nuts_code" <> 'NA' AND "country_medal_nuts_code" <> '' AND NOT regexp_full_match("country_medal_nuts_code", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'date_of_birth' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "date_of_birth" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "date_of_birth" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "date_of_birth" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("date_of_birth", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "date_of_birth") FILTER (WHERE "date_of_birth" <> 'NA' AND "date_of_birth" <> '' AND NOT regexp_full_match("date_of_birth", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'place_of_birth_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "place_of_birth_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "place_of_birth_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "place_of_birth_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("place_of_birth_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "place_of_birth_wikidata_id") FILTER (WHERE "place_of_birth_wikidata_id" <> 'NA' AND "place_of_birth_wikidata_id" <> '' AND NOT regexp_full_match("place_of_birth_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'place_of_birth' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "place_of_birth" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "place_of_birth" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "place_of_birth" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("place_of_birth", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "place_of_birth") FILTER (WHERE "place_of_birth" <> 'NA' AND "place_of_birth" <> '' AND NOT regexp_full_match("place_of_birth", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'place_of_birth_located_in_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "place_of_birth_located_in_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "place_of_birth_located_in_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "place_of_birth_located_in_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("place_of_birth_located_in_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "place_of_birth_located_in_wikidata_id") FILTER (WHERE "place_of_birth_located_in_wikidata_id" <> 'NA' AND "place_of_birth_located_in_wikidata_id" <> '' AND NOT regexp_full_match("place_of_birth_located_in_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'place_of_birth_located_in' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "place_of_birth_located_in" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "place_of_birth_located_in" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "place_of_birth_located_in" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("place_of_birth_located_in", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "place_of_birth_located_in") FILTER (WHERE "place_of_birth_located_in" <> 'NA' AND "place_of_birth_located_in" <> '' AND NOT regexp_full_match("place_of_birth_located_in", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'place_of_birth_coordinates' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "place_of_birth_coordinates" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "place_of_birth_coordinates" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "place_of_birth_coordinates" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("place_of_birth_coordinates", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "place_of_birth_coordinates") FILTER (WHERE "place_of_birth_coordinates" <> 'NA' AND "place_of_birth_coordinates" <> '' AND NOT regexp_full_match("place_of_birth_coordinates", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'lat' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "lat" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "lat" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "lat" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("lat", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "lat") FILTER (WHERE "lat" <> 'NA' AND "lat" <> '' AND NOT regexp_full_match("lat", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'lon' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "lon" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "lon" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "lon" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("lon", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "lon") FILTER (WHERE "lon" <> 'NA' AND "lon" <> '' AND NOT regexp_full_match("lon", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'sex_or_gender_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "sex_or_gender_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "sex_or_gender_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "sex_or_gender_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("sex_or_gender_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "sex_or_gender_wikidata_id") FILTER (WHERE "sex_or_gender_wikidata_id" <> 'NA' AND "sex_or_gender_wikidata_id" <> '' AND NOT regexp_full_match("sex_or_gender_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'sex_or_gender' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "sex_or_gender" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "sex_or_gender" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "sex_or_gender" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("sex_or_gender", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "sex_or_gender") FILTER (WHERE "sex_or_gender" <> 'NA' AND "sex_or_gender" <> '' AND NOT regexp_full_match("sex_or_gender", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_wikidata_id") FILTER (WHERE "event_wikidata_id" <> 'NA' AND "event_wikidata_id" <> '' AND NOT regexp_full_match("event_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_link' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_link" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_link" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_link" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_link", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_link") FILTER (WHERE "event_link" <> 'NA' AND "event_link" <> '' AND NOT regexp_full_match("event_link", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_name") FILTER (WHERE "event_name" <> 'NA' AND "event_name" <> '' AND NOT regexp_full_match("event_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_part_of_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_part_of_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_part_of_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_part_of_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_part_of_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_part_of_wikidata_id") FILTER (WHERE "event_part_of_wikidata_id" <> 'NA' AND "event_part_of_wikidata_id" <> '' AND NOT regexp_full_match("event_part_of_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_part_of' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_part_of" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_part_of" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_part_of" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_part_of", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_part_of") FILTER (WHERE "event_part_of" <> 'NA' AND "event_part_of" <> '' AND NOT regexp_full_match("event_part_of", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_sport_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_sport_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_sport_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_sport_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_sport_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_sport_wikidata_id") FILTER (WHERE "event_sport_wikidata_id" <> 'NA' AND "event_sport_wikidata_id" <> '' AND NOT regexp_full_match("event_sport_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_sport' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_sport" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_sport" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_sport" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_sport", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_sport") FILTER (WHERE "event_sport" <> 'NA' AND "event_sport" <> '' AND NOT regexp_full_match("event_sport", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_part_of_sport_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_part_of_sport_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_part_of_sport_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_part_of_sport_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_part_of_sport_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_part_of_sport_wikidata_id") FILTER (WHERE "event_part_of_sport_wikidata_id" <> 'NA' AND "event_part_of_sport_wikidata_id" <> '' AND NOT regexp_full_match("event_part_of_sport_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'event_part_of_sport' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "event_part_of_sport" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "event_part_of_sport" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "event_part_of_sport" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("event_part_of_sport", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "event_part_of_sport") FILTER (WHERE "event_part_of_sport" <> 'NA' AND "event_part_of_sport" <> '' AND NOT regexp_full_match("event_part_of_sport", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'sport_wikidata_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "sport_wikidata_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "sport_wikidata_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "sport_wikidata_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("sport_wikidata_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "sport_wikidata_id") FILTER (WHERE "sport_wikidata_id" <> 'NA' AND "sport_wikidata_id" <> '' AND NOT regexp_full_match("sport_wikidata_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'sport' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "sport" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "sport" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "sport" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("sport", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "sport") FILTER (WHERE "sport" <> 'NA' AND "sport" <> '' AND NOT regexp_full_match("sport", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts1_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts1_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts1_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts1_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts1_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts1_id") FILTER (WHERE "nuts1_id" <> 'NA' AND "nuts1_id" <> '' AND NOT regexp_full_match("nuts1_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts1_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts1_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts1_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts1_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts1_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts1_name") FILTER (WHERE "nuts1_name" <> 'NA' AND "nuts1_name" <> '' AND NOT regexp_full_match("nuts1_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts2_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts2_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts2_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts2_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts2_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts2_id") FILTER (WHERE "nuts2_id" <> 'NA' AND "nuts2_id" <> '' AND NOT regexp_full_match("nuts2_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts2_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts2_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts2_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts2_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts2_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts2_name") FILTER (WHERE "nuts2_name" <> 'NA' AND "nuts2_name" <> '' AND NOT regexp_full_match("nuts2_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts3_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts3_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts3_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts3_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts3_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts3_id") FILTER (WHERE "nuts3_id" <> 'NA' AND "nuts3_id" <> '' AND NOT regexp_full_match("nuts3_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts3_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts3_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts3_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts3_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts3_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts3_name") FILTER (WHERE "nuts3_name" <> 'NA' AND "nuts3_name" <> '' AND NOT regexp_full_match("nuts3_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts2_population' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts2_population" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts2_population" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts2_population" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts2_population", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts2_population") FILTER (WHERE "nuts2_population" <> 'NA' AND "nuts2_population" <> '' AND NOT regexp_full_match("nuts2_population", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts3_population' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts3_population" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts3_population" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts3_population" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts3_population", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts3_population") FILTER (WHERE "nuts3_population" <> 'NA' AND "nuts3_population" <> '' AND NOT regexp_full_match("nuts3_population", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts2_gdp' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts2_gdp" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts2_gdp" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts2_gdp" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts2_gdp", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts2_gdp") FILTER (WHERE "nuts2_gdp" <> 'NA' AND "nuts2_gdp" <> '' AND NOT regexp_full_match("nuts2_gdp", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts3_gdp' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts3_gdp" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts3_gdp" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts3_gdp" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts3_gdp", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts3_gdp") FILTER (WHERE "nuts3_gdp" <> 'NA' AND "nuts3_gdp" <> '' AND NOT regexp_full_match("nuts3_gdp", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts0_id' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts0_id" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts0_id" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts0_id" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts0_id", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts0_id") FILTER (WHERE "nuts0_id" <> 'NA' AND "nuts0_id" <> '' AND NOT regexp_full_match("nuts0_id", ' +')) AS BIGINT) AS distintos
FROM medal_feed
UNION ALL
SELECT 'nuts0_name' AS column_name, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE "nuts0_name" IS NULL) AS BIGINT) AS nulos,
       CAST(count(*) FILTER (WHERE "nuts0_name" = 'NA') AS BIGINT) AS na,
       CAST(count(*) FILTER (WHERE "nuts0_name" = '') AS BIGINT) AS vacios,
       CAST(count(*) FILTER (WHERE regexp_full_match("nuts0_name", ' +')) AS BIGINT) AS solo_espacios,
       CAST(count(DISTINCT "nuts0_name") FILTER (WHERE "nuts0_name" <> 'NA' AND "nuts0_name" <> '' AND NOT regexp_full_match("nuts0_name", ' +')) AS BIGINT) AS distintos
FROM medal_feed
