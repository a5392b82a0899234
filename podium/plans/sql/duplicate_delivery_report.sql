WITH per_day AS (
    SELECT "medalist_wikidata_id", "medalist_link", "medalist_name", "medal", "delegation_wikidata_id", "delegation_link", "delegation_name", "country_medal_wikidata_id", "country_medal", "country_medal_code2", "country_medal_code3", "country_medal_ioc_country_code", "country_medal_nuts_code", "date_of_birth", "place_of_birth_wikidata_id", "place_of_birth", "place_of_birth_located_in_wikidata_id", "place_of_birth_located_in", "place_of_birth_coordinates", "lat", "lon", "sex_or_gender_wikidata_id", "sex_or_gender", "event_wikidata_id", "event_link", "event_name", "event_part_of_wikidata_id", "event_part_of", "event_sport_wikidata_id", "event_sport", "event_part_of_sport_wikidata_id", "event_part_of_sport", "sport_wikidata_id", "sport", "nuts1_id", "nuts1_name", "nuts2_id", "nuts2_name", "nuts3_id", "nuts3_name", "nuts2_population", "nuts3_population", "nuts2_gdp", "nuts3_gdp", "nuts0_id", "nuts0_name", stage_day, count(*) AS n FROM medal_feed GROUP BY ALL
),
marked AS (
    SELECT stage_day, n, min(stage_day) OVER (PARTITION BY "medalist_wikidata_id", "medalist_link", "medalist_name", "medal", "delegation_wikidata_id", "delegation_link", "delegation_name", "country_medal_wikidata_id", "country_medal", "country_medal_code2", "country_medal_code3", "country_medal_ioc_country_code", "country_medal_nuts_code", "date_of_birth", "place_of_birth_wikidata_id", "place_of_birth", "place_of_birth_located_in_wikidata_id", "place_of_birth_located_in", "place_of_birth_coordinates", "lat", "lon", "sex_or_gender_wikidata_id", "sex_or_gender", "event_wikidata_id", "event_link", "event_name", "event_part_of_wikidata_id", "event_part_of", "event_sport_wikidata_id", "event_sport", "event_part_of_sport_wikidata_id", "event_part_of_sport", "sport_wikidata_id", "sport", "nuts1_id", "nuts1_name", "nuts2_id", "nuts2_name", "nuts3_id", "nuts3_name", "nuts2_population", "nuts3_population", "nuts2_gdp", "nuts3_gdp", "nuts0_id", "nuts0_name") AS first_day FROM per_day
)
SELECT stage_day, CAST(sum(n) AS BIGINT) AS filas, CAST(count(*) AS BIGINT) AS distintos,
       CAST(sum(n) - count(*) AS BIGINT) AS repetidas,
       CAST(coalesce(sum(n) FILTER (WHERE stage_day > first_day), 0) AS BIGINT) AS reentregadas
FROM marked GROUP BY stage_day
