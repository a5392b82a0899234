"""Column lists and schemas of the raw medal feed."""

from pyspark.sql import types as T

# The 46 text columns of the feed, in the bronze projection's order.
FEED_COLUMNS = [
    "medalist_wikidata_id", "medalist_link", "medalist_name", "medal",
    "delegation_wikidata_id", "delegation_link", "delegation_name",
    "country_medal_wikidata_id", "country_medal", "country_medal_code2",
    "country_medal_code3", "country_medal_ioc_country_code", "country_medal_nuts_code",
    "date_of_birth", "place_of_birth_wikidata_id", "place_of_birth",
    "place_of_birth_located_in_wikidata_id", "place_of_birth_located_in",
    "place_of_birth_coordinates", "lat", "lon",
    "sex_or_gender_wikidata_id", "sex_or_gender",
    "event_wikidata_id", "event_link", "event_name", "event_part_of_wikidata_id",
    "event_part_of", "event_sport_wikidata_id", "event_sport",
    "event_part_of_sport_wikidata_id", "event_part_of_sport", "sport_wikidata_id", "sport",
    "nuts1_id", "nuts1_name", "nuts2_id", "nuts2_name", "nuts3_id", "nuts3_name",
    "nuts2_population", "nuts3_population", "nuts2_gdp", "nuts3_gdp",
    "nuts0_id", "nuts0_name",
]

# Columns the staging layer adds to every feed row.
STAGING_COLUMNS = ["source_file", "stage_day", "extracted_at"]

FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

STAGED_FEED_SCHEMA = T.StructType(
    FEED_TEXT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("stage_day", T.DateType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
    ]
)

# Accepted medal values, exact text.
MEDAL_TYPES = ["gold", "silver", "bronze"]

# Sentinel the source writes for a missing value.
MISSING = "NA"

# Key of the unknown member in the country, sport and discipline entities.
UNKNOWN_KEY = "N/A"
