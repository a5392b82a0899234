"""Scans and sinks for the feed and the built tables."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.schema import FEED_COLUMNS, STAGED_FEED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged feed with its declared schema, bound by column name (46 text columns + staging)."""
    return spark.read.schema(STAGED_FEED_SCHEMA).parquet(table_path(data_dir, "medal_feed"))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other input table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table written by :func:`write_table`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def write_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Replace a table under ``root``; returns its path.

    Zstandard also packs the hexadecimal keys, which Snappy stores at full length.
    """
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


# Options for text CSV that keep every value: RFC 4180 quote doubling, no trimming,
# NULL as an empty unquoted field and '' as a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On reading, an unquoted empty field comes back as the null token and a quoted
# empty field as ''. The token is a lone NUL character, which text fields do not hold.
CSV_NULL_TOKEN = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_TOKEN,
    "mode": "FAILFAST",
}


# A file whose values have line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 200_000


def write_csv_text(df: DataFrame, path: str) -> str:
    """Write text columns as header CSV files that :func:`read_raw_csv` reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


class MissingColumnsError(ValueError):
    """A CSV header lacks declared columns."""


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """The files below ``path``, those with equal header lines together, and whether values in them have line breaks.

    Only file names and headers reach the driver.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.when(F.col("_metadata.file_block_start") == 0, F.col("value")).alias("value"),
        F.monotonically_increasing_id().alias("line"),
        # A line break inside a value leaves a quote open.
        (F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1).alias("open"),
    )
    first = F.when(F.col("value").isNotNull(), F.col("line"))
    headers = lines.groupBy("file").agg(F.min_by("value", first).alias("header"), F.bool_or("open").alias("broken"))
    groups = headers.groupBy("header", "broken").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [([unquote(file) for file in group.files], group.broken) for group in groups.orderBy("header", "broken").collect()]


def read_raw_csv(spark: SparkSession, path: str, columns=FEED_COLUMNS) -> DataFrame:
    """Read header CSV with every declared column as text, binding columns by header name.

    ``'NA'`` stays text, NULL stays NULL and ``''`` stays ``''``. Files may have their
    columns in different orders, and further columns: each header layout is read by
    itself. If a file lacks a declared column the read fails. A file is read by many tasks,
    unless a value in it has a line break.
    """
    layouts = []
    for files, broken in _files_by_header(spark, path):
        header = spark.read.options(**CSV_READ_OPTIONS).csv(files[0]).columns
        missing = [c for c in columns if c not in header]
        if missing:
            raise MissingColumnsError(f"CSV header of {files[0]} lacks declared columns: {missing}")
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).options(enforceSchema=False, multiLine=broken).csv(files)
        layouts.append(rows.select(*[F.col(c) for c in columns]))
    if not layouts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    return reduce(DataFrame.unionByName, layouts)
