"""Bronze layer: the feed split into accepted rows and a quarantine, stamped with the load time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.quarantine import accept, quarantine
from podium.schema import FEED_COLUMNS, STAGING_COLUMNS


def load_stamp(loaded_at: dt.datetime | None = None) -> Column:
    """One timestamp for every row of a run; pass ``loaded_at`` for repeatable runs."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def bronze_medalists_raw(feed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rows with a name and an exact ``gold``/``silver``/``bronze`` medal, values as delivered."""
    return accept(feed).select(*FEED_COLUMNS, "stage_day", load_stamp(loaded_at).alias("_loaded_at"))


def bronze_medalists_rejected(feed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every other row, all columns unchanged, with the reason naming each failed rule."""
    return quarantine(feed).select(
        *FEED_COLUMNS, *STAGING_COLUMNS, "rejection_reason", load_stamp(loaded_at).alias("_loaded_at")
    )
