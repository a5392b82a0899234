"""Column expressions built from ``pyspark.sql.functions`` only (no UDFs)."""

from podium.functions.cleanse import clean, has_prefix, nullify, safe_date, safe_double, surrogate_key
from podium.functions.dates import SPANISH_MONTHS, age_at, age_band, month_name, quarter_label

__all__ = [
    "clean", "has_prefix", "nullify", "safe_date", "safe_double", "surrogate_key",
    "SPANISH_MONTHS", "age_at", "age_band", "month_name", "quarter_label",
]
