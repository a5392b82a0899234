"""Date parts, ages and the report's labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the report shows them.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# Year of the Games that ages are measured against.
GAMES_YEAR = 2024


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_at(birth_date, year: int = GAMES_YEAR) -> Column:
    """Age as ``year`` minus the birth year (the birthday is ignored); NULL for a NULL date."""
    return (F.lit(year) - F.year(_col(birth_date))).cast("int")


def age_band(age, width: int = 5) -> Column:
    """Band text ``'b-(b+width-1)'`` with b = floor(age / width) * width, each part at least two digits."""
    a = _col(age)
    b = (F.floor(a / F.lit(width)) * F.lit(width)).cast("int")
    return F.when(a.isNotNull(), F.format_string("%02d-%02d", b, b + F.lit(width - 1)))


def month_name(month, names=SPANISH_MONTHS) -> Column:
    """Month name from a month number using an explicit list (locale independent)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(month).cast("int"))


def quarter_label(quarter) -> Column:
    """``'Qtr n'`` for quarter number n."""
    return F.concat(F.lit("Qtr "), _col(quarter).cast("string"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
