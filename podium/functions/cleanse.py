"""Cleaning and safe typing of all-text feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.schema import MISSING

# Exactly YYYY-MM-DD with ASCII digits; the calendar check is done by the parser.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optional sign, digits and at most one decimal point with digits on at least one side.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c, sentinels=(MISSING,)) -> Column:
    """NULL when the value equals one of ``sentinels`` exactly, else the value."""
    c = _col(c)
    cond = None
    for s in sentinels:
        cond = (c == F.lit(s)) if cond is None else (cond | (c == F.lit(s)))
    return F.when(cond, F.lit(None).cast("string")).otherwise(c)


def clean(c) -> Column:
    """The feed's missing sentinel ``'NA'`` becomes NULL; nothing is trimmed or recased."""
    return F.nullif(_col(c), F.lit(MISSING))


def safe_date(c) -> Column:
    """Text to date: only ``YYYY-MM-DD`` naming a real calendar day parses, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def safe_double(c) -> Column:
    """Text to double: plain signed decimals only (no spaces, commas, exponents, NaN)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the keys joined by ``'|'``; NULL if any key is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(_col(c))
    return F.md5(F.concat(*parts))


def has_prefix(c, prefix: str) -> Column:
    """True when the text starts with ``prefix`` (case-sensitive)."""
    return _col(c).startswith(prefix)
