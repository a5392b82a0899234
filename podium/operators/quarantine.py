"""Split a feed into accepted rows and a quarantine whose rows name every failed rule.

Both sides come from one predicate evaluated with three-valued logic folded to
true/false, so accepted plus rejected rows always equal the input, row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.schema import MEDAL_TYPES

NAME_RULE_MESSAGE = "medalist_name es NULL"
MEDAL_RULE_MESSAGE = "medal inválido: "
REASON_SEPARATOR = " | "


def name_ok(name="medalist_name") -> Column:
    return F.col(name).isNotNull()


def medal_ok(medal="medal", accepted=MEDAL_TYPES) -> Column:
    """True only for an exact accepted value; a NULL medal is false, never NULL."""
    return F.coalesce(F.col(medal).isin(*accepted), F.lit(False))


def accepted_condition(name="medalist_name", medal="medal", accepted=MEDAL_TYPES) -> Column:
    return name_ok(name) & medal_ok(medal, accepted)


def rejection_reason(name="medalist_name", medal="medal", accepted=MEDAL_TYPES) -> Column:
    """Names each failed rule: the name rule first, then the medal rule with the offending value."""
    medal_msg = F.concat(F.lit(MEDAL_RULE_MESSAGE), F.coalesce(F.col(medal), F.lit("NULL")))
    bad_name = ~name_ok(name)
    bad_medal = ~medal_ok(medal, accepted)
    return (
        F.when(bad_name & bad_medal, F.concat(F.lit(NAME_RULE_MESSAGE + REASON_SEPARATOR), medal_msg))
        .when(bad_name, F.lit(NAME_RULE_MESSAGE))
        .otherwise(medal_msg)
    )


def accept(df: DataFrame, name="medalist_name", medal="medal", accepted=MEDAL_TYPES) -> DataFrame:
    """Rows passing every rule.

    Written as a plain ``IS NOT NULL AND IN`` filter (a NULL medal fails it just
    the same), so both predicates reach the Parquet scan as pushed filters.
    """
    return df.where(F.col(name).isNotNull() & F.col(medal).isin(*accepted))


def quarantine(df: DataFrame, name="medalist_name", medal="medal", accepted=MEDAL_TYPES) -> DataFrame:
    """The exact complement of :func:`accept`, with a ``rejection_reason`` column."""
    return df.where(~accepted_condition(name, medal, accepted)).withColumn(
        "rejection_reason", rejection_reason(name, medal, accepted)
    )
