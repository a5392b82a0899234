"""The declared check suite and the individual check queries over the built tables.

Rules come from a small rule table (one row per declared check: table, columns,
kind, severity, parameters). It is configuration of fixed size, so it is read
on the driver to plan the checks; every check then runs as a Spark aggregate or
anti join over its whole table.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators import quality as Q
from podium.operators.dimensional import union_all
from podium.plans.model import BRONZE_TABLES, GOLD_TABLES, SILVER_TABLES
from podium.schema import MEDAL_TYPES

SOURCE_TABLE = "source"


def load_rules(rules: DataFrame) -> list[dict]:
    """The rule table as a list of dicts, in rule order."""
    return [r.asDict() for r in rules.orderBy("rule_id").collect()]


def _table(tables: dict, name: str) -> DataFrame:
    return tables["medal_feed"] if name == SOURCE_TABLE else tables[name]


def _count(df: DataFrame) -> DataFrame:
    return df.select(F.count(F.lit(1)).cast("bigint").alias("failures"))


def _rows_failures(df: DataFrame, rule: dict) -> DataFrame:
    """One row ``(rule_id, failures)`` for a keyed rule (unique, accepted values, relationship, combination)."""
    kind, cols, params = rule["kind"], list(rule["column_names"]), list(rule["params"] or [])
    if kind == "unique":
        failures = _count(Q.unique(df, cols[0]))
    elif kind == "accepted_values":
        failures = _count(Q.accepted_values(df, cols[0], params))
    elif kind == "relationship":
        raise ValueError("relationship rules need the parent table")
    elif kind == "unique_combination":
        failures = _count(Q.unique_combination(df, cols))
    else:
        raise ValueError(f"unknown rule kind {kind}")
    return failures.select(F.lit(rule["rule_id"]).alias("rule_id"), "failures")


def rule_failures(tables: dict, rules: list[dict]) -> DataFrame:
    """``(rule_id, failures)`` for every rule.

    Row-level rules (``not_null``, ``date_range``) of one table are evaluated in a
    single aggregate pass over that table; keyed rules each run one aggregate or
    anti join.
    """
    parts = []
    row_rules = defaultdict(list)
    for rule in rules:
        if rule["kind"] in ("not_null", "date_range"):
            row_rules[rule["table_name"]].append(rule)
    for table, trs in row_rules.items():
        df = _table(tables, table)
        aggs = []
        for rule in trs:
            col = rule["column_names"][0]
            if rule["kind"] == "not_null":
                cond = F.col(col).isNull()
            else:
                lo, hi = rule["params"][0], rule["params"][1]
                cond = Q.out_of_range(df, col, F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
            aggs.append(F.count_if(cond).cast("bigint").alias(rule["rule_id"]))
        wide = df.agg(*aggs)
        pairs = F.array(*[F.struct(F.lit(r["rule_id"]).alias("rule_id"), F.col(r["rule_id"]).alias("failures")) for r in trs])
        parts.append(wide.select(F.inline(pairs)))
    for rule in rules:
        kind = rule["kind"]
        if kind in ("not_null", "date_range"):
            continue
        df = _table(tables, rule["table_name"])
        if kind == "relationship":
            parent, parent_col = rule["params"][0], rule["params"][1]
            orphans = Q.relationship(df, rule["column_names"][0], _table(tables, parent), parent_col)
            part = orphans.select(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures")).select(
                F.lit(rule["rule_id"]).alias("rule_id"), "failures"
            )
        else:
            part = _rows_failures(df, rule)
        parts.append(part)
    return union_all(parts)


def check_summary(tables: dict, rules_df: DataFrame) -> DataFrame:
    """One row per rule: ``rule_id, table_name, kind, severity, failures, status``."""
    rules = load_rules(rules_df)
    failures = rule_failures(tables, rules)
    meta = rules_df.select("rule_id", "table_name", "kind", "severity")
    joined = meta.join(failures, "rule_id", "left")
    fails = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return joined.select(
        "rule_id", "table_name", "kind", "severity", fails.alias("failures"), Q.status(fails, F.col("severity")).alias("status")
    )


def table_layer(table_name) -> Column:
    """Layer of a checked table: ``source`` for the feed, else the layer that builds it."""
    layer = F.lit(None).cast("string")
    for name, tables in [("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES)]:
        layer = F.when(F.col(table_name).isin(tables), name).otherwise(layer)
    return F.when(F.col(table_name) == SOURCE_TABLE, "source").otherwise(layer)


def check_summary_by_layer(summary: DataFrame) -> DataFrame:
    """Roll the per-rule check report up per layer, for alerting on a build.

    One row per layer with rules: ``layer, rules, failing_rules, failures, errors,
    warnings, status``, where ``errors``/``warnings`` count failing rules by
    severity and ``status`` is the worst rule status (fail, then warn, then pass).
    The report has one row per declared rule, so this is a small aggregate.
    """
    by_layer = summary.groupBy(table_layer("table_name").alias("layer")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rules"),
        F.count_if(F.col("failures") > 0).cast("bigint").alias("failing_rules"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.count_if(F.col("status") == "fail").cast("bigint").alias("errors"),
        F.count_if(F.col("status") == "warn").cast("bigint").alias("warnings"),
    )
    worst = F.when(F.col("errors") > 0, "fail").when(F.col("warnings") > 0, "warn").otherwise("pass")
    return by_layer.select("*", worst.alias("status"))


def check_key_not_null(tables: dict, rules_df: DataFrame) -> DataFrame:
    rules = [r for r in load_rules(rules_df) if r["kind"] == "not_null" and r["table_name"] != SOURCE_TABLE]
    failures = rule_failures(tables, rules)
    meta = rules_df.where((F.col("kind") == "not_null") & (F.col("table_name") != SOURCE_TABLE)).select(
        "rule_id", "table_name", F.col("column_names")[0].alias("column_name")
    )
    return meta.join(failures, "rule_id", "left").select(
        "rule_id", "table_name", "column_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")
    )


def _keyed(tables: dict, rules_df: DataFrame, kind: str, build, value_name: str, count_name: str) -> DataFrame:
    rules = [r for r in load_rules(rules_df) if r["kind"] == kind and r["table_name"] != SOURCE_TABLE]
    parts = []
    for rule in rules:
        found = build(rule)
        parts.append(
            found.select(
                F.lit(rule["rule_id"]).alias("rule_id"),
                F.lit(rule["table_name"]).alias("table_name"),
                F.col("value").cast("string").alias(value_name),
                F.col(count_name).cast("bigint").alias(count_name),
            )
        )
    if not parts:
        spark = rules_df.sparkSession
        return spark.createDataFrame([], f"rule_id string, table_name string, {value_name} string, {count_name} bigint")
    return union_all(parts)


def check_key_unique(tables: dict, rules_df: DataFrame) -> DataFrame:
    return _keyed(
        tables, rules_df, "unique",
        lambda r: Q.unique(_table(tables, r["table_name"]), r["column_names"][0]),
        "key_value", "occurrences",
    )


def check_accepted_values(tables: dict, rules_df: DataFrame) -> DataFrame:
    return _keyed(
        tables, rules_df, "accepted_values",
        lambda r: Q.accepted_values(_table(tables, r["table_name"]), r["column_names"][0], list(r["params"])),
        "bad_value", "rows",
    )


def check_relationships(tables: dict, rules_df: DataFrame) -> DataFrame:
    return _keyed(
        tables, rules_df, "relationship",
        lambda r: Q.relationship(
            _table(tables, r["table_name"]), r["column_names"][0], _table(tables, r["params"][0]), r["params"][1]
        ),
        "orphan_value", "rows",
    )


def check_source_rules(feed: DataFrame) -> DataFrame:
    """Source warnings on the feed as delivered: missing names, missing medals, medals outside the list."""
    counts = feed.agg(
        F.count_if(F.col("medalist_name").isNull()).alias("medalist_name_not_null"),
        F.count_if(F.col("medal").isNull()).alias("medal_not_null"),
        F.count_distinct(F.when(~F.col("medal").isin(*MEDAL_TYPES), F.col("medal"))).alias("medal_accepted_values"),
    )
    names = ["medalist_name_not_null", "medal_not_null", "medal_accepted_values"]
    rows = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failures")) for n in names]))
    )
    return rows.select(
        "check_name", "failures", F.lit("warn").alias("severity"), Q.status(F.col("failures"), F.lit("warn")).alias("status")
    )


def check_athlete_event_unique(medalla: DataFrame) -> DataFrame:
    return Q.unique_combination(medalla, ["wikidata_id_atleta", "wikidata_id_evento"])


def check_birth_date_range(atleta: DataFrame, lo: str = "1900-01-01", hi: str = "2008-12-31") -> DataFrame:
    return Q.date_range(atleta, "fecha_nacimiento", lo, hi).select("wikidata_id_atleta", "fecha_nacimiento")


def check_coordinates(lugar: DataFrame) -> DataFrame:
    return Q.coordinates(lugar, "latitud", "longitud").select("wikidata_id_lugar", "latitud", "longitud")


def check_parts_sum(dim_pais: DataFrame) -> DataFrame:
    return Q.parts_sum(dim_pais, "total_medallas", ["medallas_oro", "medallas_plata", "medallas_bronce"]).select(
        "id_pais", "nombre", "total_medallas", F.col("suma_calculada").cast("bigint").alias("suma_calculada")
    )


def check_id_format(model) -> DataFrame:
    """Ids not starting with ``Q`` in five silver tables; the unknown member passes where it is defined."""
    frames = {
        "silver_pais": (model.silver_pais, "wikidata_id_pais"),
        "silver_deporte": (model.silver_deporte, "wikidata_id_deporte"),
        "silver_disciplina": (model.silver_disciplina, "wikidata_id_disciplina"),
        "silver_atleta": (model.silver_atleta, "wikidata_id_atleta"),
        "silver_evento": (model.silver_evento, "wikidata_id_evento"),
    }
    exempt = {"silver_pais": ["N/A"], "silver_deporte": ["N/A"], "silver_disciplina": ["N/A"]}
    return Q.id_format(frames, "Q", exempt)


def layer_row_counts(tables: dict, keys: dict) -> DataFrame:
    """Row count and NULL-key row count of every table, one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        key = keys.get(name)
        null_keys = F.count_if(F.col(key).isNull()) if key else F.lit(0)
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"), null_keys.cast("bigint").alias("null_key_rows")
            ).select(F.lit(name).alias("table_name"), "row_count", "null_key_rows")
        )
    return union_all(parts)
