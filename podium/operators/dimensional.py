"""Dimension building: entities, best row per key, unknown members, hierarchies, star joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, mapping: dict) -> DataFrame:
    """Select and rename: ``{output_name: column or expression}``."""
    return df.select(*[_col(v).alias(k) for k, v in mapping.items()])


def extract_entity(df: DataFrame, mapping: dict, require=None) -> DataFrame:
    """Distinct whole rows of a projection, optionally keeping rows whose ``require`` columns are set.

    Distinct is per row, not per key: two spellings under one key give two rows.
    Runs as a partial (map-side) plus final aggregate, so hot values are combined
    before the shuffle.
    """
    out = project(df, mapping)
    if require:
        out = out.dropna(subset=list(require) if not isinstance(require, str) else [require])
    return out.distinct()


def best_row(df: DataFrame, keys, order_by, payload) -> DataFrame:
    """One whole row per key: the first by ``order_by``, ties by the smallest payload values, NULLs last.

    ``order_by`` is a list of ``(column, nulls_last)`` sorted ascending; pass a
    negated number (for example ``-F.unix_micros(ts)``) for descending order.
    The choice is an aggregate (``min`` of a struct), so it combines partially on
    the map side and a hot key never gathers all of its rows into one task, as a
    ``row_number`` window would. NULL keys form one group, as in SQL ``GROUP BY``.
    ``payload`` names the columns carried from the chosen row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sort_fields = []
    for i, (c, nulls_last) in enumerate(order_by):
        c = _col(c)
        sort_fields.append((c.isNull() if nulls_last else c.isNotNull()).alias(f"_o{i}n"))
        sort_fields.append(c.alias(f"_o{i}"))
    payload = list(payload)
    for p in payload:
        sort_fields += [F.col(p).isNull().alias(f"_missing_{p}"), F.col(p).alias(p)]
    packed = F.struct(*sort_fields)
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[p].alias(p) for p in payload])


def add_unknown(df: DataFrame, values: dict) -> DataFrame:
    """Append one literal row (the unknown member), always, also to an empty table."""
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    row = spark.range(1).select(*[F.lit(values.get(name)).cast(types[name]).alias(name) for name in df.columns])
    return df.unionByName(row)


def stack_levels(df: DataFrame, levels: list[dict]) -> DataFrame:
    """Unpivot column groups into rows in one scan.

    Each level is ``{output_name: column}`` with the same output names in every
    level; the result has one row per input row and level.
    """
    names = list(levels[0].keys())
    structs = [F.struct(*[_col(level[n]).alias(n) for n in names]) for level in levels]
    return df.select(F.inline(F.array(*structs)))


def flatten_hierarchy(nodes: DataFrame, id_col: str, parent_col: str, leaf: DataFrame, levels: list[dict]) -> DataFrame:
    """Walk parent links upwards from ``leaf`` with left joins, one per ancestor level.

    ``levels`` lists, from the nearest ancestor upwards, ``{output_name: node_column}``
    to take from that ancestor. Joins are by id only; a missing ancestor makes it
    and everything above it NULL. The node table is small (bounded by the region
    code list), so each join is a broadcast hash join chosen at runtime by AQE.
    """
    out = leaf
    link = parent_col
    for depth, wanted in enumerate(levels):
        alias = f"_a{depth}"
        anc = nodes.select(
            F.col(id_col).alias(f"{alias}_id"),
            F.col(parent_col).alias(f"{alias}_parent"),
            *[F.col(src).alias(f"{alias}_{dst}") for dst, src in wanted.items()],
        )
        out = out.join(anc, out[link] == anc[f"{alias}_id"], "left")
        out = out.withColumnsRenamed({f"{alias}_{dst}": dst for dst in wanted})
        out = out.drop(f"{alias}_id")
        link = f"{alias}_parent"
    return out.drop(*[f"_a{d}_parent" for d in range(len(levels))])


def keep_known(df: DataFrame, dim: DataFrame, on: str, dim_key: str | None = None) -> DataFrame:
    """Rows whose key appears in the dimension (``IN`` subquery as a left semi join)."""
    dim_key = dim_key or on
    keys = dim.select(F.col(dim_key).alias("_k"))
    return df.join(keys, df[on] == keys["_k"], "left_semi")


def counts_by(fact: DataFrame, key: str, counts: dict) -> DataFrame:
    """Aggregate the fact per key: ``{name: aggregate column}``."""
    return fact.groupBy(key).agg(*[c.alias(n) for n, c in counts.items()])


def with_counts(dim: DataFrame, dim_key: str, fact: DataFrame, fact_key: str, counts: dict) -> DataFrame:
    """Left-join per-key fact counts onto the dimension, 0 for members without facts.

    The fact is aggregated before the join, so only one row per key crosses the
    shuffle; each dimension row (also repeated spellings of one key) gets the full count.
    """
    agg = counts_by(fact, fact_key, counts).withColumnRenamed(fact_key, "_fk")
    out = dim.join(agg, dim[dim_key] == agg["_fk"], "left").drop("_fk")
    return out.select(*dim.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in counts])


def union_all(frames) -> DataFrame:
    """``UNION ALL`` by column name."""
    return reduce(DataFrame.unionByName, frames)
