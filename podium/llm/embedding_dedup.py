"""Near-duplicate embeddings: candidates by the signs of random projections, links by their exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from podium.llm.components import connected_components, merge_links
from podium.llm.rows import append_columns, materialise

BUCKET = 64  # vectors of a mean bucket
BLOCK = 1024  # vectors of a bucket that are compared in one step
SEED = 20_240_726


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Signs in a key and number of tables, so that a pair at the threshold shares a key with chance ``recall``.

    One more sign halves the buckets, so keys grow with the logarithm of the
    vectors and a bucket holds as many at any size.
    """
    signs = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET)) if vectors > BUCKET else 4)
    alike = 1 - math.acos(cosine) / math.pi
    return signs, math.ceil(math.log(1 - recall) / math.log1p(-(alike**signs)))


def _keys(unit: np.ndarray, signs: int, tables: int) -> np.ndarray:
    planes = np.random.default_rng([SEED, unit.shape[1]]).standard_normal((unit.shape[1], tables * signs))
    bits = (unit @ planes > 0).reshape(len(unit), tables, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def _sound(vector: pa.Scalar) -> np.ndarray | None:
    """The vector, or nothing if it is null, zero, or holds null or non-finite components."""
    if not vector.is_valid or vector.values.null_count:
        return None
    numbers = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
    return numbers + 0.0 if np.isfinite(numbers).all() and numbers.any() else None


def near_vectors(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.998
) -> DataFrame:
    """Group vectors whose cosine is ``cosine`` or more, directly or through others.

    Returns a row for each row of ``df``: ``id`` (long), ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id of the group) and ``kept`` (the id names
    its group). No link is below the threshold; ``recall`` is the chance to find a
    link right at it, and closer pairs are found more surely. Vectors that are
    null, zero, or hold null or non-finite components link with nothing, and so
    do vectors of different lengths. Equal vectors are compared once and counted.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))

    def compute(batch: pa.RecordBatch) -> list[list]:
        found = [_sound(v) for v in batch.column(1)]
        return [[None if v is None else v.tobytes() for v in found]]

    rows = append_columns(rows, [StructField("content", BinaryType())], compute).select(
        "id", "content", F.sha2("content", 256).alias("digest")
    )
    rows = materialise(rows, "vectors")
    distinct = rows.where("content is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("content").alias("content")
    )
    distinct = materialise(distinct.where("first_id is not null"), "distinct-vectors")
    found = materialise(_linked(distinct, cosine, *table_sizes(distinct.count(), cosine, recall)), "vector-links")

    links = found.groupBy("first_id").agg(F.sum("others").alias("others"))
    stars = found.where("star <> first_id").select(F.col("first_id").alias("src"), F.col("star").alias("dst"))
    groups = connected_components(stars.distinct())
    named = distinct.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
    named = named.select(
        "digest",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    out = rows.select("id", "digest").join(named, "digest", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def _linked(distinct: DataFrame, cosine: float, signs: int, tables: int) -> DataFrame:
    """For each vector with links in a bucket: ``others`` linked there, and the ``star`` of its group there."""

    def compute(batch: pa.RecordBatch) -> list[list]:
        vectors = [np.frombuffer(v.as_py()) for v in batch.column("content")]
        keys, units = [None] * len(vectors), [None] * len(vectors)
        for size in {len(v) for v in vectors}:
            at = [i for i, v in enumerate(vectors) if len(v) == size]
            block = np.stack([vectors[i] for i in at])
            block /= np.abs(block).max(axis=1, keepdims=True)
            block /= np.linalg.norm(block, axis=1, keepdims=True)
            for i, key, unit in zip(at, _keys(block, signs, tables), block):
                keys[i], units[i] = key, unit.tobytes()
        return [keys, units, [len(v) for v in vectors]]

    keyed = append_columns(
        distinct.select("first_id", "copies", "content"),
        [StructField("keys", ArrayType(LongType())), StructField("unit", BinaryType()), StructField("size", LongType())],
        compute,
    ).drop("content")
    keyed = materialise(keyed, "vector-keys")
    placed = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    # Large buckets are cut into parts, and each pair of parts is compared by itself.
    counts = placed.groupBy("table", "key", "size").count().where(F.col("count") > BLOCK)
    parts = counts.select("table", "key", "size", F.ceil(F.col("count") / BLOCK).alias("parts"))
    placed = placed.join(parts, ["table", "key", "size"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("first_id"), F.col("parts"))
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    bucket = ["table", "key", "size", "low", "high"]
    placed = placed.select(
        "table", "key", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "first_id", "copies", "keys", "unit",
    )
    placed = placed.repartition(*bucket).sortWithinPartitions(*bucket)

    def joined(rows: pa.Table) -> pa.RecordBatch | None:
        if rows.num_rows < 2:
            return None
        table, low, high = (rows.column(c)[0].as_py() for c in ("table", "low", "high"))
        ids, copies, own = (rows.column(c).to_numpy() for c in ("first_id", "copies", "own"))
        unit = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(ids), -1)
        keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        others, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(ids), BLOCK):
            left, right = np.nonzero(unit[start : start + BLOCK] @ unit.T >= cosine)
            left += start
            new = (left < right) & ((low == high) | (own[left] != own[right]))
            left, right = left[new], right[new]
            # A pair counts in the first table that holds both.
            new = np.ones(len(left), bool)
            for earlier in range(table):
                new &= keys[left, earlier] != keys[right, earlier]
            left, right = left[new], right[new]
            others += np.bincount(left, copies[right], len(ids)).astype(np.int64)
            others += np.bincount(right, copies[left], len(ids)).astype(np.int64)
            label = merge_links(label, left, right)
        first = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(first, label, ids)
        at = np.flatnonzero(others)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[at]), pa.array(others[at]), pa.array(first[label[at]])], names=["first_id", "others", "star"]
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        before = None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy() for c in bucket])
            starts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1)]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                place = places[:, start].tolist()
                if place != before and held:
                    if found := joined(pa.Table.from_batches(held)):
                        yield found
                    held = []
                before = place
                held.append(batch.slice(start, end - start))
        if held and (found := joined(pa.Table.from_batches(held))):
            yield found

    return placed.mapInArrow(find, "first_id long, others long, star long")
