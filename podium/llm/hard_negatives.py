"""Hard negatives for training embeddings: rows of another label that lie almost as near to an anchor as its own kind.

Vectors are scaled to whole numbers, so all scores are exact. Scores of several
rows come from one product: their components, shifted to be zero or more, are
packed into separate fields of one wide number, which is multiplied with the
anchor's component. The sum over all components then holds each row's score in
a field of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from podium.llm.rows import materialise

EXACT = 53  # bits of a whole number that double precision holds exactly
FURTHEST = 1 << 55  # larger scores count as this one
ROWS = 4096  # rows that are compared with a block of anchors at once
ANCHORS = 512

Block = dict[str, np.ndarray]  # columns of some rows


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each row; both hold whole numbers, a vector in each row."""
    size = anchors.shape[1]
    low, low_row = int(anchors.min(initial=0)), int(rows.min(initial=0))
    most = size * (int(anchors.max(initial=0)) - low) * (int(rows.max(initial=0)) - low_row)
    width = max(1, most.bit_length())
    kind = np.float64 if width <= EXACT else object  # beyond double precision, Python's own whole numbers
    fields = max(1, EXACT // width)
    packed = np.zeros((-(-len(rows) // fields), size), kind)
    for field in range(fields):
        part = rows[field::fields].astype(kind) - low_row
        packed[: len(part)] += part * 2 ** (field * width)
    wide = (anchors.astype(kind) - low) @ packed.T
    wide = wide.astype(np.int64) if kind is np.float64 else wide
    unpacked = np.stack([(wide >> field * width) & ((1 << width) - 1) for field in range(fields)], axis=2)
    scores = unpacked.reshape(len(anchors), -1)[:, : len(rows)]
    of_anchor, of_row = (x.astype(object if kind is object else np.int64).sum(axis=1) for x in (anchors, rows))
    scores = scores + (low_row * of_anchor)[:, None] + low * of_row - size * low * low_row
    return np.clip(scores, -FURTHEST, FURTHEST).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``most`` highest allowed scores of each row, ties by column."""
    if scores.shape[1] > most:
        bound = np.partition(np.where(allowed, scores, -FURTHEST - 1), -most, axis=1)[:, -most]
        allowed = allowed & (scores >= bound[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    within = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[within], column[within]


def _blocks(df: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` rows with vectors of one length in each row: a list for each column, in the order of ``id``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by("id")
            sizes = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
            for size in np.unique(sizes):
                alike = table.filter(pa.array(sizes == size)).combine_chunks()
                for start in range(0, len(alike), most):
                    part = alike.slice(start, most)
                    columns = [pa.concat_arrays(c.chunks) for c in part.columns]
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), c) for c in columns]
                    yield pa.RecordBatch.from_arrays(lists, names=part.column_names)

    return df.mapInArrow(gather, StructType([StructField(f.name, ArrayType(f.dataType)) for f in df.schema.fields]))


def _columns(block: pa.StructScalar) -> Block:
    """Columns of a block; its vectors as a matrix."""
    columns = {name: block[name].values for name in block}
    vectors = columns.pop("vector")
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))
    return {name: values.to_numpy(zero_copy_only=False) for name, values in columns.items()} | {"vector": matrix}


def _compare(anchors: DataFrame, rows: DataFrame, choose: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Rows chosen for each anchor among each block of rows: ``anchor``, ``place``, ``id`` and ``score``.

    ``choose`` gets a block of anchors, a block of rows, their scores, and whether their
    labels are equal; it yields a place with the positions of the anchors and rows chosen for it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            left, right = map(_columns, pair)
            if left["vector"].shape[1] != right["vector"].shape[1]:
                continue
            scores = products(left["vector"], right["vector"])
            kinds = np.unique(np.concatenate([left["label"], right["label"]]), return_inverse=True)[1]
            same = kinds[: len(scores), None] == kinds[len(scores) :]
            for place, row, column in choose(left, right, scores, same):
                places = np.full(len(row), place, np.int32)
                arrays = left["anchor"][row], places, right["id"][column], scores[row, column]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), names=["anchor", "place", "id", "score"])

    pairs = anchors.select(F.struct("*")).crossJoin(rows.select(F.struct("*")))
    return pairs.toDF("anchors", "rows").mapInArrow(find, "anchor long, place int, id long, score long")


def _best(found: DataFrame, most: int, *key: str) -> DataFrame:
    """The ``most`` highest scores of each key with their ``rank``, ties by id."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= most)


def mine(
    df: DataFrame, anchor: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score almost as high.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two scaled vectors. Higher scores come first, ties by smaller id. The
    ``positives`` of an anchor are the first rows of its label with another id. Its
    ``negatives`` are the first rows of other labels whose score is within ``percent`` of
    the positive's score. Every row is compared with every anchor, in blocks.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where fewer fit. Rows without a label or vector, or with
    a null or non-finite component, take no part, and vectors are compared only with
    those of their length. A repeated row counts as often as it occurs. Scaled
    components beyond 32 bits count as the largest.
    """

    def number(x: Column) -> Column:
        within = F.greatest(F.least(x.cast("double") * scale, F.lit(2.0**31 - 1)), F.lit(-(2.0**31)))
        return F.floor(within).cast("int")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    sound = df.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite)).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.transform(vector, number).alias("vector"), anchor.alias("chosen"),
    )
    rows = materialise(_blocks(sound.drop("chosen"), ROWS), "vector-blocks")
    anchors = sound.where("chosen").drop("chosen").withColumn("anchor", F.monotonically_increasing_id())
    anchors = materialise(anchors, "anchors")

    def alike(left: Block, right: Block, scores: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        yield 0, *_first(scores, same & (left["id"][:, None] != right["id"]), positives)

    kin = _best(_compare(_blocks(anchors, ANCHORS), rows, alike), positives, "anchor").select(
        "anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    kin = materialise(kin, "positives")

    def almost_alike(left: Block, right: Block, scores: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
        low, high = percent
        for place in range(1, positives + 1):
            listed = np.array([len(x) >= place for x in left["kin"]])[:, None]
            score = np.array([x[place - 1] if len(x) >= place else 0 for x in left["kin"]])[:, None]
            fits = (low * score <= 100 * scores) & (100 * scores <= high * score)
            yield place, *_first(scores, fits & listed & ~same, negatives)

    ordered = F.array_sort(F.collect_list(F.struct("place", "positive_score")))
    armed = anchors.join(kin.groupBy("anchor").agg(ordered["positive_score"].alias("kin")), "anchor")
    found = _best(_compare(_blocks(armed, ANCHORS), rows, almost_alike), negatives, "anchor", "place")
    named = kin.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
    return found.join(named, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
