"""Near-duplicate texts by SimHash fingerprints, linked by a self-join of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from podium.llm.components import connected_components, merge_links
from podium.llm.rows import append_columns, ascii_words, materialise, text_bytes

SEED = 42
BITS = 64
ROWS_AT_ONCE = 200_000  # fingerprints of one trie held in memory, unless one bucket has more
PAIRS_AT_ONCE = 500_000  # node pairs that are compared in one step


def fingerprint(text: bytes, words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; a text without words has 0.

    A bit is set if it is set in more than half of the shingles' hashes, repeats
    included. A text with fewer than ``words`` words is one shingle.
    """
    found = ascii_words(text)
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(df: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Rows of ``df`` with their ``simhash`` (long)."""
    position = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[list[int]]:
        return [[fingerprint(t, words) for t in text_bytes(batch.column(position))]]

    return append_columns(df, [StructField("simhash", LongType())], compute)


def near_pairs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> Iterator[tuple]:
    """Positions of all pairs of codes in the same range that differ in ``budget`` bits at most.

    Each range of ``codes`` is sorted, so a range of codes with a common prefix is
    a node of a binary trie. Pairs of nodes are walked down together from the
    root; each level at which they part costs one bit, and a pair of nodes is
    dropped once it has cost more than the budget.
    """
    zeros: dict[int, np.ndarray] = {}
    stack = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            stack += [(bit, half) for half in np.array_split(nodes, 2, axis=1)]
            continue
        a0, a1, b0, b1, cost = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        left, right = a0[single], b0[single]
        near = (left != right) & (np.bitwise_count(codes[left] ^ codes[right]) <= budget)
        if near.any():
            yield left[near], right[near]
        a0, a1, b0, b1, cost = nodes[:, ~single]
        if not len(a0) or bit < 0:
            continue
        if bit not in zeros:
            unset = (codes >> np.uint64(bit)) & np.uint64(1) == 0
            zeros[bit] = np.concatenate([[0], np.cumsum(unset)])
        count = zeros[bit]
        am, bm = a0 + count[a1] - count[a0], b0 + count[b1] - count[b0]
        other = a0 != b0  # a node paired with itself has one mixed pair, not two
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, cost]),
                np.stack([am, a1, bm, b1, cost]),
                np.stack([a0, am, bm, b1, cost + 1]),
                np.stack([am, a1, b0, bm, cost + 1])[:, other],
            ],
            axis=1,
        )
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        if alive.any():
            stack.append((bit - 1, below[:, alive]))


def _blocks(code: str, budget: int) -> F.Column:
    """Bucket keys of a fingerprint: two fingerprints within the budget share one at least.

    Cut in ``budget + 1`` blocks, two such fingerprints agree in one whole block.
    The rest differs in no more bits, so cut in the same way it agrees in one of
    its blocks too.
    """
    def cut(positions: list[int]) -> list[list[int]]:
        return [[int(p) for p in part] for part in np.array_split(positions, budget + 1)]

    def picked(positions: list[int]) -> F.Column:
        mask = sum(1 << p for p in positions)
        return F.col(code).bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))

    keys = []
    for block in cut(list(range(BITS))):
        rest = [p for p in range(BITS) if p not in block]
        for second in cut(rest):
            keys.append(F.struct(F.lit(len(keys)).alias("table"), picked(block + second).alias("block")))
    return F.array(*keys)


def near_links(codes: DataFrame, budget: int = 3) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``budget`` differing bits.

    ``codes`` has distinct fingerprints ``simhash`` and their ids ``first_id``. Of the
    pairs found in a bucket only those of a spanning star are returned, so a
    dense group costs a row per member.
    """
    buckets = codes.select("simhash", "first_id", F.explode(_blocks("simhash", budget)).alias("k"))
    # Order of unsigned numbers, which is that of the trie.
    buckets = buckets.select(
        "k.table", "k.block", F.col("simhash").bitwiseXOR(F.lit(-(1 << 63))).alias("place"), "simhash", "first_id"
    )
    buckets = buckets.repartition("table", "block").sortWithinPartitions("table", "block", "place")

    def joined(rows: pa.Table) -> pa.RecordBatch:
        table, block, ids = (rows.column(c).to_numpy() for c in ("table", "block", "first_id"))
        code = rows.column("simhash").to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (table[1:] != table[:-1]) | (block[1:] != block[:-1])]))
        ends = np.append(starts[1:], len(code))
        several = ends - starts > 1
        label = np.arange(len(code))
        for left, right in near_pairs(code, starts[several], ends[several], budget):
            label = merge_links(label, left, right)
        linked = np.flatnonzero(label != np.arange(len(code)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["src", "dst"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS_AT_ONCE:
                continue
            rows = pa.Table.from_batches(held)
            table, block = rows.column("table").to_numpy(), rows.column("block").to_numpy()
            before = np.flatnonzero((table != table[-1]) | (block != block[-1]))
            if len(before):  # all buckets but the last are whole
                yield joined(rows.slice(0, before[-1] + 1))
                held = rows.slice(before[-1] + 1).to_batches()
        if sum(b.num_rows for b in held):
            yield joined(pa.Table.from_batches(held))

    return buckets.mapInArrow(find, "src long, dst long").distinct()


def near_duplicates(
    df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, budget: int = 3
) -> DataFrame:
    """Group texts whose SimHash fingerprints differ in ``budget`` bits at most, directly or through others.

    Returns ``id``, ``simhash`` (long) and ``component_id`` (smallest id of the
    group), a row for each row of ``df``. Null and empty texts have fingerprint 0.
    A row without an id belongs to the group of its text but never names it.
    """
    signed = with_fingerprint(df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), words=words)
    signed = materialise(signed.select("id", "simhash"), "simhash")
    codes = signed.groupBy("simhash").agg(F.min("id").alias("first_id"))
    codes = materialise(codes, "fingerprints")
    groups = connected_components(near_links(codes.where("first_id is not null"), budget))
    named = codes.join(groups, codes.first_id == groups.node, "left").select(
        "simhash", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(named, "simhash").select(F.col("id").alias(id), "simhash", "component_id")


def keep_one(df: DataFrame, groups: DataFrame, id: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose id names its group in ``groups``, one row for each such id.

    Rows without an id can't be told apart and stay.
    """
    named = groups.where(F.col(id) == F.col("component_id")).select(id).distinct()
    return df.join(named, id, "left_semi").dropDuplicates([id]).union(df.where(F.col(id).isNull()))
