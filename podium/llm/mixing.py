"""Interleave sources so that every stretch of the mix follows their target weights."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 256  # parts of a source that are numbered side by side


def tempered_shares(counts: Mapping[str | None, int], exponent: float, slots: int) -> dict[str | None, int]:
    """Slots of each source in a cycle, in proportion to ``count ** exponent``, one at least.

    An exponent of 1 keeps the natural shares, 0 makes all sources equal.
    """
    total = sum(n**exponent for n in counts.values())
    return {source: max(1, round(slots * n**exponent / total)) for source, n in counts.items() if n}


def schedule(shares: Mapping[str | None, int]) -> list[str | None]:
    """One cycle of the mix: a source for every slot, by proportionate fair scheduling.

    With weight w, a source's block i is released at slot floor(i / w) and due by
    ceil((i + 1) / w). Of the released blocks the one that is due first takes the
    next slot. After any number of slots a source has had its exact share give or
    take less than one block.
    """
    length = sum(shares.values())
    order = {source: i for i, source in enumerate(sorted(shares, key=lambda s: (s is not None, s)))}

    def window(source: str | None, block: int) -> tuple[int, int]:
        period = Fraction(length, shares[source])
        return math.floor(block * period), math.ceil((block + 1) * period)

    waiting = [(0, order[s], s, 0) for s in shares]
    heapq.heapify(waiting)
    due: list[tuple] = []
    slots = []
    for now in range(length):
        while waiting and waiting[0][0] <= now:
            _, rank, source, block = heapq.heappop(waiting)
            heapq.heappush(due, (window(source, block)[1], rank, source, block))
        _, rank, source, block = heapq.heappop(due)
        slots.append(source)
        if block + 1 < shares[source]:
            heapq.heappush(waiting, (window(source, block + 1)[0], rank, source, block + 1))
    return slots


def cycle_plan(counts: Mapping[str | None, int], shares: Mapping[str | None, int], block: int) -> list[tuple]:
    """Rows (source, first cycle, last cycle, block in cycle, slot) of the whole mix.

    The same cycle repeats until a source runs out; from the next cycle on the
    others share its slots. So there are at most as many different cycles as
    sources, however long the mix is.
    """
    cycles = {s: math.ceil(counts[s] / (block * shares[s])) for s in shares}
    rows, first = [], 0
    for last in sorted(set(cycles.values())):
        seen: dict[str | None, int] = {}
        for slot, source in enumerate(schedule({s: n for s, n in shares.items() if cycles[s] > first})):
            seen[source] = seen.get(source, -1) + 1
            rows.append((source, first, last - 1, seen[source], slot))
        first = last
    return rows


def mix_sources(
    df: DataFrame,
    shares: Mapping[str | None, int] | None = None,
    source: str = "source",
    id: str = "doc_id",
    block: int = 16,
    exponent: float = 0.5,
    slots: int = 1000,
) -> DataFrame:
    """Place every row of ``df`` in a mix of its sources.

    Adds ``mix_cycle``, ``mix_slot`` and ``mix_place`` (place in the block); ordered by
    them, the rows are the mix. A slot holds ``block`` rows of one source. ``shares``
    gives the slots of each source in a cycle; left out, they are tempered from
    the source sizes. Every row appears once: no source is cut or repeated, and a
    source that runs out leaves its slots to the others. Rows of a source come in
    an order drawn by hashing. A null source is a source of its own; a source
    without a share is an error. Columns of ``df`` with the new names are replaced.

    The number of sources is taken to be small: their counts and the plan of a
    cycle (at most ``slots`` rows and one per source, for every source that runs
    out) pass through the driver.
    """
    rest = [c for c in df.columns if c.lower() not in ("mix_cycle", "mix_slot", "mix_place")]
    spread = F.pmod(F.xxhash64(F.lit(7), id), F.lit(SPREAD))
    parts = df.groupBy(F.col(source).alias("source"), spread.alias("part")).count().collect()
    counts: dict[str | None, int] = {}
    offsets = []
    for row in sorted(parts, key=lambda r: r.part):
        offsets.append((row.source, row.part, counts.get(row.source, 0)))
        counts[row.source] = counts.get(row.source, 0) + row["count"]
    if not counts:
        return df.select(*rest, *(F.lit(0).cast("long").alias(c) for c in ("mix_cycle", "mix_slot", "mix_place")))
    shares = shares or tempered_shares(counts, exponent, slots)
    if missing := [s for s in counts if not shares.get(s)]:
        raise ValueError(f"no share for the sources {missing}")
    shares = {s: shares[s] for s in counts}

    spark = df.sparkSession
    kind = df.schema[source].dataType.simpleString()
    # Both tables have a row for each source and part or slot, whatever the number of rows of df.
    starts = spark.createDataFrame(
        [(s, part, start, shares[s]) for s, part, start in offsets],
        f"_source {kind}, _part long, _start long, _share long",
    )
    plan = spark.createDataFrame(
        cycle_plan(counts, shares, block),
        f"_source {kind}, _first long, _last long, _nth long, mix_slot long",
    )

    order = Window.partitionBy(source, "_part").orderBy(F.xxhash64(F.lit(11), id), id)
    numbered = df.select(*rest, spread.alias("_part")).withColumn("_n", F.row_number().over(order) - 1)
    numbered = numbered.join(
        F.broadcast(starts),
        F.col(source).eqNullSafe(starts._source) & (numbered._part == starts._part),
    )
    row = F.col("_start") + F.col("_n")
    nth = F.floor(row / F.lit(block))
    numbered = numbered.select(
        *rest,
        F.floor(nth / F.col("_share")).alias("mix_cycle"),
        F.pmod(nth, F.col("_share")).alias("_in_cycle"),
        F.pmod(row, F.lit(block)).cast("long").alias("mix_place"),
    )
    placed = numbered.join(
        F.broadcast(plan),
        F.col(source).eqNullSafe(plan._source)
        & (F.col("_in_cycle") == plan._nth)
        & F.col("mix_cycle").between(plan._first, plan._last),
    )
    return placed.select(*rest, "mix_cycle", "mix_slot", "mix_place")
