"""Connected components: in memory for one task's links, and distributed over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.rows import materialise


def merge_links(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining ``left[i]`` with ``right[i]``; a label is the smallest member's position."""
    while True:
        a, b = label[left], label[right]
        if np.array_equal(a, b):
            return label
        low = np.minimum(a, b)
        label = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the long columns ``src`` and ``dst``; the result has ``node`` and
    ``component``, with a row for every node that has a link to another node.
    Self links and links with a null end are ignored, repeats do no harm.

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then does the same with the smaller ones, until only stars are
    left. A node with very many links is never gathered in one place: its
    smallest neighbour is an aggregate, which is joined back to the links.
    """
    pairs = links.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    pairs = materialise(pairs.distinct(), "links")
    before = None
    while before != (now := _fingerprint(pairs)):
        before = now
        pairs = materialise(_hang_smaller(_hang_larger(pairs)), "links")
    roots = pairs.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return pairs.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select(F.col("dst"), F.col("src")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    hung = both.where("dst > src").join(lowest, "src")
    return hung.select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("src").agg(F.min("dst").alias("low"))
    moved = pairs.join(lowest, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return lowest.select("src", F.col("low").alias("dst")).union(moved).distinct()
