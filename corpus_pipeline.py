"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes
to the shared work folder and reads again as the next stage's ``docs``. All stages
but the last return the columns they were given, whatever these are called.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import bpe, jobs, mixing, quality_classifier, quality_rules, simhash
from podium.llm.rows import materialise
from podium.sources.io import read_input


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: Column) -> DataFrame:
    """Rows of ``docs`` whose judged text meets the verdict; other columns are out of the judge's way."""
    others = [c for c in docs.columns if c != "text"]
    judged = judge(docs.select("text", F.struct(*others).alias("_document"))).where(verdict)
    return judged.select(*("text" if c == "text" else F.col("_document").getField(c).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than poor or harmful, judged from the rated ones."""
    model = quality_classifier.train(docs, read_input(spark, data_dir, "labels"), jobs.GRADE)
    return _keep(docs, lambda texts: quality_classifier.grade(texts, model), quality_classifier.good())


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules in force."""
    return _keep(docs, quality_rules.ledger, quality_rules.passes(quality_rules.CURRENT))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one(docs, simhash.near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in the order of the training mix: read file by file, the sources follow their weights."""
    placed = mixing.mix_sources(docs.select("doc_id", "source", F.struct("*").alias("_document")))
    return placed.orderBy("mix_cycle", "mix_slot", "mix_place").select("_document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with its place in the mix.

    Rows of a table with several files are read in any order, so the places are
    worked out again: they depend on the documents only, not on their order.
    """
    placed = mixing.mix_sources(docs.select("doc_id", "source", "text")).orderBy("mix_cycle", "mix_slot", "mix_place")
    encoded = bpe.encode(placed).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_clean),
    ("near duplicates", keep_distinct),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``data_dir``."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
