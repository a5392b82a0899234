"""Jobs over the tables of a text corpus: each applies one operator to a whole table in ``data_dir``.

Tables are Parquet: ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    bpe, chat_format, embedding_dedup, hard_negatives, hidden_markov, html_extract, mixing, periodic_runs,
    quality_classifier, quality_rules, secret_scan, simhash, token_counts,
)
from podium.llm.rows import materialise
from podium.sources.io import read_input

#: Grade of a rated document in SQL: harmful, poor, or good.
GRADE = "case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end"


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their training windows."""
    return chat_format.read_back(chat_format.format_chats(conversations))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to, by SimHash."""
    groups = simhash.near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the training mix of all sources."""
    return mixing.mix_sources(read_input(spark, data_dir, "documents").select("doc_id", "source"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_dedup.near_vectors(read_input(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents).drop("text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of their decoded text."""
    return bpe.digest(read_input(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether the base rules fail, and whether it is kept."""
    rows = quality_rules.ledger(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", *quality_rules.MEASURES, "failure_bits",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes(quality_rules.CURRENT).alias("kept"),
    )


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(documents, read_input(spark, data_dir, "labels"), GRADE)
    return quality_classifier.grade(documents, model).select(
        "doc_id", "expected_grade", "tail_probabilities", quality_classifier.good().alias("kept")
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under word counts and under a hidden Markov model.

    A fifth of the documents, drawn by their ids, is held out from training.
    """
    documents = read_input(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = hidden_markov.score_texts(documents, ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_extract.extract_text(read_input(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def periodic_documents(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.with_runs(documents.select("doc_id", "text")).drop("text")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    spelled = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join(spelled, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negative_vectors(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its nearest kin."""
    return hard_negatives.mine(embeddings, F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, and where all of them lie."""
    scanned = secret_scan.scan(read_input(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    scanned = materialise(scanned, "scanned-documents")
    spans = secret_scan.add_likely(scanned, secret_scan.train(scanned))

    def spelled(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def times(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id", *(times(rule[0]) for rule in secret_scan.RULES),
        F.sha2(spelled("found"), 256).alias("base_sha256"), spelled("spans").alias("spans"),
    )
