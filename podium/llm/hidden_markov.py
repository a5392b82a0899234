"""A hidden Markov language model over word classes, trained on the whole corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, LongType, StructField, StructType

from podium.llm.rows import append_columns, ascii_words, materialise, text_bytes

COMMON = 60_000  # most frequent words, each a class of its own; the others share one class
END = b""  # the token after the last word; no word is empty
RARE = 0
STATES = 6
ROUNDS = 5
SPAN = 128  # tokens of a training sequence
SEED = 11


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the common words, and of all tokens of the training texts."""

    classes: dict[bytes, int]  # class of each common word, from 1 on
    class_logs: np.ndarray  # log10 probability of each class
    tokens: int
    types: int

    @property
    def whole(self) -> float:
        """Denominator of the smoothed word probabilities."""
        return self.tokens + 0.5 * (self.types + 1)


@dataclass(frozen=True)
class Chain:
    """Start, transition (from, to) and emission (class, state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and its count ``c`` over all texts, with an end token for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                found.update(ascii_words(text))
                found[END] += 1
            if len(found) > 300_000:
                yield flushed(found)
        yield flushed(found)

    def flushed(found: Counter[bytes]) -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, names=["word", "c"])

    return texts.mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def vocabulary(counts: DataFrame, common: int = COMMON) -> Vocabulary:
    """The ``common`` most frequent words, which are all that reaches the driver, and the totals."""
    tokens, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc(F.col("word") == F.lit(END)), F.desc("c"), "word").limit(common).toArrow()
    classes = {word: i for i, word in enumerate(top["word"].to_pylist(), 1)}
    classes.setdefault(END, len(classes) + 1)
    known = np.zeros(len(classes) + 1)
    known[1 : top.num_rows + 1] = top["c"].to_numpy()
    chances = (known + 0.5) / (tokens + 0.5 * (types + 1))
    chances[RARE] = max(1 - chances[1:].sum(), 1e-12)
    return Vocabulary(classes, np.log10(chances), tokens, types)


def encode(df: DataFrame, words: Vocabulary, text: str = "text") -> DataFrame:
    """Rows of ``df`` with ``classes`` (two bytes a token), and ``rare``: distinct words outside the common ones."""
    position = df.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(words)

    def compute(batch: pa.RecordBatch) -> list[list]:
        known = shared.value.classes
        sequences, rare, times = [], [], []
        for text in text_bytes(batch.column(position)):
            found = ascii_words(text)
            found.append(END)
            ids = [known.get(word, RARE) for word in found]
            others = Counter(word for word, i in zip(found, ids) if i == RARE)
            sequences.append(np.array(ids, np.uint16).tobytes())
            rare.append(list(others))
            times.append(list(others.values()))
        return [sequences, rare, times]

    fields = [
        StructField("classes", BinaryType()),
        StructField("rare", ArrayType(BinaryType())), StructField("times", ArrayType(LongType())),
    ]
    return append_columns(df, fields, compute)


def first_guess(words: Vocabulary, states: int) -> Chain:
    """States that mostly stay, each with its own random leaning for every class."""
    leaning = np.random.default_rng(SEED).normal(0, 0.7, (len(words.class_logs), states))
    emits = 10 ** words.class_logs[:, None] * np.exp(leaning)
    moves = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(moves, 0.95 if states > 1 else 1.0)
    return Chain(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def expected_counts(chain: Chain, spans: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over many short sequences (rows of ``spans``, longest first)."""
    steps, states = int(lengths[0]), len(chain.start)
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]  # rows longer than t
    ahead = np.zeros((steps, len(spans), states))
    for t in range(steps):
        n = active[t]
        now = chain.emits[spans[:n, t]] * (ahead[t - 1, :n] @ chain.moves if t else chain.start)
        ahead[t, :n] = now / now.sum(axis=1, keepdims=True)
    moves = np.zeros_like(chain.moves)
    back = np.ones((len(spans), states))
    for t in range(steps - 1, -1, -1):
        n = active[t]
        chance = ahead[t, :n] * back[:n]
        chance /= chance.sum(axis=1, keepdims=True)
        if t:
            below = chain.emits[spans[:n, t]] * back[:n]
            joint = np.einsum("ni,nj->nij", ahead[t - 1, :n], below) * chain.moves
            moves += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            below = below @ chain.moves.T
            back[:n] = below / below.sum(axis=1, keepdims=True)
        ahead[t, :n] = chance
    ids = spans.T[:steps].ravel()
    emitted = [np.bincount(ids, ahead[:, :, s].ravel(), len(chain.emits)) for s in range(states)]
    return chance.sum(axis=0), moves, np.stack(emitted, axis=1)


def _spans(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences cut in spans, longest first, as rows of a matrix."""
    parts = [s[i : i + SPAN] for s in sequences for i in range(0, len(s), SPAN)]
    parts.sort(key=len, reverse=True)
    lengths = np.array([len(p) for p in parts])
    matrix = np.zeros((len(parts), SPAN), np.uint16)
    matrix[np.arange(SPAN) < lengths[:, None]] = np.concatenate(parts)
    return matrix, lengths


def train(encoded: DataFrame, words: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> Chain:
    """Baum-Welch over all ``classes`` of ``encoded``: tasks count, Spark adds up, the driver normalises.

    A round moves a row for each class and state group, whose number is fixed.
    """
    chain = first_guess(words, states)
    spark = encoded.sparkSession
    sizes = len(words.class_logs)
    schema = StructType([StructField("key", LongType()), *(StructField(f"s{s}", FloatType()) for s in range(states))])
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(chain)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((sizes + states + 1, states))
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    rows = batch.column(0).slice(start, 500).to_pylist()
                    matrix, lengths = _spans([np.frombuffer(r, np.uint16) for r in rows])
                    for part in range(0, len(matrix), 4000):
                        some = slice(part, part + 4000)
                        starts, moves, emitted = expected_counts(shared.value, matrix[some], lengths[some])
                        total += np.concatenate([emitted, moves, starts[None]])
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[at].T.astype(np.float32))], names=schema.names)

        added = encoded.select("classes").mapInArrow(count, schema).groupBy("key")
        table = added.agg(*(F.sum(f"s{s}").alias(f"s{s}") for s in range(states))).toArrow()
        total = np.zeros((sizes + states + 1, states))
        if table.num_rows:
            total[table["key"].to_numpy()] = np.stack([table[f"s{s}"].to_numpy() for s in range(states)], axis=1)
        # Each class keeps a little of its corpus probability in every state.
        emits = total[:sizes] + 10 ** words.class_logs[:, None] * 50
        moves, start = total[sizes:-1] + 1e-3, total[-1] + 1e-3
        chain = Chain(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return chain


def log_likelihoods(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each whole sequence by the scaled forward recursion, all in step."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1][order]
    flat, lengths = np.concatenate(sequences), lengths[order]
    shares = np.tile(chain.start, (len(order), 1))
    logs = np.zeros(len(order))
    n = len(order)
    for t in range(int(lengths[0])):
        while lengths[n - 1] <= t:
            n -= 1
        now = shares[:n] * chain.emits[flat[begins[:n] + t]]
        scale = now.sum(axis=1)
        logs[:n] += np.log10(scale)
        shares[:n] = (now / scale[:, None]) @ chain.moves
    out = np.empty(len(order))
    out[order] = logs
    return out


def score_texts(
    df: DataFrame, training: F.Column, id: str = "doc_id", text: str = "text", common: int = COMMON
) -> DataFrame:
    """Score all texts by a model of those for which ``training`` holds.

    Returns a row for each row of ``df``: ``id``, ``training``, ``n_tokens``, ``n_known``
    (tokens that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts) and ``score`` (by the hidden Markov model).
    A null text has the end token only. A row without an id is scored too.

    The model first draws each word's class, then the word by its share of the
    class. A common word is a class of its own; all others, unknown ones
    included, share one. So common words need a table of fixed size, and only
    rare words are looked up in the counts of the corpus by a join.
    """
    rows = df.select(F.col(id).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    counts = materialise(word_counts(rows.where("training").select("text")), "word-counts")
    words = vocabulary(counts, common)
    # The number of a row is fixed once the table is written.
    encoded = encode(rows, words).drop("text").withColumn("row", F.monotonically_increasing_id())
    encoded = materialise(encoded, "word-classes")
    chain = train(encoded.where("training"), words)

    whole = F.lit(words.whole or 1.0)
    looked_up = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
    looked_up = looked_up.select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("n"))
    found = looked_up.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / whole)).alias("rare_score"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
    )
    shared = df.sparkSession.sparkContext.broadcast((chain, words.class_logs, words.types > 0))

    def compute(batch: pa.RecordBatch) -> list[np.ndarray]:
        model, class_logs, trained = shared.value
        sequences = [np.frombuffer(v.as_py(), np.uint16) for v in batch.column("classes")]
        by_class = np.array([class_logs[s].sum() for s in sequences])
        rare = np.array([np.count_nonzero(s == RARE) for s in sequences])
        tokens = np.array([len(s) for s in sequences])
        base = by_class - rare * class_logs[RARE]
        return [tokens, (tokens - rare) * trained, base, log_likelihoods(model, sequences) - by_class]

    fields = [
        StructField("n_tokens", LongType()), StructField("common_known", LongType()),
        StructField("common_score", DoubleType()), StructField("gain", DoubleType()),
    ]
    scored = append_columns(encoded.select("id", "training", "row", "classes"), fields, compute).drop("classes")
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id), "training", "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )
