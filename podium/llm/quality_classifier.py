"""Graded text quality: ordinal regression on hashed words, trained on rated documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat
from operator import getitem
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from podium.llm.rows import append_columns, ascii_words, text_bytes

SLOTS = 1 << 18  # hashed features
# A word's first and last bytes are features too, so unseen forms of a word count.
PARTS = (slice(0, 6), slice(-2, None))
RARE = 3  # features in fewer rated texts have no weight


def features(text: bytes) -> np.ndarray:
    """Slots of the distinct words, word beginnings and word ends of a text."""
    words = set(ascii_words(text))
    hashed = list(map(crc32, words))
    for kind, part in enumerate(PARTS, 1):
        hashed += map(crc32, set(map(getitem, words, repeat(part))), repeat(kind))
    return np.unique(np.array(hashed, np.int64) % SLOTS)


@dataclass(frozen=True)
class GradeModel:
    """P(grade > j) = sigmoid(score - thresholds[j]), where the score adds up the weights of a text's features."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the last."""
        return _sigmoid(self.weights[slots].sum(dtype=np.float64) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _evidence(row: np.ndarray, slot: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """How far each feature tells grades apart: its largest log ratio between the texts above and below a grade."""
    most = np.zeros(SLOTS)
    for level in range(1, grades.max() + 1):
        above = grades >= level
        rates = [
            np.log((np.bincount(slot, side[row], SLOTS) + 1) / (side.sum() + 2)) for side in (above, ~above)
        ]
        most = np.maximum(most, np.abs(rates[0] - rates[1]))
    return np.where(np.bincount(slot, minlength=SLOTS) >= RARE, most, 0)


def fit(
    texts: list[np.ndarray], grades: np.ndarray, rounds: int = 120, step: float = 0.1, decay: float = 1e-5
) -> GradeModel:
    """Fit shared weights and ordered thresholds to texts' feature slots and their grades from 0 on.

    Every gradient step sees all rated texts. Features count by the square of
    their evidence, so a few telling words outweigh the many common ones of a
    long text. With one grade only, the model gives it to every text.
    """
    last = int(grades.max(initial=0))
    if len(set(grades.tolist())) < 2:
        return GradeModel(np.zeros(SLOTS, np.float32), np.full(max(last, 1), -50.0))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    slot = np.concatenate(texts)
    scale = (_evidence(row, slot, grades) / 5) ** 2
    row, slot = row[scale[slot] > 0], slot[scale[slot] > 0]
    value = scale[slot]
    weights, cut = np.zeros(SLOTS), np.linspace(-1, 0, last)
    seen, seen_cut = np.full(SLOTS, 1e-8), np.full(last, 1e-8)  # squares of past slopes set each step's size
    for _ in range(rounds):
        score = np.bincount(row, weights[slot] * value, len(texts))
        bounds = np.concatenate([[-np.inf], cut, [np.inf]])
        upper = np.where(grades == last, 1.0, _sigmoid(bounds[grades + 1] - score))
        lower = np.where(grades == 0, 0.0, _sigmoid(bounds[grades] - score))
        likely = np.maximum(upper - lower, 1e-9) * len(texts)
        up, down = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        slope = np.bincount(slot, (down - up)[row] * value, SLOTS) - decay * weights
        slope_cut = np.bincount(grades, up, last + 1)[:-1] - np.bincount(grades, down, last + 1)[1:]
        seen += slope**2
        seen_cut += slope_cut**2
        weights += step * slope / np.sqrt(seen)
        cut = np.maximum.accumulate(cut + step * slope_cut / np.sqrt(seen_cut))
    return GradeModel((weights * scale).astype(np.float32), cut)


def train(
    df: DataFrame, ratings: DataFrame, grade: str, id: str = "doc_id", text: str = "text", sample: int = 8000
) -> GradeModel:
    """Train on rated texts: ``ratings`` has a row for each rated id, ``grade``
    is the SQL expression of its grade from 0 on.

    At most ``sample`` ratings are used, drawn by hashing their ids; their
    features are all that reaches the driver. Ratings without an id or grade are
    left out. Without ratings every text gets the highest grade.
    """
    rated = ratings.select(F.col(id).alias("_id"), F.expr(grade).cast("int").alias("_grade")).dropna()
    rated = rated.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    texts = df.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(rated), "_id")
    position = texts.columns.index("_text")

    def compute(batch: pa.RecordBatch) -> list[list[np.ndarray]]:
        return [[features(t) for t in text_bytes(batch.column(position))]]

    rows = append_columns(texts, [StructField("_slots", ArrayType(IntegerType()))], compute)
    table = rows.select("_id", "_grade", "_slots").toArrow().sort_by("_id")
    slots = [np.asarray(s.values) for s in table["_slots"]]
    return fit(slots, table["_grade"].to_numpy())


def grade(df: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Rows of ``df`` with ``expected_grade`` and ``tail_probabilities``: of more than grade 0, 1 and so on.

    A null text is an empty one. Columns of ``df`` with these names are replaced.
    """
    position = df.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers, whatever was trained on

    def compute(batch: pa.RecordBatch) -> list[list]:
        tails = [shared.value.tails(features(t)) for t in text_bytes(batch.column(position))]
        return [[float(t.sum()) for t in tails], tails]

    fields = [StructField("expected_grade", DoubleType()), StructField("tail_probabilities", ArrayType(DoubleType()))]
    return append_columns(df, fields, compute)


def good() -> F.Column:
    """Whether a graded text more likely has the highest grade than not."""
    return F.element_at("tail_probabilities", -1) >= 0.5
