"""Quality rules: every rule is evaluated once into a ledger that any policy can read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from podium.llm.rows import append_columns, text_bytes

SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper_words", "n_top_word",
)


@dataclass(frozen=True)
class Rule:
    """A text fails when the condition on its measures holds. Its bit in the ledger never changes."""

    bit: int
    name: str
    fails: Callable[[], F.Column]


def _over(part: str, percent: int, whole: str = "n_words") -> Callable[[], F.Column]:
    return lambda: 100 * F.col(part) > percent * F.col(whole)


RULES = (
    Rule(0, "few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_words", _over("n_repeat_words", 50)),
    Rule(2, "many_symbols", _over("n_symbols", 25)),
    Rule(3, "shouting", _over("n_upper_words", 50)),
    Rule(4, "one_word", _over("n_top_word", 30)),
    Rule(5, "duplicate_lines", _over("n_dup_lines", 50, "n_lines")),
    Rule(6, "long_words", _over("word_chars", 1500)),
)
BASE = ("few_words", "repeated_words")
CURRENT = "2"  # the policy in force
POLICIES = {
    "base": BASE,
    "1": (*BASE, "many_symbols", "shouting", "one_word", "duplicate_lines"),
    "2": (*BASE, "many_symbols", "shouting", "one_word", "duplicate_lines", "long_words"),
}


def mask_of(names: Iterable[str]) -> int:
    """Ledger bits of the named rules."""
    bits = {r.name: 1 << r.bit for r in RULES}
    return reduce(int.__or__, (bits[n] for n in names), 0)


def measure(text: bytes) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``.

    Words end at ASCII white space, lines at line breaks. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words in
    a three-word window that occurs twice or more, ``n_upper_words`` the words whose
    ASCII letters are all capitals, ``n_top_word`` the most frequent word's repeats.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered[i : i + 3] = b"\1\1\1"
        repeated = sum(covered)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(bytes.isupper, words)),
        max(Counter(words).values(), default=0),
    )


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``df`` with all measures (long) and ``failure_bits``: a bit for each failed rule.

    A null text has no words. Columns of ``df`` with these names are replaced.
    """
    position = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[tuple]:
        return list(zip(*(measure(t) for t in text_bytes(batch.column(position)))))

    measured = append_columns(df, [StructField(m, LongType()) for m in MEASURES], compute)
    bits = reduce(F.Column.bitwiseOR, (F.when(r.fails(), F.lit(1 << r.bit)).otherwise(F.lit(0)) for r in RULES))
    return measured.withColumn("failure_bits", bits.cast("long"))


def passes(policy: str) -> F.Column:
    """Whether a row of the ledger passes all rules of a policy."""
    return F.col("failure_bits").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(rows: DataFrame) -> DataFrame:
    """What every policy keeps, and what it would keep without each of its rules.

    Returns ``policy``, ``without_rule`` (null: the policy as it is), ``kept`` and
    ``total``. Texts are first counted by their failure bits, so the rules aren't
    evaluated again and at most a row for each combination is compared.
    """
    spark = rows.sparkSession
    cases = [
        (policy, rule, mask_of(names) & ~(mask_of([rule]) if rule else 0))
        for policy, names in POLICIES.items()
        for rule in (None, *names)
    ]
    cases = spark.createDataFrame(cases, "policy string, without_rule string, mask long")
    patterns = rows.groupBy("failure_bits").agg(F.count("*").alias("n"))
    kept = F.when(F.col("failure_bits").bitwiseAND(F.col("mask")) == 0, F.col("n")).otherwise(0)
    return (
        patterns.crossJoin(F.broadcast(cases))
        .groupBy("policy", "without_rule")
        .agg(F.sum(kept).alias("kept"), F.sum("n").alias("total"))
    )
