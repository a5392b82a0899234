"""Token counts of a unigram tokenizer, scored once for every distinct beginning of a word.

The probabilities of its pieces are estimated from the words of all texts.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from podium.llm.rows import append_columns, materialise

PIECES = "piece_bpe_32k.model"
SPACE = "\u2581"  # stands for the space before a word
BYTE_SCORE = -8.0  # of a byte of a character that no piece has, below the least likely piece
UNSEEN = 0.5  # added to the count of every piece


def default_pieces() -> str:
    """The piece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def scores_by_rank(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities to start from: the piece of rank r has one in proportion to 1 / r."""
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class UnigramCounter:
    """Splits words into pieces so that the log-probabilities (``scores``) of these add up to the most."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.byte = min(scores.values()) + BYTE_SCORE
        # Every ending of a piece is known too, so a search backwards knows when to stop.
        self.endings: dict[str, float | None] = dict(scores)
        for piece in scores:
            for start in range(1, len(piece)):
                self.endings.setdefault(piece[start:], None)

    def __reduce__(self) -> tuple:
        return UnigramCounter, (self.scores,)  # tasks make the endings again

    def split(self, words: set[str] | dict[str, int]) -> Iterator[tuple[str, str, list[int], list[int]]]:
        """Each word, how it is spelled in pieces, and for each of its ends the tokens up to it and the last one's start.

        In sorted order the words are a trie that is walked depth first: the best
        scores of all beginnings on the way to a word are kept, and the next word
        goes on from the beginning it shares. The lists are valid until the next word.
        """
        endings = self.endings.get
        path = ""
        best, tokens, starts = [0.0], [0], [0]
        for word in sorted(words):
            spelled = SPACE + word
            shared = 0
            for a, b in zip(path, spelled):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(spelled) + 1):
                spare = len(spelled[end - 1].encode("utf-8", "replace"))
                top, number, begin = best[end - 1] + self.byte * spare, tokens[end - 1] + spare, end - 1
                start = end - 1
                while start >= 0:
                    piece = spelled[start:end]
                    score = endings(piece)
                    if score is not None:
                        if best[start] + score > top:
                            top, number, begin = best[start] + score, tokens[start] + 1, start
                    elif piece not in self.endings:
                        break
                    start -= 1
                best.append(top)
                tokens.append(number)
                starts.append(begin)
            yield word, spelled, tokens, starts
            path = spelled

    def count(self, words: set[str]) -> dict[str, int]:
        """Tokens of each word."""
        return {word: tokens[-1] for word, _, tokens, _ in self.split(words)}

    def pieces(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece is used in all the words, which occur so many times each."""
        used: Counter[str] = Counter()
        for word, spelled, _, starts in self.split(words):
            end = len(spelled)
            while end:
                used[spelled[starts[end] : end]] += words[word]
                end = starts[end]
        return used


def piece_names(path: str) -> list[str]:
    """The pieces of a file in its order, without marks and bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in usual]


def _tally(df: DataFrame, name: str, count: Callable[[pa.RecordBatch], Counter[str]]) -> DataFrame:
    """Sums over all batches of what ``count`` finds in each: ``name`` and ``n``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count(batch)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=[name, "n"])

    # A fixed number of parts: words are few bytes but much work, and would else be put together in few tasks.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.mapInArrow(tally, f"{name} string, n long").repartition(parts, name).groupBy(name).agg(F.sum("n").alias("n"))


def train(df: DataFrame, pieces: list[str], text: str = "text", rounds: int = 2) -> dict[str, float]:
    """Log-probabilities of the pieces, estimated from all words of all texts.

    Every round splits each different word in the best way under the last estimate and
    counts the pieces used, weighted by how often the word occurs. Only these counts, one
    for each piece of the vocabulary, come to the driver.
    """
    words = _tally(df.select(text), "word", lambda batch: Counter(w for t in batch.column(0) for w in (t.as_py() or "").split()))
    words = materialise(words.sortWithinPartitions("word"), "words")
    scores = scores_by_rank(pieces)
    for _ in range(rounds):
        counter = UnigramCounter(scores)
        used = _tally(words, "piece", lambda batch: counter.pieces(dict(zip(*(c.to_pylist() for c in batch.columns)))))
        known = used.join(df.sparkSession.createDataFrame([(p,) for p in pieces], "piece string"), "piece", "left_semi")
        counts = {row.piece: row.n for row in known.collect()}
        total = math.log(sum(counts.values()) + UNSEEN * len(pieces))
        scores = {piece: math.log(counts.get(piece, 0) + UNSEEN) - total for piece in pieces}
    return scores


def count_tokens(df: DataFrame, text: str = "text", pieces: str | None = None, scores: dict[str, float] | None = None) -> DataFrame:
    """Rows of ``df`` with ``n_words`` and ``n_tokens`` (long) of the whole text; a null text has none.

    Words end at white space. The log-probabilities of pieces are ``scores``, or else
    estimated from the texts of ``df`` for the vocabulary file ``pieces``.
    Columns of ``df`` with the names of the results are replaced.
    """
    position = df.columns.index(text)
    counter = UnigramCounter(scores or train(df, piece_names(pieces or default_pieces()), text))

    def compute(batch: pa.RecordBatch) -> list[list[int]]:
        texts = [(t.as_py() or "").split() for t in batch.column(position)]
        counts = counter.count({w for words in texts for w in words})
        return [[len(words) for words in texts], [sum(map(counts.__getitem__, words)) for words in texts]]

    return append_columns(df, [StructField("n_words", LongType()), StructField("n_tokens", LongType())], compute)
