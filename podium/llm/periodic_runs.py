"""Periodic runs of words: stretches that repeat a passage two or more times in a row.

Two words of a run that lie a period apart are equal. So a run holds a block of
words that comes again exactly a period later. Blocks of 2, 4, 8, ... words are
laid over the text; a block of ``b`` words finds the periods from ``2b - 1`` to
``4b - 2``, and runs with such a period are long enough to hold one. Where a block
comes again, the sum of squared differences between its word numbers and those of
the following window is zero. A number-theoretic transform gives these sums for
all places of the window at once, exactly modulo a prime. Each place with a zero
is compared word by word and then extended to both sides.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import compress, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from podium.llm.rows import append_columns, text_bytes

PRIME = 65_537  # 2**16 + 1, so it has roots of unity of every order up to 2**16
GENERATOR = 3
LARGEST = 1 << 14  # words of the largest transformed block; its window has four times as many
DIRECT = 64  # transforms up to this size are one product of matrices
AT_ONCE = 1 << 19  # numbers that are transformed together
GROUP = 1 << 17  # words of short texts that are searched together

RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])


def _reduced(x: np.ndarray) -> np.ndarray:
    """Remainders nearest to zero. Exact for whole numbers below 2**53."""
    return x - PRIME * np.rint(x * (1 / PRIME))


@cache
def _powers() -> np.ndarray:
    powers = [1]
    while len(powers) < PRIME - 1:
        powers.append(powers[-1] * GENERATOR % PRIME)
    return _reduced(np.array(powers, np.float64))


@cache
def _roots(turn: int, rows: int, columns: int) -> np.ndarray:
    """Powers ``i * j * turn`` of the generator for each row i and column j."""
    return _powers()[np.outer(np.arange(rows), np.arange(columns)) * turn % (PRIME - 1)]


def transform(x: np.ndarray, way: int = 1) -> np.ndarray:
    """Number-theoretic transform of the last axis, a power of two long; ``way`` -1 inverts it up to the factor of its length."""
    size = x.shape[-1]
    turn = way * (PRIME - 1) // size
    if size <= DIRECT:
        return _reduced(x @ _roots(turn, size, size))
    rest = size // DIRECT
    x = _reduced(_roots(turn * rest, DIRECT, DIRECT) @ x.reshape(*x.shape[:-1], DIRECT, rest))
    x = transform(_reduced(x * _roots(turn, DIRECT, rest)), way)
    return x.swapaxes(-1, -2).reshape(*x.shape[:-2], size)


def _mismatches(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int, ahead: int) -> np.ndarray:
    """For each block, its squared differences modulo the prime from the words ``ahead``, ``ahead + 1``, ... later on.

    ``squares`` has the sum of all squares before each position.
    """
    windows = np.lib.stride_tricks.sliding_window_view(values, 4 * size)[starts + ahead]
    blocks = np.lib.stride_tricks.sliding_window_view(values, size)[starts]
    padded = np.zeros_like(windows)
    padded[:, :size] = blocks
    products = transform(_reduced(transform(windows) * transform(padded, -1)), -1)[:, : 3 * size + 1]
    products = _reduced(products * pow(4 * size, -1, PRIME))
    sums = np.lib.stride_tricks.sliding_window_view(squares, 4 * size + 1)[starts + ahead]
    own = squares[starts + size] - squares[starts]
    return _reduced(own[:, None] + sums[:, size:] - sums[:, : 3 * size + 1] - 2 * products)


def _repeats(
    values: np.ndarray, squares: np.ndarray, once: np.ndarray, ends: np.ndarray, block: int, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances from ``first`` to ``4 * block - 2`` at which they may come again in their text.

    ``once`` counts the words before each position that their text has only once.
    """
    size, last = min(block, LARGEST), 4 * block - 2
    starts = np.arange(0, len(ends), size)
    starts = starts[ends[starts] - starts >= first + size]
    starts = starts[once[starts + size] == once[starts]]  # a block with such a word can't come again
    found = [np.zeros((2, 0), np.int64)]
    for some in np.array_split(starts, len(starts) * 4 * size // AT_ONCE + 1):
        for ahead in range(first, last + 1, 3 * size + 1):
            row, place = np.nonzero(_mismatches(values, squares, some, size, ahead) == 0)
            at, distance = some[row], ahead + place
            inside = (distance <= last) & (at + distance + size <= ends[at])
            found.append(np.stack([at[inside], distance[inside]]))
    return tuple(np.concatenate(found, axis=1))


def _alike(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, way: int, most: int | None = None) -> np.ndarray:
    """How many words from ``at`` on, going forward or back, equal the word ``distance`` later; counted up to ``most`` or more."""
    length, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(active):
        places = (at[active] + way * length[active])[:, None] + way * np.arange(width)
        same = codes.take(places, mode="wrap") == codes.take(places + distance[active, None], mode="wrap")
        whole = same.all(axis=1)
        length[active] += np.where(whole, width, same.argmin(axis=1))
        active, width = active[whole if most is None else whole & (length[active] < most)], 2 * width
    return length


def find_runs(codes: np.ndarray, ends: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs in some texts, as rows of start, end and smallest period, in order.

    ``codes`` has the word numbers of the texts one after another; texts share no
    numbers, and each is closed by one that occurs nowhere else. ``ends`` has, for every
    position, the end of its text. A run has ``shortest`` words or more, and at least twice its period.
    """
    known_end, known_period = np.zeros(len(codes), np.int64), np.ones(len(codes), np.int64)
    runs = [np.zeros((0, 3), np.int64)]
    longest = int((ends - np.arange(len(codes))).max(initial=0))
    values = _reduced(np.concatenate([codes, np.zeros(2 * longest + 8)]))
    squares = np.concatenate([[0], np.cumsum(_reduced(values * values))])
    once = np.concatenate([[0], np.cumsum(np.bincount(codes)[codes] == 1)])
    block, first = 2 if shortest >= 6 else 1, 1
    while 2 * first <= longest:
        size = min(block, LARGEST)
        at, distance = _repeats(values, squares, once, ends, block, first)
        # Inside a run already known, multiples of its period only find it again.
        new = (at + distance + size > known_end[at]) | (distance % known_period[at] != 0)
        at, distance = at[new], distance[new]
        equal = _alike(codes, at, distance, 1, size) >= size
        order = np.lexsort((at[equal], distance[equal]))
        at, distance = at[equal][order], distance[equal][order]
        # Neighbouring blocks that come again at one distance lie in one stretch.
        head = np.ones(len(at) + 1, bool)
        head[1:-1] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + size)
        left, right, distance = at[head[:-1]], at[head[1:]] + size, distance[head[:-1]]
        left = left - _alike(codes, left - 1, distance, -1)
        right = right + _alike(codes, right, distance, 1) + distance
        long = right - left >= np.maximum(shortest, 2 * distance)
        found = np.stack([left, right, distance], axis=1)[long]
        for start, end, period in found[::-1].tolist():
            known_end[start:end], known_period[start:end] = end, period
        runs.append(found)
        block, first = 2 * block, 4 * block - 1
    runs = np.concatenate(runs)
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]


def _search(texts: list[list[bytes]], shortest: int) -> list[np.ndarray]:
    """Runs of each text, as rows of start, end and period counted from the text's first word."""
    numbers, codes = count(), []
    for words in texts:
        codes += map(defaultdict(numbers.__next__).__getitem__, words)
        codes.append(next(numbers))
    closed = np.cumsum([len(words) + 1 for words in texts])
    sizes = np.diff(closed, prepend=0)
    runs = find_runs(np.array(codes, np.int64), np.repeat(closed - 1, sizes), shortest)
    parts = np.split(runs, np.searchsorted(runs[:, 0], closed[:-1]))
    return [part - [start, start, 0] for part, start in zip(parts, closed - sizes)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that any run holds after its first period."""
    if not len(runs):
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, end, period in runs.tolist():
        keep[start + period : end] = False
    return b" ".join(compress(words, keep))


def with_runs(df: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """Rows of ``df`` with ``runs`` and ``collapsed``, the text with each run cut to its first period.

    ``runs`` has the start (word number from 0), length and smallest period in words of
    every stretch that repeats itself, is ``shortest`` words or more and twice its
    period long, and can't be extended; sorted by start, then period. Words end at
    ASCII white space; ``collapsed`` joins them by one space. A null or empty text has
    no runs and an empty ``collapsed``. Columns of ``df`` with these names are replaced.
    """
    position = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[list]:
        found, group, held = [], [], 0

        def close() -> None:
            for words, runs in zip(group, _search(group, shortest)):
                rows = [{"start": start, "length": end - start, "period": period} for start, end, period in runs.tolist()]
                found.append((sorted(rows, key=itemgetter("start", "period")), _collapsed(words, runs).decode()))

        for content in text_bytes(batch.column(position)):
            words = content.split()
            if group and held + len(words) > GROUP:
                close()
                group, held = [], 0
            group.append(words)
            held += len(words)
        close()
        return list(zip(*found))

    return append_columns(df, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())], compute)
