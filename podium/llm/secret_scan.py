"""Secrets in texts: fixed patterns, and a small character network that finds what they miss.

The patterns' findings are always reported. They also serve as labelled examples,
against other strings that look like keys: the network learns what secrets look
like, with and without a telling word before them, and judges every such string.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from podium.llm.rows import append_columns, materialise

#: Kind, pattern, group that holds the secret, and its fewest characters.
RULES = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2, 6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LIKELY = "likely"  # kind of what only the network finds
CANDIDATE = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
DIGIT = re.compile(r"[0-9]")  # a candidate has one
AROUND = 24  # characters of context on either side
WIDTH, DEPTH, FILTERS = 5, 8, 24  # characters that a filter sees, numbers for each character, filters
AT_ONCE = 1 << 16  # characters that are scored together
LEVELS = 100  # steps in which log odds are counted, for each unit

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
CASE = StructType([*SPAN.fields, *(StructField(part, BinaryType()) for part in ("before", "inner", "after"))])


def _case(text: str, kind: str | None, start: int, end: int) -> dict:
    parts = text[max(0, start - AROUND) : start], text[start:end], text[end : end + AROUND]
    return {"kind": kind, "start": start, "end": end} | dict(
        zip(("before", "inner", "after"), (part.encode("ascii", "replace") for part in parts))
    )


def scan_text(text: str) -> tuple[list[dict], list[dict]]:
    """Findings of the rules, and cases for the network: all findings, and all candidates that touch none."""
    found, cases = [], []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= least:
                found.append((match.start(), order, {"kind": kind, "start": match.start(), "end": match.end()}))
                cases.append(_case(text, kind, start, end))
    found.sort(key=lambda x: x[:2])
    starts, ends = [], []  # of the stretches that findings cover
    for *_, finding in found:
        if ends and finding["start"] <= ends[-1]:
            ends[-1] = max(ends[-1], finding["end"])
        else:
            starts.append(finding["start"])
            ends.append(finding["end"])
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        following = bisect_right(ends, start)
        if DIGIT.search(text, start, end) and (following == len(ends) or starts[following] >= end):
            cases.append(_case(text, None, start, end))
    return [x for *_, x in found], cases


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``df`` with ``found``, what the rules find in the whole text, and ``cases`` for the network.

    Positions count characters from 0, ends are exclusive. A null text is an empty one.
    Columns of ``df`` with these names are replaced.
    """
    position = df.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[tuple]:
        return list(zip(*(scan_text(t or "") for t in batch.column(position).to_pylist())))

    return append_columns(df, [StructField("found", ArrayType(SPAN)), StructField("cases", ArrayType(CASE))], compute)


def _padded(cases: list[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of each case, 0 behind its end, and where its inner part lies."""
    size = max(WIDTH, max(sum(map(len, case)) for case in cases))
    codes = np.frombuffer(b"".join(b"".join(case).ljust(size, b"\0") for case in cases), np.uint8) & 127
    place = np.arange(size)
    before, until = (np.array(x)[:, None] for x in zip(*((len(a), len(a) + len(b)) for a, b, _ in cases)))
    return codes.reshape(-1, size), (place >= before) & (place < until)


def _alike(sizes: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Places of cases of like length, up to ``most`` together and fewer where they are long."""
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        some = order[start : start + most]
        fit = np.arange(1, len(some) + 1) * np.maximum(sizes[some], 1) <= AT_ONCE
        yield some[: max(1, int(fit.sum()))]
        start += max(1, int(fit.sum()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Network:
    """One layer of character filters and a logistic unit.

    The unit sees each filter's maximum inside and around a string, and its mean inside.
    """

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "characters": rng.normal(0, 0.5, (128, DEPTH)),
            "filters": rng.normal(0, 0.2, (WIDTH * (DEPTH + 1), FILTERS)),
            "bias": np.zeros(FILTERS),
            "unit": rng.normal(0, 0.1, 3 * FILTERS),
            "offset": np.zeros(1),
        }

    def _forward(self, codes: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        seen = np.concatenate([w["characters"][codes], inner[..., None]], axis=2)
        seen = np.pad(seen * (codes > 0)[..., None], ((0, 0), (WIDTH // 2, WIDTH // 2), (0, 0)))
        seen = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=1).reshape(*codes.shape, -1)
        active = np.maximum(seen @ w["filters"] + w["bias"], 0) * (codes > 0)[..., None]
        inside, around = active * inner[..., None], active * ~inner[..., None]
        share = inner / np.maximum(inner.sum(axis=1, keepdims=True), 1)
        pooled = inside.max(axis=1), around.max(axis=1), (inside * share[..., None]).sum(axis=1)
        return seen, active, inside, around, share, np.concatenate(pooled, axis=1)

    def scores(self, cases: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        """Log odds that each case, given by its text before, inside and after, is a secret."""
        sizes = np.array([sum(map(len, case)) for case in cases], np.int64)
        found = np.zeros(len(cases))
        for some in _alike(sizes, AT_ONCE):
            pooled = self._forward(*_padded([cases[i] for i in some]))[-1]
            found[some] = pooled @ self.weights["unit"] + self.weights["offset"]
        return found

    def slopes(self, codes: np.ndarray, inner: np.ndarray, error: Callable) -> dict[str, np.ndarray]:
        """Slope of the loss in every weight; ``error`` gives the loss's slope for each case from its probability."""
        w = self.weights
        seen, active, inside, around, share, pooled = self._forward(codes, inner)
        wrong = error(_sigmoid(pooled @ w["unit"] + w["offset"]))
        back = wrong[:, None] * w["unit"]
        deep = back[:, None, 2 * FILTERS :] * share[..., None]
        row, unit = np.arange(len(codes))[:, None], np.arange(FILTERS)
        peaks = back * (pooled > 0)
        deep[row, inside.argmax(axis=1), unit] += peaks[:, :FILTERS]
        deep[row, around.argmax(axis=1), unit] += peaks[:, FILTERS : 2 * FILTERS]
        deep = (deep * (active > 0)).reshape(-1, FILTERS)
        windows = (deep @ w["filters"].T).reshape(*codes.shape, DEPTH + 1, WIDTH)
        half = WIDTH // 2
        spread = np.zeros((len(codes), codes.shape[1] + 2 * half, DEPTH))
        for i in range(WIDTH):
            spread[:, i : i + codes.shape[1]] += windows[..., :DEPTH, i]
        spread = (spread[:, half : half + codes.shape[1]] * (codes > 0)[..., None]).reshape(-1, DEPTH)
        return {
            "characters": np.stack([np.bincount(codes.ravel(), x, 128) for x in spread.T], axis=1),
            "filters": seen.reshape(len(deep), -1).T @ deep,
            "bias": deep.sum(axis=0),
            "unit": wrong @ pooled,
            "offset": wrong.sum(keepdims=True),
        }


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration and the probability from which a string is reported."""

    network: Network
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 2.0  # never reached

    def probabilities(self, cases: list[tuple[bytes, bytes, bytes]]) -> np.ndarray:
        return _sigmoid(self.slope * self.network.scores(cases) + self.offset)


def _calibrated(scores: np.ndarray, secret: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make log odds fit how often held-out cases are secrets, by Newton's method.

    Each score stands for ``times`` cases.
    """
    secrets, others = times[secret].sum(), times[~secret].sum()
    # Softened labels keep the fit finite where the network tells all cases apart.
    target = np.where(secret, (secrets + 1) / (secrets + 2), 1 / (others + 2))
    spread = max(1, float(np.sqrt(np.cov(scores, fweights=times, bias=True))))
    sides, line = np.stack([scores / spread, np.ones(len(scores))], axis=1), np.zeros(2)
    for _ in range(50):
        likely = _sigmoid(sides @ line)
        curve = (sides * (times * (likely * (1 - likely) + 1e-6))[:, None]).T @ sides + 1e-6 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, sides.T @ (times * (target - likely))), -2, 2)
    return float(line[0] / spread), float(line[1])


def _examples(cases: pa.Table, seed: int) -> list[tuple[str | None, tuple[bytes, bytes, bytes]]]:
    """Labelled cases, and their secrets once more in the surroundings of other strings."""
    examples = sorted(
        ((x["kind"], (x["before"], x["inner"], x["after"])) for x in cases.to_pylist()),
        key=lambda x: (crc32(x[1][1]), x[1], x[0] or ""),
    )
    others, rng = [case for kind, case in examples if kind is None], np.random.default_rng(seed)
    for kind, (_, inner, _) in [x for x in examples if x[0] is not None and others]:
        before, _, after = others[rng.integers(len(others))]
        examples.append((kind, (before, inner, after)))
    return examples


@dataclass(frozen=True)
class Descent:
    """A network in training, with the running means of its slopes and of their squares."""

    network: Network
    mean: dict[str, np.ndarray]
    square: dict[str, np.ndarray]
    step: int = 0

    @classmethod
    def start(cls) -> Descent:
        network = Network()
        return cls(network, *({name: np.zeros_like(w) for name, w in network.weights.items()} for _ in range(2)))

    def numbers(self) -> np.ndarray:
        return np.concatenate([x.ravel() for part in (self.network.weights, self.mean, self.square) for x in part.values()])

    def replaced(self, numbers: np.ndarray, step: int) -> Descent:
        """The same with other ``numbers``."""
        network, start, parts = Network(), 0, []
        for _ in range(3):
            parts.append({})
            for name, w in network.weights.items():
                parts[-1][name] = numbers[start : start + w.size].reshape(w.shape).copy()
                start += w.size
        network.weights = parts[0]
        return Descent(network, parts[1], parts[2], step)

    def passes(self, examples: list, weight: dict[bool, float], times: int) -> Descent:
        """Go ``times`` times through labelled examples; ``weight`` is that of secrets and of other strings."""
        now, step, rng = self.replaced(self.numbers(), self.step), self.step, np.random.default_rng(self.step)
        secret = np.array([kind is not None for kind, _ in examples])
        weights = np.where(secret, weight[True], weight[False])
        batches = list(_alike(np.array([sum(map(len, case)) for _, case in examples]), 64))
        for i in (i for _ in range(times) for i in rng.permutation(len(batches))):
            some, step = batches[i], step + 1
            slopes = now.network.slopes(
                *_padded([examples[j][1] for j in some]), lambda p: (p - secret[some]) * weights[some] / 64
            )
            for name, slope in slopes.items():
                now.mean[name] = 0.9 * now.mean[name] + 0.1 * slope
                now.square[name] = 0.999 * now.square[name] + 0.001 * slope**2
                size = np.sqrt(now.square[name] / (1 - 0.999**step)) + 1e-8
                now.network.weights[name] -= 0.005 * now.mean[name] / (1 - 0.9**step) / size
        return replace(now, step=step)


def train(
    scanned: DataFrame, recall: float = 0.98, rounds: int = 5, passes: int = 4, together: int = 4000
) -> SecretModel:
    """Train on all scanned texts: what the rules found is secret, every other candidate is not.

    Every different string counts, once for each of its surroundings. Secrets are also
    shown in the surroundings of other strings, so that a telling word before them helps
    but is not needed. In each round, tasks go ``passes`` times through about ``together``
    cases each, all from the same network, and the mean of their networks starts the next
    round. A fifth of the strings is held out for calibration. The threshold is the highest
    probability at which at least ``recall`` of the held-out secrets of every kind are
    found. Without secrets, or without other strings, the model reports nothing. Only
    networks and counts reach the driver.
    """
    cases = scanned.select(F.explode("cases").alias("case")).select("case.kind", "case.before", "case.inner", "case.after")
    cases = materialise(cases.distinct().withColumn("held", F.crc32("inner") % 5 == 0), "secret-cases")
    numbers = {(r.secret, r.held): r["count"] for r in cases.groupBy(F.isnotnull("kind").alias("secret"), "held").count().collect()}
    secrets, others = (numbers.get((secret, False), 0) for secret in (True, False))
    state = Descent.start()
    if not secrets or not others:
        return SecretModel(state.network)
    groups = -(-sum(numbers.values()) // together)
    cases = cases.withColumn("group", F.pmod(F.xxhash64("kind", "before", "inner", "after"), F.lit(groups)))
    weight = {True: (secrets + others) / 2 / secrets, False: (secrets + others) / 2 / others}

    for _ in range(rounds):

        def taught(group: pa.Table) -> pa.Table:
            after = state.passes(_examples(group, 7), weight, passes)
            return pa.table({
                "cases": pa.array([group.num_rows], pa.int64()), "step": pa.array([after.step], pa.int64()),
                "numbers": pa.array([after.numbers()], pa.list_(pa.float64())),
            })

        after = cases.where("not held").groupBy("group").applyInArrow(taught, "cases long, step long, numbers array<double>")
        after = after.select("cases", "step", F.posexplode("numbers").alias("place", "number"))
        mean = after.groupBy("place").agg(
            (F.sum(F.col("number") * F.col("cases")) / F.sum("cases")).cast("float").alias("number"), F.max("step").alias("step")
        ).toArrow().sort_by("place")
        state = state.replaced(mean["number"].to_numpy().astype(float), mean["step"][0].as_py())

    def judged(group: pa.Table) -> pa.Table:
        examples = _examples(group, 8)
        levels = np.floor(np.clip(state.network.scores([case for _, case in examples]), -50, 50) * LEVELS)
        return pa.table({"kind": pa.array([kind for kind, _ in examples], pa.string()), "level": pa.array(levels, pa.int64())})

    held = cases.where("held").groupBy("group").applyInArrow(judged, "kind string, level long")
    held = held.groupBy("kind", "level").count().toArrow().sort_by([("level", "ascending"), ("kind", "ascending")])
    return _with_threshold(state.network, held, recall)


def _with_threshold(network: Network, held: pa.Table, recall: float) -> SecretModel:
    """Calibrate a network by how many held-out cases of each ``kind`` it scores at each ``level``."""
    kinds, secret = np.array(held["kind"].to_pylist(), object), held["kind"].is_valid().to_numpy()
    scores, times = held["level"].to_numpy() / LEVELS, held["count"].to_numpy()
    if not secret.any():
        return SecretModel(network)
    model = SecretModel(network, *_calibrated(scores, secret, times))
    likely, lowest = _sigmoid(model.slope * scores + model.offset), []
    for kind in set(kinds[secret]):
        some = np.flatnonzero(kinds == kind)
        some = some[np.argsort(likely[some])]
        reached = np.cumsum(times[some])
        lowest.append(likely[some][np.searchsorted(reached, int((1 - recall) * reached[-1]), side="right")])
    return replace(model, threshold=float(min(lowest)))


def add_likely(scanned: DataFrame, model: SecretModel) -> DataFrame:
    """Scanned rows with ``spans``, by start: what the rules found and what else the network takes for secrets."""
    shared = scanned.sparkSession.sparkContext.broadcast(model)  # of fixed size
    position = scanned.columns.index("found"), scanned.columns.index("cases")

    def compute(batch: pa.RecordBatch) -> list[list]:
        found, cases = (batch.column(i).to_pylist() for i in position)
        open_cases = [(row, case) for row, some in enumerate(cases) for case in some if case["kind"] is None]
        if open_cases:
            likely = shared.value.probabilities([(c["before"], c["inner"], c["after"]) for _, c in open_cases])
            for (row, case), probability in zip(open_cases, likely):
                if probability >= shared.value.threshold:
                    found[row].append({"kind": LIKELY, "start": case["start"], "end": case["end"]})
        return [[sorted(some, key=lambda x: x["start"]) for some in found]]

    return append_columns(scanned, [StructField("spans", ArrayType(SPAN))], compute)
