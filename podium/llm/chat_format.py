"""Training windows of chats: whole turns within a token budget, with a loss mask over new answers."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from podium.llm import bpe
from podium.llm.rows import append_columns, row_batches

# Strings that tokenizers and templates treat as marks; in a text they get a backslash after the first character.
CONTROL = r"(\|(?:im_start|im_end|startoftext|endoftext)\|>|/?s>|/?INST\]|</?SYS>>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
WINDOW = [
    *(StructField(name, LongType()) for name in ("stretch", "window", "n_context", "n_tokens")),
    StructField("formatted", StringType()),
    *(StructField(name, ArrayType(LongType())) for name in ("loss_starts", "loss_ends")),
]
DIGEST = [
    StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
    StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
    StructField("formatted_chars", LongType()),
]
STRETCH = 1024  # turn numbers that are packed together


def escape(text: str) -> str:
    """The text without any control string."""
    return ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return UNESCAPE.sub(r"\1\2\3", text)


def opening(role: str) -> str:
    """The mark before a turn's text; a line break in the role is written as two characters."""
    return f"<|im_start|>{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n"


def render(role: str | None, text: str | None) -> str:
    """One turn in the template."""
    return f"{opening(role or '')}{escape(text or '')}<|im_end|>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    role = lambda r: unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], r))
    return [(role(r), unescape(text)) for r, text in TURN.findall(formatted)]


def cut_windows(turns: Iterable[dict], budget: int, history: int) -> Iterator[tuple[list[dict], list[dict]]]:
    """Cut turns into windows of at most ``budget`` tokens: the repeated turns of each, and its new ones.

    A window repeats the system turn and as many of the last turns as ``history``
    tokens hold. A system turn of more than half the budget is not repeated: it would
    fill most of every window. A new turn that leaves no room for the system turn or for
    history goes without it, and one that is over the budget by itself gets a window of
    its own, so no other window is over the budget. Carried turns
    are never new. Only the turns of one window and its history are held at a time.
    """
    system: dict | None = None
    recent: deque[dict] = deque()
    context: list[dict] = []
    new: list[dict] = []
    recent_tokens = used = 0
    for turn in turns:
        if turn["carried"] == 2:
            if new and used + turn["tokens"] > budget:
                yield context, new
                new = []
            if not new:
                repeated = system and system["tokens"] <= min(budget / 2, budget - turn["tokens"])
                context = [system] if repeated else []
                if sum(t["tokens"] for t in context) + recent_tokens + turn["tokens"] <= budget:
                    context += [t for t in recent if t is not system]
                used = sum(t["tokens"] for t in context)
            new.append(turn)
            used += turn["tokens"]
        if system is None and turn["role"] == "system":
            system = turn
        recent.append(turn)
        recent_tokens += turn["tokens"]
        while recent_tokens > history:
            recent_tokens -= recent.popleft()["tokens"]
    if new:
        yield context, new


def format_chats(
    df: DataFrame,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 256,
    history_turns: int = 4,
    vocabulary: str | None = None,
) -> DataFrame:
    """Format conversations, a row for each turn, into training windows.

    Returns ``id``, ``stretch`` and ``window`` (their order), ``formatted``, ``n_context``
    (repeated turns at its start), ``n_tokens``, and ``loss_starts`` and ``loss_ends``:
    the characters of ``formatted`` from each start up to its end are targets. Every
    assistant turn is a target once, where it is new.

    Rows with the same turn number are all kept, in the order of their role and
    text; a system turn of more than half the ``budget`` stands only where it is new, so
    windows hold at most five times the tokens of their conversation with the default sizes;
    a null turn number comes first, a null role or text is empty, and rows
    without an id are one conversation. Long conversations are cut every 1,024
    turn numbers, so parts of one are packed side by side; the system turn and
    the last ``history_turns`` turn numbers go along.
    """
    path = vocabulary or bpe.default_vocabulary()
    rows = df.select(
        F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
        F.floor(F.greatest(F.coalesce(turn, F.lit(0)), F.lit(0)) / STRETCH).alias("stretch"),
    )
    after = rows.where(F.pmod("turn", F.lit(STRETCH)) >= STRETCH - history_turns)
    after = after.where("turn >= 0").withColumn("stretch", F.col("stretch") + 1).withColumn("carried", F.lit(1))
    later = rows.where("stretch > 0").select("id", "stretch").distinct()
    system = rows.where("role = 'system' and stretch = 0").groupBy("id").agg(
        F.min(F.struct("turn", "role", "text")).alias("s")
    )
    system = later.join(system.withColumnRenamed("id", "_id"), F.expr("id <=> _id")).select("id", "s.turn", "s.role", "s.text", "stretch", F.lit(0).alias("carried"))
    rows = rows.withColumn("carried", F.lit(2)).unionByName(after).unionByName(system)

    def compute(batch: pa.RecordBatch) -> list[list[int]]:
        coder = bpe.coder(path)
        turns = map(render, batch.column("role").to_pylist(), batch.column("text").to_pylist())
        return [list(map(len, coder.encode_batch(list(turns))))]

    rows = append_columns(rows, [StructField("tokens", LongType())], compute)
    order = ["id", "stretch", "carried", "turn", "role", "text"]
    rows = rows.repartition("id", "stretch").sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        turns = (row for batch in batches for row in batch.to_pylist())
        for (conversation, stretch), group in groupby(turns, itemgetter("id", "stretch")):
            # The system turn may also be among the last turns of the stretch before.
            for number, (context, new) in enumerate(cut_windows(group, budget, history)):
                pieces, starts, ends, at = [], [], [], 0
                for i, turn in enumerate(context + new):
                    piece = render(turn["role"], turn["text"])
                    if i >= len(context) and turn["role"] == "assistant":
                        starts.append(at + len(opening("assistant")))
                        ends.append(at + len(piece) - len("<|im_end|>\n"))
                    pieces.append(piece)
                    at += len(piece)
                yield {
                    "id": conversation, "stretch": stretch, "window": number, "formatted": "".join(pieces),
                    "n_context": len(context), "n_tokens": sum(t["tokens"] for t in context + new),
                    "loss_starts": starts, "loss_ends": ends,
                }

    schema = StructType([StructField("id", rows.schema["id"].dataType), *WINDOW])
    return rows.mapInArrow(lambda batches: row_batches(pack(batches), schema), schema).withColumnRenamed("id", id)


def read_back(windows: DataFrame, id: str = "conv_id") -> DataFrame:
    """Digests of every conversation, read from its formatted windows.

    Returns ``id``, ``n_turns``, ``turns_sha256`` (role, line break, text and line break
    of each turn), ``loss_chars`` and ``loss_sha256`` (the text under the loss mask) and
    ``formatted_chars``. The windows of a conversation are read in order, one at a time.
    """
    schema = StructType([windows.schema[id], *DIGEST])
    ordered = windows.repartition(id).sortWithinPartitions(id, "stretch", "window")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, group in groupby(rows, itemgetter(id)):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for row in group:
                formatted = row["formatted"]
                for role, text in read_turns(formatted)[row["n_context"] :]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for start, end in zip(row["loss_starts"], row["loss_ends"]):
                    target = unescape(formatted[start:end])
                    loss.update(target.encode())
                    loss_chars += len(target)
                chars += len(formatted)
            values = [conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield dict(zip(schema.names, values))

    return ordered.mapInArrow(lambda batches: row_batches(digest(batches), schema), schema)
