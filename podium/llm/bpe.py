"""Byte-pair encoding that guesses whole words and verifies the guess."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from podium.llm.rows import append_columns

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
NEVER = np.iinfo(np.int64).max
WORDS_KEPT = 250_000  # encoded words that a worker remembers, twice: the latest, and those before
LETTERS = 256  # a byte is a letter; it is another letter at the end of a word
# White space of Unicode, which the patterns of the vocabulary file mean by \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits (code points in hex) of newer Unicode versions than the vocabulary's own library knows.
NEWER = (
    "558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959 "
    "10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 "
    "16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 "
    "191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de "
    "1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead "
    "323b0-33479 3d000-3fc3f"
)
SEPARATORS = re.compile(r"[\x1c-\x1f]")  # white space for str.split, but not for Unicode


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def word_pattern(split: str) -> regex.Pattern:
    """The vocabulary's pattern of words, with white space, letters and digits as its library knows them."""
    newer = regex.sub("[0-9a-f]+", lambda x: rf"\U{int(x[0], 16):08x}", NEWER).replace(" ", "")
    for kind in (r"\p{L}", r"\p{N}"):
        split = split.replace(kind, f"[{kind}--[{newer}]]")
    return regex.compile(split.replace(r"\s", SPACE), regex.V1)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others take the
    characters from 256 on in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class BytePairCoder:
    """Encoder and decoder of a byte-level vocabulary with word ends.

    A word is first cut into the longest tokens that fit from the left. That is
    the true encoding if no two neighbours would have been merged across their
    border, which is checked for all pairs of a batch at once. Only words with
    such a pair are merged step by step, again all together.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"]:
            raise ValueError(f"{path} is not a byte-pair vocabulary with word ends")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"]
        self.names = {i: name for name, i in (ids | self.special).items()}
        self.decimals = list(map(str, range(max(self.names) + 1)))
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = word_pattern(split).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self._learn(ids, [m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self.split = regex.compile(f"[^{SPACE}]+").findall
        # Ids of words and of whole stretches between white space.
        self.known = self._special_ids()
        self.older: dict[str, tuple[int, ...]] = {}

    def _learn(self, ids: dict[str, int], merges: list[list[str]]) -> None:
        left, right = (np.array([ids[m[side]] for m in merges], np.int64) for side in (0, 1))
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.size = max(ids.values()) + 1
        self.formed = np.full(self.size, -1, np.int64)  # the merge that makes a token
        self.first, self.second = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        times = np.arange(len(merges))
        self.formed[made], self.first[made], self.second[made] = times, left, right
        order = np.argsort(left * self.size + right)
        self.pairs, self.ranks = (left * self.size + right)[order], times[order]
        self.made = made
        # Only tokens that merging itself arrives at may be guessed.
        sound = ~self._merged_across(left, right, times)
        reached = np.ones(self.size, bool)
        for a, b, c, ok in zip(left.tolist(), right.tolist(), made.tolist(), sound.tolist()):
            reached[c] = ok and reached[a] and reached[b]
        letters = byte_letters()
        self.base = np.array([ids[x] for x in letters] + [ids[x + WORD_END] for x in letters])
        self._plant({name: i for name, i in ids.items() if reached[i]}, {x: i for i, x in enumerate(letters)})

    def _plant(self, tokens: dict[str, int], byte_of: dict[str, int]) -> None:
        """A trie of the tokens' letters; the last letter of a word counts as another letter."""
        nodes, child, token = 1, {}, {0: -1}
        for name, i in tokens.items():
            ends = name.endswith(WORD_END) and name != WORD_END
            letters = [byte_of[x] for x in (name[: -len(WORD_END)] if ends else name)]
            letters[-1] += LETTERS * ends
            node = 0
            for letter in letters:
                key = node * 2 * LETTERS + letter
                if key not in child:
                    child[key], token[nodes], nodes = nodes, -1, nodes + 1
                node = child[key]
            token[node] = i
        self.edges = np.array(sorted(child))
        self.child = np.array([child[k] for k in self.edges.tolist()])
        self.token = np.array([token[n] for n in range(nodes)])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER)

    def _merged_across(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether merging joins the end of ``left`` to the start of ``right`` before time ``until``.

        The merges that made both tokens are undone one by one, latest first. At
        each moment the two pieces at the border could merge; that happens if
        their merge comes before each piece is taken up by its own token. Of
        equal merges the leftmost comes first.
        """
        across = np.zeros(len(left), bool)
        rows, a, b, a_until, b_until = np.arange(len(left)), left, right, until, until
        while len(rows):
            rank = self._rank(a, b)
            merged = (rank < a_until) & (rank <= b_until) & (rank < NEVER)
            across[rows[merged]] = True
            a_formed, b_formed = self.formed[a], self.formed[b]
            undo_b = b_formed >= a_formed
            a_until, b_until = np.where(undo_b, a_until, a_formed), np.where(undo_b, b_formed, b_until)
            a, b = np.where(undo_b, a, self.second[a]), np.where(undo_b, self.first[b], b)
            more = ~merged & (np.maximum(a_formed, b_formed) >= 0)
            rows, a, b, a_until, b_until = rows[more], a[more], b[more], a_until[more], b_until[more]
        return across

    def _guess(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token from each place where one begins, -1 elsewhere; all words advance together."""
        tokens = np.full(len(letters), -1)
        begin, end, at, node = starts, ends, starts, np.zeros_like(starts)
        best, best_end = node - 1, starts
        while len(begin):
            key = node * 2 * LETTERS + letters[np.minimum(at, end - 1)]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = (at < end) & (self.edges[edge] == key)
            node = np.where(on, self.child[edge], 0)
            at = np.where(on, at + 1, best_end)
            tokens[begin[~on]] = best[~on]
            found = on & (self.token[node] >= 0)
            best, best_end = np.where(found, self.token[node], best), np.where(found, at, best_end)
            begin = np.where(on, begin, at)
            if (done := begin >= end).any():
                begin, end, at, node, best, best_end = (x[~done] for x in (begin, end, at, node, best, best_end))
        return tokens

    def _merge_all(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words, given as letters one after the other: in each round every word's best pair, all at once."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(tokens), NEVER)
        changed = np.flatnonzero(word[:-1] == word[1:])
        while True:
            rank[changed] = self._rank(tokens[changed], tokens[changed + 1])
            lowest = np.full(len(lengths), NEVER)
            np.minimum.at(lowest, word, rank)
            at = np.flatnonzero((rank == lowest[word]) & (rank < NEVER))
            if not len(at):
                return tokens, np.bincount(word, minlength=len(lengths))
            # Of overlapping equal pairs the first, third and so on are merged.
            opens = np.concatenate([[True], np.diff(at) > 1])
            run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            tokens[at] = self.made[rank[at]]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            at = at - np.arange(len(at))
            tokens, word, rank = tokens[stays], word[stays], rank[stays]
            changed = np.unique(np.concatenate([at, at - 1]))
            changed = changed[(changed >= 0) & (changed < len(tokens) - 1)]
            rank[at] = NEVER
            changed = changed[word[changed] == word[changed + 1]]

    def _encode_words(self, words: list[str]) -> None:
        spelled = [w.encode() for w in words]
        lengths = np.fromiter(map(len, spelled), np.int64)
        letters = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
        ends = np.cumsum(lengths)
        letters[ends - 1] += LETTERS
        tokens = self._guess(letters, ends - lengths, ends)
        word = np.repeat(np.arange(len(words)), lengths)[tokens >= 0]
        tokens = tokens[tokens >= 0]
        near = np.flatnonzero(word[:-1] == word[1:])
        failed = np.zeros(len(words), bool)
        failed[word[near[self._merged_across(tokens[near], tokens[near + 1], np.full(len(near), NEVER))]]] = True
        again = np.repeat(failed, lengths)
        merged, counts = self._merge_all(self.base[letters[again]], lengths[failed])
        self._remember([w for w, bad in zip(words, failed.tolist()) if bad], merged, counts)
        right = ~failed[word]
        counts = np.bincount(word[right], minlength=len(words))[~failed]
        self._remember([w for w, bad in zip(words, failed.tolist()) if not bad], tokens[right], counts)

    def _remember(self, words: list[str], tokens: np.ndarray, counts: np.ndarray) -> None:
        flat, end = tokens.tolist(), 0
        for word, count in zip(words, counts.tolist()):
            self.known[word] = tuple(flat[end : (end := end + count)])

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; names of special tokens in a text give their ids."""
        texts = list(map(self._chunks, texts))
        if len(self.known) > WORDS_KEPT:
            self.known, self.older = self._special_ids(), self.known
        new = {c for c in set(chain.from_iterable(texts)) if c not in self.known}
        self.known |= {c: self.older[c] for c in new if c in self.older}
        self.known |= self._encode_chunks([c for c in new if c not in self.older])
        return [list(chain.from_iterable(map(self.known.__getitem__, chunks))) for chunks in texts]

    def _special_ids(self) -> dict[str, tuple[int, ...]]:
        return {name: (i,) for name, i in self.special.items()}

    def _encode_chunks(self, chunks: list[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of stretches without white space; their words are then known."""
        words = [(c,) if c in self.special or c.isalpha() else self.words(c) for c in chunks]
        if unknown := list(set(chain.from_iterable(words)) - self.known.keys()):
            self._encode_words(unknown)
        known = self.known.__getitem__
        return {c: tuple(chain.from_iterable(map(known, w))) for c, w in zip(chunks, words)}

    def _chunks(self, text: str) -> list[str]:
        """Stretches without white space, in lower case; special tokens stand alone."""
        if "<|" in text and len(parts := self.cut(text)) > 1:
            return list(chain.from_iterable([p] if p in self.special else self._chunks(p) for p in parts))
        if not text.isascii():
            # Each character is put in lower case by itself: no final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.split(text.lower()) if SEPARATORS.search(text) else text.lower().split()

    def decode(self, ids: list[int]) -> str:
        """Names of the tokens with a space between; the vocabulary has no rule to undo them."""
        return " ".join(map(self.names.__getitem__, ids))

    def spell(self, ids: list[int]) -> str:
        """The ids in decimal with a space between."""
        return " ".join(map(self.decimals.__getitem__, ids))


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """The coder of a vocabulary file, loaded once in each worker."""
    return BytePairCoder(path)


TEXTS_AT_ONCE = 256


def encode(df: DataFrame, text: str = "text", output: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """Rows of ``df`` with the token ids of the whole text; a null text has none.

    ``vocabulary`` is a file that every executor can open. A column of ``df``
    named as ``output`` is replaced.
    """
    position, path = df.columns.index(text), vocabulary or default_vocabulary()

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values, lengths = [], [np.zeros(1, np.int32)]
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = [t or "" for t in batch.column(position).slice(start, TEXTS_AT_ONCE).to_pylist()]
            ids = coder(path).encode_batch(texts)
            values.append(np.fromiter(chain.from_iterable(ids), np.int32))
            lengths.append(np.fromiter(map(len, ids), np.int32))
        ends = np.cumsum(np.concatenate(lengths), dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))]

    return append_columns(df, [StructField(output, ArrayType(IntegerType()))], compute)


def digest(df: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Rows of ``df`` with ``n_tokens`` of the whole text, and digests of its tokens and of what they decode to.

    ``ids_sha256`` is that of the decimal ids joined by one space, ``decoded_sha256`` that of the
    decoded text, both in lowercase hex. The ids never leave the task that makes them.
    A null text is an empty one. Columns of ``df`` with these names are replaced.
    """
    position, path = df.columns.index(text), vocabulary or default_vocabulary()

    def compute(batch: pa.RecordBatch) -> list[tuple]:
        found = []
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = [t or "" for t in batch.column(position).slice(start, TEXTS_AT_ONCE).to_pylist()]
            for ids in coder(path).encode_batch(texts):
                written = coder(path).spell(ids), coder(path).decode(ids)
                found.append((len(ids), *(sha256(x.encode()).hexdigest() for x in written)))
        return list(zip(*found))

    digests = [StructField(name, StringType()) for name in ("ids_sha256", "decoded_sha256")]
    return append_columns(df, [StructField("n_tokens", LongType()), *digests], compute)


def decode(df: DataFrame, ids: str = "token_ids", output: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Rows of ``df`` with the text that token ids stand for; null ids give an empty text."""
    position, path = df.columns.index(ids), vocabulary or default_vocabulary()

    def compute(batch: pa.RecordBatch) -> list[list[str]]:
        return [[coder(path).decode(row.as_py() or []) for row in batch.column(position)]]

    return append_columns(df, [StructField(output, StringType())], compute)
