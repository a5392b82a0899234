"""Periodic runs against a search that compares every pair of words."""

import hashlib
import random

import numpy as np
import pytest

from podium.llm import jobs, periodic_runs


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(shortest, 2 * period) and i > start:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_words(rng):
    words = []
    while len(words) < rng.choice([0, 5, 30, 200]):
        kinds, size = rng.choice([2, 5, 300]), rng.choice([1, 2, 3, 7, 20, 60])
        part = [str(rng.randrange(kinds)) for _ in range(size)]
        words += (part * rng.choice([1, 1, 2, 3, 9]))[: rng.randrange(1, 200)]
    return words


@pytest.mark.parametrize("shortest", [2, 6, 12, 25])
def test_runs_against_all_pairs_of_words(spark, shortest):
    rng = random.Random(shortest)
    texts = [" ".join(looping_words(rng)) for _ in range(120)]
    texts += [None, "", " \n\t", "a", "a " * 12, "a " * 11, "É é x\x0by " * 6, "no yes " * 9000]
    rows = [(i % 100, t, "own") for i, t in enumerate(texts)]
    found = periodic_runs.with_runs(spark.createDataFrame(rows, "doc_id long, text string, Runs string"), shortest=shortest)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"] and found.count() == len(rows)
    for row in found.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = [tuple(r) for r in row.runs]
        assert runs == ([(0, 18000, 2)] if len(words) > 9000 else plain_runs(words, shortest))
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_transform_multiplies_exactly():
    rng = np.random.default_rng(3)
    for size in (4, 64, 128, 4096, 65536):
        a, b = rng.integers(0, periodic_runs.PRIME, (2, 3, size)).astype(float)
        b[:, 5:] = 0
        product = periodic_runs.transform(periodic_runs.transform(a) * periodic_runs.transform(b) % periodic_runs.PRIME, -1)
        plain = sum(np.roll(a, i, axis=1) * b[:, i : i + 1] for i in range(min(5, size)))
        assert ((product - plain * size) % periodic_runs.PRIME == 0).all()


def test_blocks_beyond_the_largest_transform(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LARGEST", 4)
    rng = random.Random(9)
    for _ in range(60):
        words = looping_words(rng)
        found = periodic_runs._search([[w.encode() for w in words]], 12)[0]
        assert sorted((s, e - s, p) for s, e, p in found.tolist()) == plain_runs(words, 12)


def test_document_digests(spark):
    rows = [(1, "x " + "a b c " * 5 + "d d d d d d d d d d d d d d d"), (2, "a b"), (3, None)]
    found = {r.doc_id: r for r in jobs.periodic_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 1, 15, 3, 5000, digest("1,15,3\n16,15,1\n"), digest("x a b c d"))
    assert tuple(found[2])[1:] == (0, None, None, None, None, digest(""), digest("a b"))
    assert tuple(found[3])[1:] == (0, None, None, None, None, digest(""), digest(""))
