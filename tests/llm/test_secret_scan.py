"""Secret scans: rules against a plain reading of their patterns, the network on held-out strings.

All keys and passwords in this file are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from podium.llm import jobs, secret_scan

WORDS = "the of and over under river stone letter window paper".split()


def plain_findings(text):
    found = []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_text(rng):
    hexes, capitals = "0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZ234567"
    pieces = [
        lambda: f"Password = '{''.join(rng.choices(hexes, k=rng.randrange(4, 20)))}'",
        lambda: f"api_key:{''.join(rng.choices(hexes, k=30))}",
        lambda: "AKIA" + "".join(rng.choices(capitals, k=rng.choice([4, 15, 16, 30]))),
        lambda: "".join(rng.choices(hexes, k=rng.choice([10, 23, 24, 40]))),
        lambda: f"secret=token=ab token : {rng.choice(['é', ''])}passwd=x",
        lambda: "".join(rng.choices("0123456789", k=16)),
        lambda: ".".join(str(rng.randrange(100, 256)) for _ in range(4)),
    ]
    return " ".join(rng.choice(pieces)() if rng.random() < 0.2 else rng.choice(WORDS) for _ in range(40))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(600)]
    texts += [None, "", "ſecret=abcdefgh", "token" * 5000, "a1" * 20_000, "token=" + "é" * 9]
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, Found string")


def test_rules(documents):
    for row in secret_scan.scan(documents).collect():
        assert [tuple(x) for x in row.found] == plain_findings(row.text or "")
        for case in row.cases:
            assert (row.text[case.start : case.end]).encode("ascii", "replace") == case.inner


def test_slopes():
    network, secret = secret_scan.Network(), np.array([1.0, 0.0, 1.0])
    codes, inner = secret_scan._padded([(b"the ", b"a1b2c3d4", b" x"), (b"", b"hello", b""), (b"zzz", b"9f", b"yy")])

    def loss():
        score = network._forward(codes, inner)[-1] @ network.weights["unit"] + network.weights["offset"]
        return np.logaddexp(0, np.where(secret == 1, -score, score)).sum()

    slopes = network.slopes(codes, inner, lambda p: p - secret)
    for name, weights in network.weights.items():
        flat = weights.reshape(-1)
        for i in np.random.default_rng(0).integers(0, len(flat), 12):
            was, sides = flat[i], []
            for step in (1e-5, -1e-5):
                flat[i] = was + step
                sides.append(loss())
            flat[i] = was
            assert abs((sides[0] - sides[1]) / 2e-5 - slopes[name].reshape(-1)[i]) < 1e-4


def test_network_finds_unseen_secrets_without_a_telling_word(documents):
    scanned = secret_scan.scan(documents)
    model = secret_scan.train(scanned)
    rng = random.Random(77)
    secrets = ["".join(rng.choices("0123456789abcdef", k=18)) for _ in range(200)]
    numbers = ["".join(rng.choices("0123456789", k=16)) for _ in range(200)]
    around = lambda inner: (b"the river over ", inner.encode(), b" and the stone")
    assert (model.probabilities(list(map(around, secrets))) >= model.threshold).mean() >= 0.9
    assert (model.probabilities(list(map(around, numbers))) >= model.threshold).mean() <= 0.02
    for row in secret_scan.add_likely(scanned, model).collect():
        assert set(row.found) <= set(row.spans) and {x.kind for x in set(row.spans) - set(row.found)} <= {"likely"}
    nothing = secret_scan.train(scanned.limit(0))
    assert all(r.found == r.spans for r in secret_scan.add_likely(scanned, nothing).collect())


def test_every_string_is_learned_from(spark, monkeypatch):
    kinds = ("assign", "access", "hex", None)
    cases = [(kind, i, i + 12, b"the ", f"{kind}{i:08}".encode(), b" x") for i in range(2100) for kind in kinds]
    rows = [(some,) for some in (cases[i : i + 100] for i in range(0, len(cases), 100))]
    scanned = spark.createDataFrame(rows, secret_scan.StructType([secret_scan.StructField("cases", secret_scan.ArrayType(secret_scan.CASE))]))
    learned = []
    calibrate = secret_scan._with_threshold

    def counted(network, held, recall):
        learned.append({kind: sum(r["count"] for r in held.to_pylist() if r["kind"] == kind) for kind in kinds})
        return calibrate(network, held, recall)

    monkeypatch.setattr(secret_scan, "_with_threshold", counted)
    model = secret_scan.train(scanned, rounds=1, passes=1, together=1500)  # several tasks
    held = {kind: sum(zlib.crc32(c[4]) % 5 == 0 for c in cases if c[0] == kind) for kind in kinds}
    # Secrets are judged in their own and in other surroundings.
    assert learned == [{kind: n * (2 if kind else 1) for kind, n in held.items()}]
    assert 0 < model.threshold < 1


def test_document_table(spark, tmp_path):
    text = "é password=abc123 AKIA" + "B" * 16 + " " + "0a" * 12
    rows = [(1, text), (2, None), (3, "clean")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    spans = "assign:2:17,access:18:38,hex:39:63"
    assert tuple(found[1])[1:] == (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
