"""Links between vectors, connected components and the order of a mix, against brute force."""

import numpy as np
import pytest

from podium.llm import embedding_dedup, mixing
from podium.llm.components import connected_components


def smallest_reachable(nodes, links):
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for n in sorted(nodes):
        todo = [n]
        while todo:
            if (m := todo.pop()) not in found:
                found[m] = n
                todo += near[m]
    return found


def test_components(spark):
    rng = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(60)] + [(500, 500 + i) for i in range(90)]
    links += [tuple(map(int, p)) for p in rng.integers(1000, 1400, (250, 2))] + [(7, None)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long"))
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert dict(map(tuple, found.collect())) == smallest_reachable({n for p in real for n in p}, real)


def test_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)  # so that large buckets are cut
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    vectors = [c + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.4]) for c in centres for _ in range(8)]
    vectors += [centres[0]] * 30 + list(centres[1] + rng.standard_normal((200, 16)) * 0.15)
    vectors = [v.astype(np.float32) for v in vectors]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, v) for i, v in enumerate(odd)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {r.vec_id: r for r in found.collect()}
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    left, right = np.nonzero(np.triu(unit @ unit.T >= 0.9, 1))
    linked = np.bincount(np.concatenate([left, right]), minlength=len(vectors))
    counted = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counted <= linked).all() and counted.sum() >= 0.99 * linked.sum() > 10_000
    groups = smallest_reachable(range(len(vectors)), zip(left.tolist(), right.tolist()))
    assert np.mean([found[i].component_id == groups[i] for i in groups]) > 0.99
    assert all(found[i].kept == (found[i].component_id == i) for i in found)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(5000, 5006))


@pytest.mark.parametrize("shares", [{"a": 5, "b": 3, "c": 2}, {"a": 1}, {"a": 97, "b": 1, None: 2}])
def test_schedule_stays_within_a_block(shares):
    slots, total = mixing.schedule(shares), sum(shares.values())
    for end in range(total + 1):
        for source, share in shares.items():
            assert abs(slots[:end].count(source) - end * share / total) < 1


def test_mix_holds_every_row_once(spark):
    sizes = {"big": 900, "small": 100, None: 50, "": 7}
    rows = [(i, s, "own") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot string")
    shares = {"big": 5, "small": 3, None: 1, "": 1}
    placed = mixing.mix_sources(docs, shares, block=4).orderBy("mix_cycle", "mix_slot", "mix_place").collect()
    assert sorted((str(r.source), r.doc_id) for r in placed) == sorted((str(s), i) for i, s, _ in rows)
    # While all sources last, each stretch follows the shares to within one block.
    for end in range(0, 40, 4):
        for source, share in shares.items():
            assert abs(sum(r.source == source for r in placed[:end]) - end * share / 10) <= 4
    assert {r.source for r in placed[-300:]} == {"big"}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"big": 1})
