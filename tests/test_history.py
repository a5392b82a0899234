"""As-of and overlap joins against plain lookups, with touching and open ends."""

import datetime as dt
import random

from podium.operators.history import as_of_join, overlapping_pairs, validity_intervals

DAY = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def random_intervals(rng, ids, keys="xy"):
    """Per id and key, intervals with gaps, touching ends, and sometimes an open end."""
    for i in ids:
        for key in keys:
            start = rng.randrange(30)
            while start < 200 and rng.random() < 0.8:
                end = start + rng.randrange(1, 90)
                yield i, key, start, None if end > 180 else end
                start = end + rng.choice([0, 0, 1, 20]) if end <= 180 else 999


def test_as_of_join_equals_lookup(spark):
    rng = random.Random(4)
    versions = [(key, start, end, f"{key}{start}") for _, key, start, end in random_intervals(rng, [0], "abcdefgh")]
    # A hot key, keys without versions, missing keys and days, repeated rows.
    rows = [(n, rng.choice("aaaaaabcdz"), rng.randrange(-5, 260)) for n in range(3000)] + [(1, None, 5), (2, "a", None), (2, "a", None)]
    found = as_of_join(
        spark.createDataFrame([(n, k, day(d), "own") for n, k, d in rows], "n int, k string, d date, label string"),
        spark.createDataFrame([(k, day(a), day(b), v) for k, a, b, v in versions], "k string, valid_from date, valid_to date, label string"),
        "k", "d", ["label", "valid_from"],
    )
    assert found.columns == ["n", "k", "d", "label", "valid_from"]

    def valid(k, d):
        fit = [(v, day(a)) for key, a, b, v in versions if key == k and d is not None and a <= d and (b is None or d < b)]
        return fit[0] if fit else (None, None)

    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((n, k, day(d), *valid(k, d)) for n, k, d in rows), key=key)


def test_overlaps_equal_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    intervals = list(random_intervals(rng, range(30)))
    intervals += [(100, "touch", 0, 10), (101, "touch", 10, 20), (102, "touch", 19, None), (103, "touch", 5, 5)]
    df = spark.createDataFrame([(i, k, day(a), day(b)) for i, k, a, b in intervals], "i int, k string, a date, b date")
    expected = set()
    for i, k, a, b in intervals:
        for j, key, c, d in intervals:
            start, end = max(a, c), min((x for x in (b, d) if x is not None), default=None)
            if i < j and k == key and (end is None or start < end) and a != b and c != d:
                expected.add((k, i, j, day(start), day(end)))
    for bucket_days in (1, 32, 1000):
        found = [tuple(r) for r in overlapping_pairs(df, ["k"], "i", "a", "b", bucket_days).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    assert {(i, j) for k, i, j, *_ in expected if k == "touch"} == {(101, 102)}
    assert overlapping_pairs(df.limit(0), ["k"], "i", "a", "b").count() == 0


def test_intervals_of_several_keys(spark):
    rows = [("a", 1, 0, "x"), ("a", 1, 3, "x"), ("a", 1, 4, None), ("a", 2, 4, "x"), ("a", 1, 9, "x")]
    df = spark.createDataFrame([(k, n, day(d), v) for k, n, d, v in rows], "k string, n int, d date, v string")
    found = sorted((tuple(r) for r in validity_intervals(df, ["k", "n"], "d", ["v"]).collect()), key=str)
    assert found == sorted(
        [("a", 1, "x", day(0), day(4), False), ("a", 1, None, day(4), day(9), False),
         ("a", 1, "x", day(9), None, True), ("a", 2, "x", day(4), None, True)], key=str,
    )
