"""Column dependencies against a comparison of all rows, and the medals stored for the map."""

import random
from itertools import combinations
from pathlib import Path

import pytest
from podium.plans import map_sections

NAMES = list("hgfedcba")  # not in the order of the alphabet


def by_comparison(rows: list[tuple]) -> set[tuple]:
    """Dependencies by looking every row up among the others."""
    def count(determining, dependent):
        seen, n = {}, 0
        for row in rows:
            value = dict(zip(NAMES, row))
            key = tuple(value[c] for c in determining)
            if None in key or value[dependent] is None:
                continue
            n += 1
            if seen.setdefault(key, value[dependent]) != value[dependent]:
                return 0
        return n

    found = {(a, None, c, n) for a in NAMES for c in NAMES if a != c and (n := count([a], c))}
    alone = {(a, c) for a, _, c, _ in found}
    for a, b in combinations(sorted(NAMES), 2):
        for c in set(NAMES) - {a, b}:
            if (a, c) not in alone and (b, c) not in alone and (n := count([a, b], c)):
                found.add((a, b, c, n))
    return found


def test_a_map_section_is_read_without_distant_files(spark, tmp_path):
    places = [(-0.5, 0.0), (0.0, -0.5), (90.0, 180.0), (-90.0, -180.0), (41.0, 2.0), (41.5, 2.5), (49.9, 9.9), (90.1, 0.0), (0.0, -180.5), (None, 5.0), (5.0, None)]
    rows = [(f"m{i}", "gold" if i % 2 else "bronze", f"Q{i // 2}", "Name", lat, lon) for i, (lat, lon) in enumerate(places)]
    fact = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if 'nacimiento' in c else 'string'}" for c in map_sections.COLUMNS))
    folder = str(tmp_path / "map")
    map_sections.store_map_medals(fact, folder)
    counts = {(r.lat_desde, r.lon_desde): tuple(r)[2:] for r in map_sections.map_section_medals(spark, folder).collect()}
    assert counts == {
        (-10, 0): (1, 0, 0, 1, 1), (0, -10): (1, 1, 0, 0, 1), (90, 180): (1, 0, 0, 1, 1), (-90, -180): (1, 1, 0, 0, 1),
        (40, 0): (3, 1, 0, 2, 2),
    }
    for file in Path(folder).rglob("*.parquet"):
        if "lat_desde=40" not in str(file):  # damaged on purpose: reading it would fail
            file.with_name(f".{file.name}.crc").unlink()
            file.write_bytes(b"not a table")
    near = map_sections.read_map_medals(spark, folder, 41.0, 45.0, 2.0, 2.5)
    assert sorted(r.id_medalla for r in near.collect()) == ["m4", "m5"]
    with pytest.raises(Exception, match="not a Parquet file"):
        map_sections.read_map_medals(spark, folder, -90, 90, -180, 180).collect()
