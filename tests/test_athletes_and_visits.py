"""Similar sets, sessions, stored sketches and the best athletes of a country, against plain recounts."""

import datetime as dt
import random
from pathlib import Path
from podium.operators.sessions import sessions

AT = dt.datetime(2024, 8, 1, 12)


def test_sessions_end_after_the_gap(spark):
    gap, second, tick = dt.timedelta(hours=24), dt.timedelta(seconds=1), dt.timedelta(microseconds=1)
    times = {
        "exact": [AT, AT + gap, AT + 2 * gap], "longer": [AT, AT + gap + tick], "one": [AT],
        "same": [AT, AT, AT], "mixed": [AT + 5 * gap, AT, AT + second, AT + 6 * gap - tick],
    }
    rows = [(user, at, f"p{i % 2}") for user, some in times.items() for i, at in enumerate(some)] + [(None, AT, None)]
    found = sessions(spark.createDataFrame(rows, "u string, at timestamp, p string"), "u", "at", 86_400, {"pages": "p"})
    found = sorted(((r.u or "", r["first"], r["last"], r.events, len(r.pages)) for r in found.collect()))
    assert found == sorted([
        ("exact", AT, AT + 2 * gap, 3, 2), ("longer", AT, AT, 1, 1), ("longer", AT + gap + tick, AT + gap + tick, 1, 1),
        ("one", AT, AT, 1, 1), ("same", AT, AT, 3, 2), ("mixed", AT, AT + second, 2, 2),
        ("mixed", AT + 5 * gap, AT + 6 * gap - tick, 2, 2), ("", AT, AT, 1, 0),
    ])
