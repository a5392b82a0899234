"""The stream that keeps each row content once. All rows are made up for the test."""

import os

from podium.streaming.feed_stream import stream_dedup_deliveries
from tests.feeds import make_feed, row


def test_contents_are_kept_once_without_growing_state(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for day in "ab":
        make_feed(spark, [row(), row(medalist_name=day)]).coalesce(1).write.parquet(f"{landing}/{day}")
    assert stream_dedup_deliveries(spark, landing, out).count() == 3
    assert stream_dedup_deliveries(spark, landing, out).count() == 3
    assert not os.path.exists(f"{out}/_checkpoints/dedup/state")
