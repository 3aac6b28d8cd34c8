"""The merging counter store: same sums however often it merges, crashes or gets a batch again."""

import pytest

from plantpulse.sinks import compaction
from plantpulse.sinks.compaction import add_batch, live_segments, read_counters, superseded_segments


def changes(spark, batch):
    rows = [(f"DEVICE_{i}", float(batch + i)) for i in range(3) if (batch + i) % 3] + [("DEVICE_1", 0.5)]
    return spark.createDataFrame(rows, "key string, value double").selectExpr("key", "cast(value as decimal(28,4)) as value")


def expected(spark, batches):
    found = {}
    for batch in batches:
        for key, value in changes(spark, batch).collect():
            total, first, _ = found.get(key, (0, f"{batch:03d}", None))
            found[key] = (total + value, first, f"{batch:03d}")
    return found


def stored(spark, root):
    return {r.key: (r.value, r.first_batch, r.last_batch) for r in read_counters(spark, root).collect()}


def test_crashes_and_repeats_change_nothing(spark, scratch, monkeypatch):
    publish, crashes = compaction.publish, {3, 8}

    def crash(spark, root, segments):
        if batch in crashes:
            crashes.remove(batch)
            raise RuntimeError("crash before the manifest")
        publish(spark, root, segments)

    monkeypatch.setattr(compaction, "publish", crash)
    assert stored(spark, scratch) == {}
    for batch in range(10):
        if batch in crashes:
            with pytest.raises(RuntimeError):  # while batches 0 to 3, or 6 to 8, are being merged
                add_batch(changes(spark, batch), scratch, f"{batch:03d}", merge_at=3)
            assert stored(spark, scratch) == expected(spark, range(batch))
        add_batch(changes(spark, batch), scratch, f"{batch:03d}", merge_at=3)
        add_batch(changes(spark, batch), scratch, f"{batch:03d}", merge_at=3)
        assert len(live_segments(spark, scratch)) <= 5
    assert stored(spark, scratch) == expected(spark, range(10))
    add_batch(changes(spark, 4), scratch, "004")
    assert stored(spark, scratch) == expected(spark, range(10))
    live = {row.segment for row in live_segments(spark, scratch)}
    assert live.isdisjoint(path.rsplit("/", 1)[1] for path in superseded_segments(spark, scratch))
