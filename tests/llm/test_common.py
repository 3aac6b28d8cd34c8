from __future__ import annotations

import pytest

from plantpulse.llm import common


@pytest.mark.parametrize("slots", [1, 7, 1 << 20])
def test_rows_are_chosen_by_key_whatever_numbers_the_keys_share(spark, monkeypatch, slots):
    monkeypatch.setattr(common, "KEY_SLOTS", slots)
    rows = [(i % 40 if i % 9 else None, i % 3, f"text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, part int, text string")
    keys = spark.createDataFrame([(i, i % 3) for i in range(0, 60, 2)] + [(None, 0)], "doc_id long, part int")
    wanted = {(i, i % 3) for i in range(0, 60, 2)}
    chosen = [r for r in rows if r[:2] in wanted]
    assert 0 < len(chosen) < len(rows)
    found = {how: sorted(map(tuple, common.by_keys(docs, keys, how).collect()), key=str) for how in ("left_semi", "left_anti")}
    assert found["left_semi"] == sorted(chosen, key=str)
    assert found["left_anti"] == sorted((r for r in rows if r[:2] not in wanted), key=str)
