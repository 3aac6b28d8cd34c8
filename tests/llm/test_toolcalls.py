from __future__ import annotations

import json

from plantpulse.llm.toolcalls import link_calls

TOOLS = {"search": {"query": "string", "limit": "integer?"}, "sum": {"values": "array", "scale": "number?"}}
CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls and results, some of them broken.
    calls = [
        (1, 5, "a", "search", '{"query": "x", "limit": 3}', ["b"]),
        (1, 6, "b", "sum", '{"values":[1, {"z":1,"a":2}],  "scale":1.5}', ["c", "gone"]),
        (1, 7, "c", "search", '{"limit":"3", "other":1}', []),
        (1, 7, "c", "search", '{"limit":"3", "other":1}', []),
        (1, 9, "c", "sum", "{}", None),
        (2, 1, "a", "search", '{"query":"q"}', ["b"]), (2, 2, "b", "search", '{"query":"q"}', ["a"]),
        (2, 3, "d", "fly", "{}", None), (2, 4, "e", "sum", "[1", None), (2, 5, None, "sum", "{}", None), (2, 6, "f", None, None, None),
    ]
    results = [(1, 8, "a", "é\n"), (1, 6, "a", "first"), (1, 8, "b", None), (1, 8, "c", ""), (3, 1, "z", "lost")]
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    further = [r for r in rows if {"repeated id", "no id"} & set(r.problems) or (r.call_id, r.turn) == ("c", 9)]
    assert sorted((r.conv_id, r.call_id or "", r.turn) for r in further) == [(1, "a", 8), (1, "c", 7), (1, "c", 9), (2, "", 5)]
    got = {(r.conv_id, r.call_id): r for r in rows if r not in further}
    assert len(got) == 9 and len(rows) == 13
    assert [got[1, i].level for i in "cba"] == [0, 1, 2] and got[1, "a"].problems == [] and got[1, "b"].problems == []
    assert got[1, "c"].turn == 7 and sorted(got[1, "c"].problems) == ["limit is not integer", "missing query", "unknown other"]
    assert got[1, "b"].record == '{"arguments":{"scale":1.5,"values":[1,{"a":2,"z":1}]},"call_id":"b","tool":"sum"}'
    assert json.loads(got[1, "a"].record)["result"] == "first"
    assert got[2, "a"].level is None and "needs itself" in got[2, "a"].problems and "needs itself" in got[2, "b"].problems
    assert "unknown tool" in got[2, "d"].problems and "unknown tool" in got[2, "f"].problems
    assert "arguments are not an object" in got[2, "e"].problems and got[3, "z"].problems == ["result without call"]


def test_ids_used_again_keep_every_exchange(spark):
    # Made-up chat that numbers its calls anew in every turn.
    ask = lambda turn, needs=None: (1, turn, "call_0", "search", f'{{"query":"q{turn}"}}', needs)
    calls = [ask(1), ask(3), ask(5, ["call_0"]), (None, 1, "call_0", "search", '{"query":"lost"}', None)]
    results = [(1, 2, "call_0", "r1"), (1, 6, "call_0", "r5"), (1, 7, "call_0", "more"), (1, 8, None, "nameless")]
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    got = {(r.conv_id, r.turn): (r.level, r.problems, json.loads(r.record).get("result")) for r in rows}
    assert got == {
        (1, 1): (0, [], "r1"), (1, 3): (0, ["call without result"], None), (1, 5): (1, [], "r5"),
        (1, 7): (None, ["repeated id", "result without call"], "more"), (1, 8): (None, ["no id", "result without call"], "nameless"),
        (None, 1): (None, ["no id", "call without result"], None),
    }


def test_no_calls(spark):
    assert link_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), TOOLS).collect() == []
