"""Work orders, near ids, temperature levels and weekly quantiles against direct computations."""

import math
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from plantpulse.operators import levels, nearids, sensors, spans
from plantpulse.operators.readings import parse_readings
from plantpulse.plans import common, maintenance
from plantpulse.sources.topic import read_topic_mirror
from plantpulse.streaming import quantiles
from tests import compare
from tests.conftest import lines_frame


JOBS = {
    "work_orders": (maintenance.work_order_totals, maintenance.WORK_ORDER_TOTALS_SQL),
    "stuck_sensors": (maintenance.stuck_sensors, maintenance.STUCK_SENSORS_SQL),
    "probe_comparison": (maintenance.probe_comparison, maintenance.PROBE_COMPARISON_SQL),
}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, data_root, tables, name):
    folder, (job, sql) = f"{data_root}/{tables}", JOBS[name]
    expected = compare.duckdb_rows(compare.duckdb_tables(folder), sql)
    assert expected[1]
    assert compare.diff(compare.spark_rows(job(spark, folder)), expected) == ""


def test_any_span_is_made_of_few_blocks_that_cover_it_once(spark):
    rng = np.random.default_rng(1)
    cases = [(0, 1), (59, 61), (60, 120), (7, 7), (5, 2)] + [sorted(map(int, rng.integers(0, 10**6, 2))) for _ in range(50)]
    frame = spark.createDataFrame(cases, "low long, high long")
    for row in frame.select("*", spans.covering_blocks(frame.low, frame.high).alias("blocks")).collect():
        covered = sorted(s for b in row.blocks for s in range(b["size"] * b["block"], b["size"] * (b["block"] + 1)))
        assert covered == list(range(row.low, row.high))
        assert len(row.blocks) <= 2 * 59 + 6 * 12


def test_code_for_long_spans_compiles(spark):
    fallback = "spark.sql.codegen.fallback"
    day = lambda n: datetime(2026, 3, n)
    readings = spark.createDataFrame([("a", day(n), 1, 0, 30) for n in (1, 2, 2, 9)], "device_id string, event_time timestamp_ntz, produced int, anomalies int, temperature int")
    orders = spark.createDataFrame([(1, "a", day(2), day(9)), (2, "a", day(1), None)], "id int, device_id string, started_at timestamp_ntz, finished_at timestamp_ntz")
    before = spark.conf.get(fallback)
    spark.conf.set(fallback, "false")
    try:
        got = spans.span_totals(orders, spans.time_blocks(readings), "id").collect()
    finally:
        spark.conf.set(fallback, before)
    assert {(r.id, r.log_count) for r in got} == {(1, 2), (2, 4)}


def test_overlapping_spans_equal_adding_up_their_lines(spark):
    rng = np.random.default_rng(3)
    # Around 1970 and across borders of blocks; several lines of one second; no device.
    moment = lambda n: datetime(1970, 1, 1) + timedelta(seconds=int(n))
    border = spans.DEALT_SECONDS
    seconds = [*rng.integers(-3 * border, 9 * border, 300), *[border - 1, border, border, border + 1, 0] * 3]
    lines = [(("a", "b", None)[rng.integers(3)], int(n), int(rng.integers(-5, 50))) for n in seconds]
    readings = [(device, moment(n), made, 1, made * 2) for device, n, made in lines] + [("a", None, 7, 7, 7), ("a", moment(5), None, 7, 7)]
    bounds = [(border, border), (border - 1, border + 1), (border, 2 * border), (0, None), (5, 4), (-9 * border, 99 * border)]
    bounds += [tuple(map(int, rng.integers(-4 * border, 10 * border, 2))) for _ in range(60)]
    orders = [(i, device, low, high) for i, (device, (low, high)) in enumerate((d, b) for d in ("a", "b", "silent", None) for b in bounds)]
    rows = [(i, device, moment(low), None if high is None else moment(high)) for i, device, low, high in orders]
    got = spans.span_totals(
        spark.createDataFrame(rows, "id int, device_id string, started_at timestamp_ntz, finished_at timestamp_ntz"),
        spans.time_blocks(spark.createDataFrame(readings, "device_id string, event_time timestamp_ntz, produced int, anomalies int, temperature int")),
        "id",
    ).collect()
    expected = {}
    for i, device, low, high in orders:
        own = [made for d, n, made in lines if device and d == device and low <= n and (high is None or n < high)]
        expected[i] = (sum(own), len(own), 2 * sum(own), len(own))
    assert {r.id: (r.produced_total, r.anomaly_total, r.temperature_total, r.log_count) for r in got} == expected
    assert len(got) == len(orders)


def test_stored_blocks_take_one_row_per_second_and_a_busy_device_several_tasks(spark):
    rows = [("a", datetime(2026, 3, day, hour), 1, 0, 30) for day in range(1, 29) for hour in range(24)] * 2
    readings = spark.createDataFrame(rows, "device_id string, event_time timestamp_ntz, produced int, anomalies int, temperature int")
    blocks = spans.time_blocks(readings)
    assert blocks.count() == 28 * 24
    assert blocks._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == 1
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        assert blocks.selectExpr("spark_partition_id() AS task").distinct().count() > 1
    finally:
        spark.conf.set(merge, before)


def plan_of(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def parsed(spark):
    return parse_readings(lines_frame(spark, ["2400,1,vm-1,1,0,30.0" + ",7.5" * 13 + ",2026-03-01 00:00:00"]))


def test_probe_comparison_parses_each_time_once(spark, parsed):
    probes = spark.createDataFrame([], "device_id string, measured_at timestamp_ntz, temperature double")
    assert plan_of(sensors.compare_with_probe(parsed, probes)).count("as timestamp_ntz") == 1


def test_sensors_get_rows_of_their_own_only_after_times_are_put_together(parsed):
    plan = plan_of(sensors.frozen_runs(parsed))
    assert plan.count("as timestamp_ntz") == 1
    assert plan.index("Generate inline") < plan.rindex("Aggregate [")


def cheapest(values, size, cost):
    """Cost of the best division, by trying every one."""
    best = {0: 0.0}
    for end in range(size, len(values) + 1):
        options = [
            best[start] + float(((values[start:end] - values[start:end].mean()) ** 2).sum()) + cost
            for start in range(0, end - size + 1) if start in best
        ]
        best[end] = min(options)
    return best[len(values)]


def test_periods_are_the_cheapest_of_all_divisions():
    rng = np.random.default_rng(2)
    for length in (24, 25, 36, 60, 150, 300):
        for jump in (0.0, 2.0, 8.0):
            values = np.concatenate([rng.normal(rng.normal(0, jump), 1.5, part) for part in np.diff([0, length // 3, length // 2, length])])
            starts = levels.period_starts(values)
            parts = np.split(values, starts[1:])
            assert min(map(len, parts)) >= 12
            cost = sum(float(((part - part.mean()) ** 2).sum()) + 50 for part in parts)
            assert math.isclose(cost, cheapest(values, 12, 50.0), rel_tol=1e-9)
    assert levels.period_starts(np.array([0.0] * 11 + [99.0] * 12)) == [0]


def test_levels_of_odd_series(spark):
    hour = lambda n: datetime(2026, 3, 1) + timedelta(hours=n)
    rows = [("a", hour(n), 10.0 if n < 20 else 20.0) for n in range(40)]
    rows += rows[:7] + [("a", hour(3), None), ("b", hour(0), None), ("c", hour(1), 1.0), ("c", hour(1), 3.0), ("c", hour(1), 3.0)]
    series = levels.probe_series(spark.createDataFrame(rows, "device_id string, measured_at timestamp_ntz, temperature double"))
    got = sorted(tuple(row) for row in levels.level_periods(series).collect())
    assert got == [
        ("a", 1, hour(0), hour(19), 20, 10.0, None),
        ("a", 2, hour(20), hour(39), 20, 20.0, 10.0),
        ("c", 1, hour(1), hour(1), 1, 2.0, None),
    ]
    assert levels.level_periods(series.limit(0)).count() == 0


def edits(a, b):
    """0 or 1 when so many changed characters make the texts equal, else 2."""
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else 2
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else 2


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFKC", text) if not c.isspace() and c != '"')


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_near_ids_equal_comparing_all_pairs(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    watched = {r.device_id for r in spark.read.parquet(f"{folder}/watch_lists.parquet").collect()}
    lines = defaultdict(int)
    for row in common.topic_lines_frame(spark, folder).select("line").collect():
        lines[row.line.split(",")[0]] += 1
    expected = {
        (found, device, edits(plain(found), plain(device)), count)
        for found, count in lines.items() if found not in watched
        for device in watched if edits(plain(found), plain(device)) < 2
    }
    got = maintenance.near_watched_ids(spark, folder).collect()
    assert {(r.found_id, r.device_id, r.edits, r.lines) for r in got} == expected
    assert len(got) == len(expected) > 5


def test_near_ids_of_made_up_spellings(spark):
    found = ["７３６１", '"7361"', "07361", "736", "7316", "7361", "", "x" * 5000, "73é1", "7"]
    rows = spark.createDataFrame([(f,) for f in found], "found_id string")
    near = nearids.near_ids(rows, spark.createDataFrame([("7361",), ("7361",), ("5",)], "device_id string")).collect()
    assert {(r.found_id, r.device_id, r.edits) for r in near} == {
        ("７３６１", "7361", 0), ('"7361"', "7361", 0), ("07361", "7361", 1), ("736", "7361", 1), ("73é1", "7361", 1), ("", "5", 1), ("7", "5", 1),
    }


def check_quantiles(readings, got):
    days = defaultdict(list)
    for device, date, value in readings:
        days[device, date].append(value)
    assert {(r.device_id, r.reading_date) for r in got} == set(days)
    for row in got:
        values = np.sort([v for back in range(7) for v in days.get((row.device_id, row.reading_date - timedelta(days=back)), [])])
        assert row.readings == len(values)
        for name, q in quantiles.QUANTILES.items():
            low, high = np.searchsorted(values, row[name], "left") + 1, np.searchsorted(values, row[name], "right")
            assert low <= high  # one of the temperatures
            exact = math.ceil(round(q * len(values), 9))
            assert low - 0.01 * len(values) <= exact <= high + 0.01 * len(values)


def counted_temperatures(spark, folder):
    rows = common.fleet_counted(spark, folder).where("event_time is not null")
    return [(r.device_id, r.event_time.date(), float(r.temperature)) for r in rows.select("device_id", "event_time", "temperature").collect()]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_weekly_quantiles_are_close_to_exact_ranks(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    check_quantiles(counted_temperatures(spark, folder), quantiles.weekly_temperature_quantiles(spark, folder).collect())


def test_late_lines_join_the_stored_summary_of_their_date(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    table = spark.read.parquet(f"{folder}/topic_messages.parquet")
    for part in range(3):
        table.where(f"offset % 3 = {part}").write.mode("append").parquet(f"{scratch}/topic")
        stream = read_topic_mirror(spark, f"{scratch}/topic", streaming=True)
        quantiles.start_daily_summaries(stream, scratch, available_now=True).awaitTermination()
    stored = quantiles.daily_summaries(spark, f"{scratch}/summaries")
    check_quantiles(counted_temperatures(spark, folder), quantiles.window_quantiles(stored).collect())
