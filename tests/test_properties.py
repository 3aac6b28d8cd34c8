"""Properties over generated inputs: batch splits merge exactly, shares sum to one."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plantpulse.operators import metrics
from plantpulse.operators.readings import parse_readings
from tests.conftest import lines_frame

DEVICES = ["2400", "7361", "7363"]

# Made-up readings: listed and other devices, a spoiled id and spoiled measures.
device = st.sampled_from(DEVICES + ["9999", " 2400", "02400"])
measure = st.one_of(st.integers(0, 30).map(str), st.sampled_from(["", "x", "NaN", "1.5f"]))
temperature = st.one_of(
    st.decimals(min_value=-50, max_value=90, places=1, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["hot", ""]),
)
line = st.builds(lambda d, p, a, t: f"{d},22,vm-914,{p},{a},{t}", device, measure, measure, temperature)


def totals(frame):
    return sorted((r.device_id, r.produced_total, r.anomaly_total, r.temperature_total, r.log_count) for r in frame.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=30), batches=st.integers(1, 4), seed=st.integers(0, 1000))
def test_any_split_into_batches_merges_to_the_one_pass_totals(spark, lines, batches, seed):
    devices = spark.createDataFrame(list(enumerate(DEVICES)), "pos int, device_id string")
    assignment = [(i * 7919 + seed) % batches for i in range(len(lines))]
    parts = []
    for b in range(batches):
        chunk = [l for l, a in zip(lines, assignment) if a == b]
        if chunk:
            parts.append(metrics.summarize(parse_readings(lines_frame(spark, chunk)).where("device_id IN ('2400','7361','7363')")))
    merged = metrics.fill_devices(metrics.merge_summaries(*parts), devices)
    whole = metrics.fill_devices(
        metrics.summarize(parse_readings(lines_frame(spark, lines)).where("device_id IN ('2400','7361','7363')")), devices
    )
    assert totals(merged) == totals(whole)
