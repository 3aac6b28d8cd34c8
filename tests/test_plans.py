"""Physical plans: one scan, pruned columns, partial aggregation, no Python in the hot path."""

from plantpulse.plans import summaries


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_device_summary_plan(spark, data_root):
    frame = summaries.fleet_summary(spark, f"{data_root}/sf0.001")
    text = plan_text(frame)
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<value:binary" in text or "value:binary" in text
    assert "partial_sum" in text and "Exchange hashpartitioning" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_listed_filter_runs_before_parsing(spark, data_root):
    frame = summaries.production_totals(spark, f"{data_root}/sf0.001")
    optimized = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "substring_index" in optimized and "IN (" in optimized.replace("INSET", "IN (")


def test_archive_device_filter_reaches_the_parquet_scan(spark, data_root):
    from plantpulse.plans import summaries as jobs

    text = plan_text(jobs.archive_summary(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "reading_archive" in line][0]
    assert "PushedFilters: [In(device_id" in scan or "PushedFilters: [IsNotNull(device_id), In(device_id" in scan
    assert "sensor_01" not in scan and "event_time" not in scan


def test_offset_jobs_read_only_positions(spark, data_root):
    from plantpulse.plans import topic

    text = plan_text(topic.next_offsets(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "topic_messages" in line][0]
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in scan


def test_device_summary_can_fail_on_malformed_lines(spark, data_root):
    import pytest

    from plantpulse.operators.readings import MalformedLineError

    with pytest.raises(MalformedLineError):
        summaries.device_summary(spark, f"{data_root}/odd", on_malformed="fail")
