"""Key/value counters: layout, rebuild, lookup, wildcard scan, increments."""

from decimal import Decimal


def summary(spark):
    return spark.createDataFrame(
        [("2400", Decimal("15"), Decimal("5"), Decimal("71.0"), 2), ("7363", Decimal("0"), Decimal("3"), Decimal("35.9"), 1)],
        "device_id string, produced_total decimal(28,4), anomaly_total decimal(28,4), temperature_total decimal(28,4), log_count long",
    )


class FileClient:
    """A stand-in key/value client for the test: each instance appends to its own file."""

    def __init__(self, folder):
        import uuid

        self.path = f"{folder}/{uuid.uuid4().hex}.txt"

    def set_many(self, pairs):
        with open(self.path, "a", encoding="utf-8") as handle:
            for key, value in pairs:
                handle.write(f"{key}\t{value}\n")


def test_file_counter_store_keeps_the_newest_value(spark, scratch):
    from plantpulse.sinks.counters import file_counter_writer, read_counter_store

    write = file_counter_writer(scratch)
    write(summary(spark), 0)
    changed = spark.createDataFrame(
        [("2400", Decimal("20"), Decimal("6"), Decimal("80.5"), 3)],
        "device_id string, produced_total decimal(28,4), anomaly_total decimal(28,4), temperature_total decimal(28,4), log_count long",
    )
    write(changed, 1)
    write(changed.limit(0), 2)  # a batch with no changed device writes nothing
    store = {r.key: r.value for r in read_counter_store(spark, scratch).collect()}
    assert store["DEVICE_2400"] == Decimal("20") and store["DEVICE_2400_C"] == Decimal("3")
    assert store["DEVICE_7363_T"] == Decimal("35.9") and len(store) == 8
