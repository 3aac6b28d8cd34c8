"""File outputs that readers never see half-written and that reruns never duplicate.

A *versioned folder* holds complete versions side by side::

    <root>/v=<version>/...   with a _SUCCESS marker once complete

Writers never delete: a rerun of the same version finds the complete copy
and skips; readers take the greatest complete version. Retention of old
versions is left to the storage lifecycle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.schema import FIELD_NAMES

# Shares per input split when lines are dealt out by device. Lines take several times
# the space of the typed columns they come from, so one split fills a number of tasks.
SHARES_PER_SPLIT = 16


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names (after ``v=``) of the complete versions under ``root``, ascending."""
    fs, jpath = _jvm_path(spark, root)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            names.append(name[2:])
    return sorted(names)


def latest_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The greatest complete version under ``root`` (below ``before``), or None.

    Looks from the newest down and stops at the first complete one, so that old
    versions cost no lookups.
    """
    fs, jpath = _jvm_path(spark, root)
    if not fs.exists(jpath):
        return None
    names = sorted((status.getPath().getName()[2:] for status in fs.listStatus(jpath) if status.getPath().getName().startswith("v=")), reverse=True)
    return next((name for name in names if (before is None or name < before) and is_complete(spark, root, name)), None)


def is_complete(spark: SparkSession, root: str, version: str) -> bool:
    """Whether version ``version`` under ``root`` was written completely (one lookup, no listing)."""
    return path_exists(spark, f"{version_path(root, version)}/_SUCCESS")


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(
    frame: DataFrame,
    root: str,
    version: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``frame`` as version ``version`` unless a complete copy exists.

    An incomplete leftover of a crashed attempt is not touched; the write goes
    to a fresh attempt folder of the same version instead.
    """
    spark = frame.sparkSession
    if is_complete(spark, root, version):
        return version_path(root, version)
    target = version_path(root, version)
    if path_exists(spark, target):
        # A crashed attempt left this folder; a later attempt may have completed.
        done = [v for v in complete_versions(spark, root) if v.split(".")[0] == version]
        if done:
            return version_path(root, done[0])
        target = version_path(root, f"{version}.{uuid.uuid4().hex[:8]}")
    writer = frame.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_latest(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The greatest complete version under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(root, version))


def content_name(rows: DataFrame) -> str:
    """A name that equal sets of rows share, so that a rerun finds what it wrote before."""
    mixed = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    count, total = rows.agg(F.count(F.lit(1)), mixed).first()
    return f"{count:012d}-{int(total or 0) % (1 << 64):016x}"


def write_quarantine(bad: DataFrame, path: str, run_id: str) -> str:
    """Set malformed lines aside under ``<path>/run=<run_id>``; reruns of a run skip."""
    return write_version(bad, f"{path.rstrip('/')}", f"run-{run_id}")


def _plain(value, keep_one_decimal: bool):
    text = value.cast("string")
    if keep_one_decimal:
        # 30.0000 -> 30.0, 41.2500 -> 41.25, 33.5000 -> 33.5
        return F.regexp_replace(text, r"(\.[0-9])([0-9]*?)0+$", "$1$2")
    # 12.0000 -> 12, 3.5000 -> 3.5
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def format_line(readings: DataFrame) -> F.Column:
    """The 20-field line of a typed reading; a null becomes an empty field.

    Counts print without trailing zeros; temperature and sensors keep at least
    one decimal place; the reading minute prints with seconds 00.
    """
    parts = []
    for name in FIELD_NAMES:
        col = F.col(name)
        if name in ("device_id", "attr_1", "attr_2"):
            text = col
        elif name in ("produced", "anomalies"):
            text = _plain(col, keep_one_decimal=False)
        elif name == "event_time":
            # Built from the zone-free fields: date_format would pass the
            # wall-clock time through the session time zone.
            text = F.when(
                col.isNotNull(),
                F.format_string(
                    "%04d-%02d-%02d %02d:%02d:00", F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col)
                ),
            )
        else:
            text = _plain(col, keep_one_decimal=True)
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)


def write_logs(readings: DataFrame, path: str) -> None:
    """Append readings as text log files, one folder per device id.

    Spark's commit protocol makes each file visible only when the whole job
    has committed, and append mode never replaces earlier exports.
    """
    lines = readings.select(format_line(readings).alias("value"), "device_id")
    # Rebalancing by device keeps the files per device few, while adaptive
    # execution splits a device with a large share of the rows over several
    # tasks instead of one. It splits any share that is too large for a task, and
    # each of that share's devices then gets a file from every piece, so the
    # number of shares follows the input. Small ones are put together again.
    session_shares = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(session_shares, SHARES_PER_SPLIT * readings.rdd.getNumPartitions())
    lines.hint("rebalance", shares, "device_id").write.mode("append").partitionBy("device_id").text(path)


def read_exported_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read exported log folders back: device_id (from the folder name) and line."""
    frame = spark.read.schema("value string, device_id string").text(path)
    return frame.select("device_id", F.col("value").alias("line"))

