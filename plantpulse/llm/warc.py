"""Write crawled payloads to WARC archives and read them back in parallel.

A record's start can't be told from the same bytes inside a payload by looking
at them. So tasks scan their byte range for everything that looks like a record
and note where its successor would start. Jumping along these links from the start of
each file reaches the true records only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import stored
from plantpulse.session import run_dir
from plantpulse.sources.tables import read_table

MAGIC, BREAK = b"WARC/1.0\r\n", b"\r\n\r\n"
RANGE_BYTES = 32 << 20
# Payloads shorter than this are always written in full.
MIN_REVISIT_BYTES = 100
HEADER_BYTES = 1 << 14
LENGTH = re.compile(rb"(?i)\r\ncontent-length:\s*([0-9]{1,18})\r\n")
BATCH_BYTES = 8 << 20


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (record_id, url, payload) as WARC files under ``path``.

    Of records with equal payloads, that with the smallest id is a response and
    the others are revisits of it, which repeat its digest but not its payload.
    Short payloads are always responses, as are repeated rows of a response. A null
    payload is empty; a null id or url is left out.
    """
    payload = F.coalesce("payload", F.lit(""))
    rows = pages.select("record_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    first = rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(stored(first.where("copies > 1").select("digest", "first"), "repeated_payloads"), "digest", "left")
    revisit = F.coalesce(~F.col("record_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    name = lambda number: F.concat(F.lit("<urn:record:"), number.cast("string"), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("record_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), "size"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
    )
    record = F.concat(head, F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("payload")))
    # What ends a record is also what the writer puts between rows.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _opened(path: str):
    files, inside = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return files.open_input_file(inside)


def _successor(file, at: int) -> tuple[int, int, bytes] | None:
    """Where the record at ``at`` has its payload and where the next one starts; None if it is no record.

    A header may have any length: it is read on until it or the file ends.
    """
    head, size = b"", HEADER_BYTES
    while BREAK not in head:
        file.seek(at)
        before, head = len(head), file.read(size)
        if not head.startswith(MAGIC) or len(head) == before:
            return None
        size *= 2
    head = head[: head.index(BREAK) + 2]
    found = LENGTH.search(head)
    body = at + len(head) + 2
    return (body, body + int(found[1]) + len(BREAK), head) if found else None


def record_links(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Possible records of ``files`` (path, length): path, at and next.

    ``next`` is where the chain of successors first leaves the byte range that
    ``at`` lies in.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                with _opened(path) as file:
                    file.seek(start)
                    data = file.read(range_bytes + len(MAGIC) - 1)
                    links = {start + m.start(): None for m in re.finditer(re.escape(MAGIC), data)}
                    del data
                    for at in sorted(links, reverse=True):
                        found = _successor(file, at)
                        after = found[1] if found else None
                        links[at] = links.get(after) if after in links else after
                yield pd.DataFrame({"path": path, "at": list(links), "next": pd.array(list(links.values()), dtype="Int64")})

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    return ranges.repartition("path", "start").mapInPandas(scan, "path string, at long, next long")


def true_entries(links: DataFrame) -> DataFrame:
    """The first true record of every byte range, as (path, at), by pointer jumping from each file's start."""
    hops = stored(links.where("next is not null"), "record_hops")
    reached = stored(links.where("at = 0").select("path", "at"), "record_entries")
    known = reached.count()
    while True:
        further = reached.join(hops, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.unionByName(further).distinct(), "record_entries")
        if (now := reached.count()) == known:
            return reached.join(links, ["path", "at"], "left_semi")
        known = now
        # Each round doubles how far a hop reaches.
        after = hops.select("path", F.col("at").alias("next"), F.col("next").alias("after"))
        hops = stored(hops.join(after, ["path", "next"], "left").select("path", "at", F.coalesce("after", "next").alias("next")), "record_hops")


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the WARC files under ``path``: path, offset, head (its header lines) and payload.

    Reading a file stops where a record's length doesn't lead to another record.
    An empty file has none.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    entries = true_entries(stored(record_links(files, range_bytes), "record_links"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, at in zip(batch["path"], batch["at"], strict=True):
                end, rows, held = (at // range_bytes + 1) * range_bytes, [], 0
                with _opened(name) as file:
                    while at < end and (found := _successor(file, at)):
                        body, after, head = found
                        file.seek(body)
                        payload = file.read(after - len(BREAK) - body)
                        rows.append((name, at, head.decode("utf-8", "replace"), payload))
                        at, held = after, held + len(payload)
                        if held > BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=["path", "offset", "head", "payload"])
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=["path", "offset", "head", "payload"])

    return entries.repartition("path", "at").mapInPandas(read, "path string, offset long, head string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages, read the archives back and list what each page's record holds."""
    path = run_dir(spark, "archives")
    pages = read_table(spark, folder, "pages")
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    field = lambda pattern: F.nullif(F.regexp_extract("head", rf"\r\n{pattern}\r\n", 1), F.lit(""))
    revisit = field("WARC-Type: (.*)") == "revisit"
    return read_archives(spark, path).select(
        field("WARC-Record-ID: <urn:record:([0-9-]+)>").cast("long").alias("page_id"),
        F.when(revisit, field("WARC-Payload-Length: ([0-9]+)").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, field("WARC-Payload-Digest: sha256:(.*)")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        field("WARC-Type: (.*)").alias("record_type"),
        field("WARC-Refers-To: <urn:record:([0-9-]+)>").cast("long").alias("refers_to"),
    )
