from __future__ import annotations

import hashlib

from plantpulse.llm import warc

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_pages_come_back_whole(spark, tmp_path):
    # Made-up pages: some hold what looks like whole records, or only the start of one.
    texts = [None, "", "é" * 49, "é" * 50, "é" * 50, "x" * 99, "x" * 99, FAKE * 40, FAKE * 40, "WARC/1.0\r\n", "a\r\n\r\n" + FAKE, "y" * 9000]
    rows = [(i, f"http://h/{i}\r\nX: y" if i else None, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        first = texts.index(text)
        again = len(data) >= 100 and first != i
        assert got[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)


def test_records_are_found_over_many_small_ranges(spark, tmp_path):
    rows = [(i, "u", (FAKE if i % 3 else "p") * (i % 7) + str(i)) for i in range(120)]
    frame = spark.createDataFrame(rows, "record_id long, url string, payload string").coalesce(1)
    warc.write_archives(frame, f"{tmp_path}/archives")
    for size in (100, 1000, 1 << 20):
        got = warc.read_archives(spark, f"{tmp_path}/archives", size).collect()
        assert sorted(bytes(r.payload).decode() for r in got) == sorted(p for _, _, p in rows)


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "record_id long, url string, payload string"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []


def test_a_long_header_hides_no_later_record(spark, tmp_path):
    rows = [(i, "u" * (3 << 20) if i == 3 else "u", f"page {i}") for i in range(10)]
    warc.write_archives(spark.createDataFrame([*rows, rows[5]], "record_id long, url string, payload string").coalesce(1), f"{tmp_path}/long")
    got = warc.read_archives(spark, f"{tmp_path}/long", 1 << 20).collect()
    assert sorted(bytes(r.payload).decode() for r in got) == sorted([*[p for _, _, p in rows], "page 5"])
