"""WARC archives: what is written comes back, and damaged records are refused."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from plantpulse.llm.web_archives import _members, parse_record, read_archives, write_archives


def test_round_trip_and_revisits(spark):
    long, other = "é" * 600, "y" * 1000
    pages = [(1, "http://a.example/ä b%20", long), (7, None, long), (5, "", long), (2, "http://b.example/", other),
             (3, "u", "short"), (4, "u", "short"), (9, "u\r\nX: y", None), (10, "u", "z" * 3_000_000), (11, "u", "\r\n\r\n")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    archives = write_archives(table.repartition(3))
    assert sum(r.records for r in archives.collect()) == len(pages)
    rows = {r.page_id: r for r in read_archives(archives).collect()}
    for page_id, url, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        original = 7 if html == long and page_id != 7 else None
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("revisit" if original else "response", original)
        assert row.payload == (None if original else payload)


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(table)).count() == 0


def test_archive_cut_off_anywhere_is_refused(spark):
    table = spark.createDataFrame([(i, "u", f"text {i}") for i in range(3)], "page_id long, url string, html string")
    archives = write_archives(table.coalesce(1))
    with open(archives.first().path.removeprefix("file:"), "rb") as file:
        whole = file.read()
    assert len(list(_members(io.BytesIO(whole)))) == 3
    kept = 0
    for end in range(1, len(whole)):
        try:
            kept += len(list(_members(io.BytesIO(whole[:end])))) > 0
        except ValueError:
            continue
    # Only the two ends of earlier records look whole; the number of records gives those away.
    assert kept == 2
    with pytest.raises(Exception, match="holds 3 records instead of 4"):
        read_archives(archives.withColumn("records", archives.records + 1)).collect()


def test_repeated_rows_are_records_of_their_own(spark):
    table = spark.createDataFrame([(1, "u", "a")] * 3 + [(2, "u", "b" * 2000)] * 2, "page_id long, url string, html string")
    rows = read_archives(write_archives(table)).collect()
    assert sorted((r.page_id, r.record_type) for r in rows) == [(1, "response")] * 3 + [(2, "response")] * 2


def test_damaged_record_is_refused(spark):
    table = spark.createDataFrame([(1, "u", "some text")], "page_id long, url string, html string")
    path = write_archives(table).first().path.removeprefix("file:")
    with open(path, "rb") as file:
        record = gzip.decompress(file.read())
    assert parse_record(record)[6] == b"some text"
    for damaged in (record.replace(b"some", b"same"), record[:-6], record + b"x"):
        with pytest.raises(ValueError):
            parse_record(damaged)
