"""Archives of web pages, written and read back. All pages here are made up for the tests."""

import gzip
import hashlib
import random

import pytest

from lapwise.llm import warc
from lapwise.session import new_output_dir

SCHEMA = "page_id long, url string, html string, copy string, record string"


def read(spark, path):
    rows = warc.read_records(spark, path).filter("record_type <> 'warcinfo'").withColumn("page", warc.page_id_of(warc.F.col("record_id")))
    return rows.withColumn("holder", warc.page_id_of(warc.F.col("refers_to"))).collect()


def test_pages_come_back_whole(spark):
    rng = random.Random(9)
    long = "".join(rng.choice("aé🙂\n\r<>") for _ in range(50_000))
    texts = [None, "", "short", "short", "WARC/1.1\r\n" * 3000, "x WARC/1.1", "\r\n\r\n" * 400, long, long, "é" * 500, "é" * 499, "é" * 500, "é" * 499]
    rows = [(i, rng.choice([None, "http://a/WARC/1.1", "a\r\nWARC-Type: b é"]), t, "x", "y") for i, t in enumerate(texts)]
    path = new_output_dir(spark, "warc")
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = {int(r["page"]): r for r in read(spark, path)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        raw, row = (text or "").encode(), found[i]
        last = max(j for j, t in enumerate(texts) if t == text)
        assert row["complete"] and row["payload_bytes"] == len(raw) and row["payload_digest"] == hashlib.sha1(raw).hexdigest()
        if len(raw) >= 1000 and last != i:
            assert (row["record_type"], int(row["holder"]), row["payload"]) == ("revisit", last, None)
        else:
            assert (row["record_type"], row["holder"], bytes(row["payload"])) == ("response", None, raw)


def test_repeated_and_missing_ids(spark):
    long = "word " * 9000
    rows = [(5, "u", long), (5, "u", long), (None, "u", long), (None, None, "b"), (6, "u", "c" * 20_000)]
    path = new_output_dir(spark, "warc")
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = sorted(((r["page"], r["record_type"], r["holder"], r["payload_bytes"], r["complete"]) for r in read(spark, path)), key=str)
    assert found == sorted([("5", "response", None, 45_000, True), ("5", "revisit", "5", 45_000, True), (None, "revisit", "5", 45_000, True),
                            (None, "response", None, 1, True), ("6", "response", None, 20_000, True)], key=str)
    empty = new_output_dir(spark, "warc")
    warc.write_pages(spark.createDataFrame([], SCHEMA), empty)
    assert read(spark, empty) == []


@pytest.mark.parametrize("broken", ["missing", "length", "framing", "digest", None])
def test_broken_records_are_marked(spark, tmp_path, broken):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5;x=y\r\nhello\r\n" + (b"zz" if broken == "framing" else b"1") + b"\r\n!\r\n0\r\n\r\n"
    first = {"WARC-Type": "response", "WARC-Record-ID": "<urn:one>", "Content-Type": "application/http", "WARC-Segment-Number": 1,
             "WARC-Payload-Digest": "sha1:" + hashlib.sha1(b"hello?" if broken == "digest" else b"hello!").hexdigest()}
    more = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": "<urn:one>"}
    records = [warc.record(more | {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": len(block) + (broken == "length")}, block[60:]),
               warc.record(first, block[:20]), warc.record(first, block[:20])]
    records += [] if broken == "missing" else [warc.record(more | {"WARC-Segment-Number": 2}, block[20:60])]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(r + b"\r\n\r\n" for r in records)))
    (row,) = warc.read_records(spark, f"file:{tmp_path}").collect()
    assert row["complete"] == (broken is None) and row["record_id"] == "<urn:one>"
    assert row["payload"] == (b"hello!" if broken in (None, "digest") else None)
