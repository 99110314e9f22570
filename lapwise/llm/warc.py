"""Web pages as WARC archives: writing them and reading archives back, whole payloads included.

A page is a ``response`` record with its HTTP answer in chunked transfer framing.
An answer too long for one record goes on in ``continuation`` records, and a page
whose payload another record holds already becomes a ``revisit``. Reading brings
the segments of an answer together by the record they continue, checks their
total length and takes the framing away.

Records start at a line with the format's version, which is also how Spark splits
an archive among tasks. The writer sets its chunks so that no payload holds
the version.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.sizing import broadcast_if_small
from lapwise.llm.common import stored, table
from lapwise.session import new_output_dir

VERSION = "WARC/1.1"

#: The most bytes of an answer in one record, the bytes of a chunk, and the shortest payload worth a revisit.
SEGMENT_BYTES, CHUNK_BYTES, REVISIT_BYTES = 16_384, 8_192, 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, "
          "complete boolean, payload binary")


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing, without the format's version in it."""
    version, out = VERSION.encode(), []
    parts = payload.split(version)
    for i, part in enumerate(parts, 1):
        # A version in the payload is cut in two, so that a chunk's frame stands inside it.
        part = (version[5:] if i > 1 else b"") + part + (version[:5] if i < len(parts) else b"")
        out += [part[at:at + CHUNK_BYTES] for at in range(0, len(part), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*out, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(body):
            return None
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record up to the blank lines that end it; fields without a value are left out."""
    head = [VERSION, *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + _END + block


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes a record for every page to archives under ``path``, one for each task.

    A null payload is an empty one, and a null address is left out. Of pages with
    equal payloads of :data:`REVISIT_BYTES` or more, the one with the largest id
    holds the payload and the others revisit it. Rows that repeat an id or have
    none get a number of their own beside it. Other columns are not read.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("html"), F.lit(0).cast("long").alias("copy"))
    if not pages.groupBy(F.col(id_col)).count().filter(f"count > 1 OR `{id_col}` IS NULL").isEmpty():
        rows = stored(rows.withColumn("copy", F.monotonically_increasing_id()), "pages")
    rows = rows.withColumn("equal", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)))
    shared = rows.filter("equal IS NOT NULL").groupBy("equal").agg(F.max(F.struct("id", "copy")).alias("holder"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.filter("n > 1").drop("n"), "equal-payloads")
    rows = rows.join(broadcast_if_small(shared), "equal", "left").select(
        F.col("id").cast("string").alias("id"), "copy", "url", "html", F.col("holder.id").cast("string").alias("holder"),
        F.col("holder.copy").alias("holder_copy"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
        yield pd.DataFrame({"record": [record(about, b"software: lapwise\r\nformat: WARC File Format 1.1\r\n")]})
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500].itertuples(index=False)
                yield pd.DataFrame({"record": [r for page in part for r in _page_records(page, date)]})

    records = rows.mapInPandas(write, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", _END.decode()).text(path)


def _record_id(page_id: str | None, copy: float) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}:{int(copy)}>"


def _page_records(page: object, date: str) -> Iterator[bytes]:
    """The page's record, and those that continue it."""
    payload, name = page.html.encode("utf-8", "surrogatepass"), _record_id(page.id, page.copy)
    holder = None if pd.isna(page.holder_copy) else _record_id(page.holder, page.holder_copy)
    url = page.url and quote(page.url, safe=punctuation).replace(VERSION, VERSION.replace("/", "%2F"))
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": digest,
              "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if holder and holder != name:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": holder}
        yield record(fields, head + b"Content-Length: %d" % len(payload) + _END)
        return
    block = head + b"Transfer-Encoding: chunked" + _END + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield record(fields, block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date, "WARC-Target-URI": url,
                      "WARC-Segment-Origin-ID": name}
        last = at + SEGMENT_BYTES >= len(block)
        yield record(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + SEGMENT_BYTES])


def _parsed(value: bytes) -> tuple[dict[str, str], bytes, bool]:
    """A record's fields by lower-case name, its block, and whether the block is as long as it should be."""
    head, _, block = value.partition(_END)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    size = int(fields.get("content-length") or 0)
    return fields, block[:size], len(block) >= size


def _digest(text: str | None) -> str | None:
    """The digest of a ``sha1:`` field as hex, whether it is written in base 32 or in hex."""
    name, _, value = (text or "").partition(":")
    if name.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _whole_record(fields: dict[str, str], block: bytes, complete: bool) -> tuple:
    """The row of a record whose block is all there."""
    kind, digest, payload, size = fields.get("warc-type"), _digest(fields.get("warc-payload-digest")), block, None
    if "application/http" in fields.get("content-type", ""):
        head, _, payload = block.partition(_END)
        http = {k.strip().lower(): v.strip().lower() for k, _, v in (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
        if http.get("transfer-encoding") == "chunked" and kind != "revisit":
            payload = unchunked(payload)
        size = http.get("content-length")
    if kind == "revisit":
        payload, size = None, int(size) if size else None
    elif payload is None or not complete:
        payload, size, complete = None, None, False
    else:
        found, size = hashlib.sha1(payload).hexdigest(), len(payload)
        digest, complete = found, digest in (None, found)
    return fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest, complete, payload


_COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def read_records(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """One row per record of the archives under ``path``, segmented records in one piece.

    ``payload`` is free of HTTP headers and transfer framing; ``payload_digest`` is
    its SHA-1 in hex. A revisit has no payload, only the size and digest that it
    states. Where segments are missing, lengths differ or framing is broken, the
    payload is null, and where the stated digest differs it is kept; ``complete`` is
    false in both cases. Repeated segments count once.

    Archives may be compressed as whole files, but only plain ones are split among
    tasks. A block of another writer that holds ``version`` at a line's end is cut
    there, and its record not complete.
    """
    lines = spark.read.option("lineSep", f"{version}\r\n").text(path).filter("value <> ''")
    head = F.substring_index("value", _END.decode(), 1)
    segmented = head.rlike("(?i)(^|\n)WARC-Segment-Number *:")
    value = F.col("value").cast("binary").alias("value")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_whole_record(*_parsed(v)) for v in batch["value"]], columns=_COLUMNS).astype({"payload_bytes": "Int64"})

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fields = [_parsed(v)[0] for v in batch["value"]]
            yield pd.DataFrame({"origin": [f.get("warc-segment-origin-id") or f.get("warc-record-id") for f in fields],
                                "number": [int(f["warc-segment-number"]) for f in fields], "value": batch["value"]})

    pieces = lines.filter(segmented).select(value).mapInPandas(segments, "origin string, number int, value binary")
    joined = pieces.repartition("origin").sortWithinPartitions("origin", "number").mapInPandas(_reassembled, RECORD)
    return lines.filter(~segmented).select(value).mapInPandas(whole, RECORD).unionByName(joined)


def _reassembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from segments that come sorted by origin and number; only one record is held at a time."""
    origin, fields, parts, number, total, complete = None, {}, [], 0, None, True

    def record_row() -> tuple:
        block = b"".join(parts)
        return _whole_record(fields, block, complete and total == len(block))

    for batch in batches:
        found = []
        for own, at, value in zip(batch["origin"], batch["number"], batch["value"], strict=True):
            if own != origin:
                found += [record_row()] if origin is not None else []
                origin, fields, parts, number, total, complete = own, {"warc-record-id": own}, [], 0, None, True
            if at == number:
                continue
            more, block, filled = _parsed(value)
            complete = complete and filled and at == number + 1
            fields, number = more if at == 1 else fields, at
            total = int(more["warc-segment-total-length"]) if "warc-segment-total-length" in more else total
            parts.append(block)
        yield pd.DataFrame(found, columns=_COLUMNS).astype({"payload_bytes": "Int64"})
    if origin is not None:
        yield pd.DataFrame([record_row()], columns=_COLUMNS).astype({"payload_bytes": "Int64"})


def page_id_of(record_id: Column) -> Column:
    """The page id, as text, in the id of a record that :func:`write_pages` wrote; null if the page had none."""
    return F.url_decode(F.nullif(F.regexp_extract(record_id, "^<urn:page:([^:]*):", 1), F.lit("")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record tells it after the pages were written to archives and read back."""
    path = new_output_dir(spark, "warc")
    write_pages(table(spark, root, "pages"), path)
    records = read_records(spark, path).filter("record_type <> 'warcinfo'")
    return records.select(page_id_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_id_of(F.col("refers_to")).cast("long").alias("refers_to"), "complete")
