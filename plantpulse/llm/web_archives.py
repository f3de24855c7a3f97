"""Write pages as WARC archives and read archives back record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.session import shared_dir, stage_table

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 512 << 20
CHUNK_BYTES = 1 << 20

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, reachable from every task."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _digest(data) -> str:
    return "sha1:" + base64.b32encode(data.digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str,
            refers_to: int | None) -> bytes:
    """One gzip member: WARC header, HTTP header and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\s%]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              f"WARC-Block-Digest: {_digest(hashlib.sha1(block))}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _archive_writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open_store(folder)
        out, path, records, size = None, "", 0, 0
        for frame in batches:
            for row in frame.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path, records, size = store.open_output_stream(f"{base}/{name}", compression=None), \
                        f"{folder}/{name}", 0, 0
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                data = _record(row.page_id, row.url, (row.html or "").encode("utf-8", "surrogatepass"),
                               row.payload_bytes, row.digest, refers_to)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})
    return write


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a WARC record for every row of ``page_id, url, html``; returns ``path, records``.

    Of rows with one payload of at least 1000 bytes, that with the largest id is
    stored and the others refer to it; shorter payloads are always stored. A null
    html is an empty payload, and repeated rows are records of their own. The archives lie in the shared folder. Each task
    names its own files, and only files of finished tasks are listed, so a task
    that is repeated leaves no double records. Page ids must not be null.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    repeated = stage_table(rows.where(f"payload_bytes >= {MIN_REVISIT_BYTES}").groupBy("digest")
                           .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"), "payloads")
    dealt = (rows.join(repeated, "digest", "left")
             .withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original")))
             .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))))
    folder = shared_dir(spark, "archives", uuid.uuid4().hex)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(hpath)
    store.deleteOnExit(hpath)
    return stage_table(dealt.select("page_id", "url", "html", "digest", "payload_bytes", "refers_to")
                       .mapInPandas(_archive_writer(folder), "path string, records long"), "archives")


def _members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    member, parts, rest = zlib.decompressobj(31), [], b""
    while data := rest or stream.read(CHUNK_BYTES):
        parts.append(member.decompress(data))
        rest = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "surrogatepass").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(member: bytes, with_payload: bool = True) -> tuple:
    """Fields of one record as in ``RECORDS``; raises if a length or digest does not fit."""
    head, _, rest = member.partition(b"\r\n\r\n")
    warc = _headers(head)
    size = int(warc["content-length"])
    block, end = rest[:size], rest[size:]
    if not head.startswith(b"WARC/") or len(block) != size or end != b"\r\n\r\n":
        raise ValueError(f"record {warc.get('warc-record-id')} is not framed by its length")
    http, _, payload = block.partition(b"\r\n\r\n")
    stored = warc["warc-type"] == "response"
    if warc["warc-block-digest"] != _digest(hashlib.sha1(block)) or (
            stored and warc["warc-payload-digest"] != _digest(hashlib.sha1(payload))):
        raise ValueError(f"record {warc.get('warc-record-id')} does not match its digest")
    page = [int(warc[n][10:-1]) if n in warc else None for n in ("warc-record-id", "warc-refers-to")]
    url = warc.get("warc-target-uri")
    if url is not None:
        url = re.sub(r"(?:%[0-9A-F]{2})+", lambda m: bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace"), url)
    return (page[0], url, warc["warc-type"], page[1], int(_headers(http)["content-length"]),
            base64.b32decode(warc["warc-payload-digest"][5:]).hex(), payload if stored and with_payload else None)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all records of the archives in column ``path``.

    Each archive is streamed by one task, which holds one record at a time. Payload
    lengths and digests are those of the full payload, for revisits too. With a column
    ``records``, as ``write_archives`` returns it, an archive that holds another number of
    records is refused, as are archives cut off anywhere.
    """
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for path, expected in zip(frame["path"], frame["records"]):
                store, name = _open_store(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, held, found = [], 0, 0
                    for member in _members(stream):
                        found += 1
                        rows.append(parse_record(member, with_payload))
                        held += len(member) if with_payload else 100
                        if held > 8 << 20 or len(rows) >= 10_000:
                            yield _frame(rows)
                            rows, held = [], 0
                    if not pd.isna(expected) and found != expected:
                        raise ValueError(f"{path} holds {found} records instead of {expected}")
                    if rows:
                        yield _frame(rows)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=columns)
        return frame.astype({"refers_to": "Int64"})

    records = F.col("records") if "records" in archives.columns else F.lit(None)
    return (archives.select("path", records.cast("double").alias("records"))
            .repartition(max(1, archives.count())).mapInPandas(read, RECORDS))
