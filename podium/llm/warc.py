"""Web pages to WARC archives and back, on any storage that PyArrow and Spark share.

Pages are packed into records first, each a gzip member, so only compressed pages
are moved. The records are range-sorted by page id into ranges of nearly equal
bytes: the same pages always give the same files, byte for byte. Each task
streams its range into files and begins a new file once the current
one has reached its compressed size. Files are first written under temporary
names of the task attempt. When all are complete, the manifest of the attempts
that Spark accepted is stored, their files get their final names, and a second
manifest commits the archive. Readers follow that manifest only, so files of
failed or repeated attempts are never seen.

A payload that occurs several times is stored once, with its largest page id;
the other pages get revisit records that name its digest and that page.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.shards import balanced_shards

FILES = "temporary string, name string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_sha1 string, payload binary"
PAGE = "urn:page:"
EPOCH = "1970-01-01T00:00:00Z"


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(kind: str, record_id: str, headers: list[tuple[str, str]], block: bytes, date: str) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"{name}: {value}" for name, value in headers] + [f"Content-Length: {len(block)}", "", ""]
    packed = zlib.compressobj(6, wbits=31)
    return packed.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packed.flush()


def _page_record(page_id: int, url: str | None, payload: bytes | None, size: int, sha1: str,
                 refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit with only the response's HTTP header."""
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"{PAGE}{page_id}"
    headers = [
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", "sha1:" + b32encode(bytes.fromhex(sha1)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", f"{PAGE}{page_id}", headers, http + (payload or b""), date)
    headers += [
        ("WARC-Refers-To", f"<{PAGE}{refers_to}>"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    ]
    return _record("revisit", f"{PAGE}{page_id}", headers, http, date)


def write_pages(pages: DataFrame, path: str, file_bytes: int = 256 << 20, range_bytes: int = 1 << 30,
                least_revisit_bytes: int = 1000, date: str = EPOCH) -> None:
    """Write ``pages`` (page_id, url, html) to the new folder ``path``.

    A null html is an empty payload and a null url is named after the page.
    Payloads below ``least_revisit_bytes`` are always stored themselves. Rows
    with equal page_id and payload are written as often as they occur. Files
    close at the first record that takes them to ``file_bytes`` or more. An
    empty table gives a manifest without files. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    known = hashed.select("page_id", "sha1", F.octet_length("payload").cast("long").alias("size"))
    stored = known.where(F.col("size") >= least_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")

    total = known.agg(F.sum("size")).first()[0] or 0
    ranges = max(1, math.ceil(total / range_bytes), min(64, math.ceil(total / (8 << 20))))
    placed = balanced_shards(known, ["page_id", "sha1"], "size", ranges).join(stored, "sha1", "left")
    # One row for each page and payload, so that the join below neither repeats rows nor meets a hot key.
    placed = placed.groupBy("page_id", "sha1").agg(
        F.min("shard").alias("range"), F.first("size").alias("size"),
        F.first(F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))).alias("refers_to"),
    )
    rows = hashed.join(placed, ["page_id", "sha1"]).select(
        "page_id", "url", "sha1", "size", "refers_to", "range",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            refers_to = [None if x is None else int(x) for x in batch["refers_to"]]
            records = [_page_record(*row, date) for row in zip(
                batch["page_id"], batch["url"], batch["payload"], batch["size"], batch["sha1"], refers_to)]
            yield batch[["range", "page_id", "sha1"]].assign(record=records)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _storage(path)
        attempt = f"_temporary/{uuid.uuid4().hex}"
        at, part, out, done = None, 0, None, []

        def close() -> None:
            nonlocal out
            if out:
                done[-1][3] = out.tell()
                out.close()
                out = None

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.range != at:
                    close()
                    at, part = row.range, 0
                if out is None:
                    name = f"pages-{at:06d}-{part:05d}.warc.gz"
                    store.create_dir(f"{folder}/{attempt}")
                    out = store.open_output_stream(f"{folder}/{attempt}/{name}", compression=None)
                    out.write(_record("warcinfo", f"urn:file:{name}", [("Content-Type", "application/warc-fields")],
                                      b"format: WARC File Format 1.1\r\n", date))
                    done.append([f"{attempt}/{name}", name, 0, 0])
                    part += 1
                out.write(row.record)
                done[-1][2] += 1
                if out.tell() >= file_bytes:
                    close()
        close()
        yield pd.DataFrame(done, columns=["temporary", "name", "records", "bytes"])

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _storage(path)
        for batch in batches:
            for old, new in zip(batch["temporary"], batch["name"]):
                # A repeated task finds that the first try has moved the file.
                if store.get_file_info(f"{folder}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{folder}/{old}", f"{folder}/{new}")
            yield batch

    # The id as text keeps ids beyond 2**53 exact where a column also has nulls.
    packed = rows.withColumn("refers_to", F.col("refers_to").cast("string")).mapInPandas(
        pack, "range int, page_id long, sha1 string, record binary")
    by_range = packed.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "page_id", "sha1", "record")
    by_range.mapInPandas(write, FILES).write.parquet(f"{path}/written")
    written = pages.sparkSession.read.parquet(f"{path}/written")
    written.mapInPandas(rename, FILES).drop("temporary").write.parquet(f"{path}/manifest")


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header and block of each record of a WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _page_id(uri: str) -> int:
    return int(uri.strip("<>").removeprefix(PAGE))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every page record of the archive in ``path``, which ``write_pages`` has written.

    ``payload`` is null for revisits; payload_bytes and payload_sha1 describe the
    full payload of either kind, and those of responses are taken from what was
    read. A payload that doesn't match its digest is an error. Files are read as
    streams, one record at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _storage(path)
        for batch in batches:
            for name in batch["name"]:
                with gzip.open(store.open_input_stream(f"{folder}/{name}", compression=None, buffer_size=1 << 20)) as file:
                    yield from _frames(_page(headers, block) for headers, block in _records(file)
                                       if headers["warc-type"] != "warcinfo")

    names = spark.read.parquet(f"{path}/manifest").select("name")
    return names.repartition(max(1, names.count())).mapInPandas(read, RECORDS)  # about a task for each file


def _page(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    sha1 = b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    page_id, url = _page_id(headers["warc-record-id"]), headers["warc-target-uri"]
    if headers["warc-type"] == "revisit":
        size = int(http.rpartition(b"Content-Length:")[2])
        return page_id, url, "revisit", _page_id(headers["warc-refers-to"]), size, sha1, None
    if hashlib.sha1(payload).hexdigest() != sha1:
        raise ValueError(f"the payload of page {page_id} doesn't match its digest")
    return page_id, url, "response", None, len(payload), sha1, payload


def _frames(rows: Iterator[tuple], most_bytes: int = 16 << 20) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size."""
    held, size = [], 0
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 200
        if size >= most_bytes:
            yield pd.DataFrame(held, columns=columns).astype({"refers_to": "Int64"})
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns).astype({"refers_to": "Int64"})
