"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a bundle ends
with the table of its frames' sizes, as the seekable format defines. The
index names every record's frame and its place inside the frame, so a record
is read by decompressing one frame.

Pages with the same payload are stored once: the one with the largest id is
the response and the others are revisits that refer to it. Null html is an
empty payload; payloads under ``least_bytes`` are always stored. A page
without an id has a record of its own that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.store import open_file, write_file
from changefeed.operators.graph import write_table
from changefeed.operators.sizing import join_measured
from changefeed.session import new_work_dir, ship_package

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
_SEEK_TABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "path string, frame_at long, frame_bytes long, record_ids array<long>, record_at array<long>"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit without payload when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_uri(page_id)}",
              f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        fields += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_uri(refers_to)}"]
    return "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record fields, HTTP fields and payload of the record that starts at ``at``."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head_end = data.index(b"\r\n\r\n", at)
    warc = fields(data[at:head_end])
    body = data[head_end + 4:head_end + 4 + int(warc["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    return warc, fields(http), payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, plain) sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SEEK_TABLE, len(entries)) + entries


def write_archives(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for every page; returns the index, a row per frame."""
    ship_package(pages.sparkSession)
    folder = new_work_dir(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    originals = write_table(
        rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to")
    placed = join_measured(rows, originals, "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", refers.cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)
        frames, index, records, ids, size, total = [], [], [], [], 0, 0

        def end_frame() -> None:
            nonlocal records, ids, size, total
            plain = b"".join(records)
            frames.append((packer.compress(plain), len(plain)))
            places = [0]
            for record in records[:-1]:
                places.append(places[-1] + len(record))
            index.append((total, len(frames[-1][0]), ids, places))
            total += len(frames[-1][0])
            records, ids, size = [], [], 0

        def end_bundle() -> pd.DataFrame:
            nonlocal frames, index, total
            path = write_file(folder, ".warc.zst", [f for f, _ in frames] + [seek_table([(len(f), n) for f, n in frames])])
            out = pd.DataFrame([(path, *row) for row in index], columns=[c.split()[0] for c in _INDEX.split(", ")])
            frames, index, total = [], [], 0
            return out

        for batch in batches:
            for key, address, body, original in batch.itertuples(index=False):
                key, original = (None if pd.isna(k) else int(k) for k in (key, original))
                records.append(make_record(key, address, body.encode("utf-8", "replace"), original, date))
                ids.append(key)
                size += len(records[-1])
                if size >= FRAME_BYTES:
                    end_frame()
                if total >= BUNDLE_BYTES:
                    yield end_bundle()
        if records:
            end_frame()
        if frames:
            yield end_bundle()

    return write_table(placed.mapInPandas(write, _INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """What the archives say about every record of ``index``."""
    def page(uri: str | None) -> int | None:
        return int(uri[10:-1]) if uri and uri != _uri(None) else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        for batch in batches:
            for path, at, size, places in zip(*(batch[c] for c in ("path", "frame_at", "frame_bytes", "record_at")), strict=True):
                with open_file(path) as file:
                    file.seek(at)
                    plain = zstandard.ZstdDecompressor().decompressobj().decompress(file.read(size))
                rows = []
                for place in places:
                    warc, http, payload = parse_record(plain, place)
                    stored = warc["WARC-Type"] == "response"
                    rows.append((page(warc["WARC-Record-ID"]), len(payload) if stored else int(http["Content-Length"]),
                                 _digest(payload) if stored else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 warc["WARC-Type"], page(warc.get("WARC-Refers-To"))))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORDS.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks, "path", "frame_at").mapInPandas(read, _RECORDS)
