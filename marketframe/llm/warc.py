"""WARC archives of web pages in Zstandard frames: one record per frame, dictionary in front.

An archive file starts with a skippable frame that holds the dictionary its
records are compressed with. Spark's text writer puts a line feed after each
value; each value therefore ends in the header of a one-byte skippable frame,
which the line feed completes. So archives are written by Spark's own
committed writer to any file system it knows, and every Zstandard reader
accepts them.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import run_dir

DICTIONARY_MAGIC, SKIPPABLE_MAGICS = 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)
MIN_REVISIT_BYTES = 100
# The dictionary is fitted on the start of about this many pages, drawn at random.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES, DICTIONARY_BYTES = 400, 16_384, 65_536
ROWS_AT_ONCE = 256


def write_archives(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` below ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least 100 bytes the one with the smallest ``page_id`` is
    stored as response and the others as revisits of it, without the payload.
    Rows without a page_id are always responses. Repeated rows of one page
    are one response each.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    # Written first, so that Spark can split the join where one payload has very many pages.
    copied = run_dir(spark, "copied-pages")
    (rows.where(f"bytes >= {MIN_REVISIT_BYTES}").groupBy("digest")
     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(copied))
    first = spark.read.parquet(copied)
    # About as many pages at any size of the table, so what reaches the Spark driver doesn't grow.
    share = DICTIONARY_PAGES / max(pages.count(), 1)
    sample = [bytes(r[0]) for r in rows.where((F.rand(3) < share) & (F.col("bytes") > 0))
              .select(F.substring("payload", 1, DICTIONARY_PAGE_BYTES)).collect()]
    dictionary = _dictionary(sample)
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    (rows.join(first, "digest", "left")
     .select("page_id", "url", F.col("bytes").cast("long").alias("bytes"), "digest",
             F.when(revisit, F.col("first_id")).alias("refers_to"),
             F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))
     .mapInArrow(_compressed(dictionary), "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def _dictionary(sample: list[bytes]) -> bytes:
    """A fitted dictionary; empty where there is too little text to fit one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page_id, url: str, size: int, digest: str, refers_to, payload: bytes | None) -> bytes:
    """One record: WARC headers, then the HTTP headers, which tell the full payload's length, and the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload or b""
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", " ".join(url.split())), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers), "\r\n"]).encode() + block + b"\r\n\r\n"


def _compressed(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        front = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                frames = []
                for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                    record = _record(row["page_id"], row["url"], row["bytes"], row["digest"], row["refers_to"], row["payload"])
                    frames.append(front + compressor.compress(record) + LINE_FEED_FRAME)
                    front = b""
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])
    return run


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, checked against its headers.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``; of a revisit the length and digest are those
    of the full payload and ``payload`` is null. A damaged archive raises an
    error that says what is wrong; an empty one has no records.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
            .mapInArrow(_records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                        "payload_digest string, payload binary"))


def frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive, one for each frame."""
    view, at, shared = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"archive ends inside a frame at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_MAGICS:
            if at + 8 + size > len(view):
                raise ValueError(f"skippable frame at byte {at} is cut off")
            if at == 0 and magic == DICTIONARY_MAGIC and size:
                shared = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
        # A frame doesn't tell its own length: feed it in growing parts until it ends.
        parts, fed, step = [], at, 1 << 16
        while not reader.eof:
            if fed >= len(view):
                raise ValueError(f"record frame at byte {at} is cut off")
            parts.append(reader.decompress(view[fed:fed + step]))
            fed = min(fed + step, len(view))
        at = fed - len(reader.unused_data)
        yield b"".join(parts)


def parsed(record: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` where headers, lengths or digest don't fit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"record starts with {version[:20]!r}")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['warc-record-id']} has {len(rest) - 4} bytes instead of {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    full = int(next(line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")))
    digest, revisit = headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"] == "revisit"
    if not revisit and (len(payload) != full or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {headers['warc-record-id']} doesn't fit its length or digest")
    number = lambda name: int(headers[name][10:-1]) if len(headers.get(name, "")) > 11 else None
    return {"page_id": number("warc-record-id"), "url": headers["warc-target-uri"], "record_type": headers["warc-type"],
            "refers_to": number("warc-refers-to"), "payload_bytes": full, "payload_digest": digest,
            "payload": None if revisit else payload}


_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            rows = []
            for record in frames(batch.column("content")[row].as_py()):
                rows.append(parsed(record))
                if len(rows) == ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _FIELDS)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table below the shared folder, read the archives back and list their records."""
    path = f"{run_dir(spark, 'archives')}/pages"
    write_archives(spark, spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
