"""Write web pages as dictionary-compressed WARC files and read them back.

Small pages of one crawl repeat the same markup, which compressing each record
on its own cannot use.  A Zstandard dictionary trained on the pages can: it is
stored in a skippable frame at the head of every file, and each record is a
frame of its own, so that readers can start at any record.  A page whose payload
is stored already becomes a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks the skippable frame that holds the dictionary.
_DICTIONARY_FRAME = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame, html_col: str, sample_pages: int, dictionary_bytes: int) -> bytes:
    """Dictionary from about ``sample_pages`` pages of up to 64 KB, picked by hash.

    The sample bounds what reaches the Spark driver.  With too few pages to
    train on the result is empty and records are compressed without one.
    """
    total = pages.count()
    share = min(1.0, sample_pages / max(1, total))
    sample = pages.select(F.col(html_col).alias("html")).where(
        (F.length("html") <= 65_536) & (F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    )
    texts = sorted({row.html.encode() for row in sample.limit(2 * sample_pages).collect()} - {b""})
    try:
        return zstandard.train_dictionary(dictionary_bytes, texts, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop writes local ones as file:/path."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder[:7] != "file://" else folder)


def _record(row: dict) -> bytes:
    """One WARC record; ``row`` has id, url, html, revisited and date."""
    payload = (row["html"] or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # a revisit keeps the HTTP header, with the full length, but not the payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["revisited"] is not None
    block = http if revisit else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['id']}>",
        f"WARC-Date: {row['date']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"]:
        header.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        header += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{row['revisited']}>"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, id_col: str, html_col: str, min_bytes: int) -> DataFrame:
    """Add ``revisited``: the page that stores the same payload, if another one does.

    Of equal payloads of at least ``min_bytes`` bytes the page with the largest
    id stores it.  Only digests are grouped, never the pages themselves.  Pages that
    share an id are told apart by their payloads.
    """
    long_enough = F.octet_length(html_col) >= min_bytes
    pages = pages.withColumn("digest", F.when(long_enough, F.sha2(F.col(html_col).cast("binary"), 256)))
    digests = pages.where(F.col("digest").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("copy"), "digest")
    stored = digests.groupBy("digest").agg(F.max("copy").alias("revisited"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(stored, "digest").where("copy <> revisited").distinct()
    return pages.withColumnRenamed(id_col, "copy").join(revisits, ["digest", "copy"], "left").withColumnRenamed("copy", id_col).drop("digest")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    sample_pages: int = 1500,
    dictionary_bytes: int = 65_536,
    level: int = 6,
) -> DataFrame:
    """Write every page as a WARC record and return the files written.

    Each task streams its pages into one ``.warc.zst`` file under ``folder``, a
    URI of shared storage that pyarrow can write.  A file gets its final name
    once it is complete, so a task that is run again replaces it.  Returns one
    row per file: ``path`` and ``records``.  Null pages are empty records, null
    addresses are left out, and pages without an id are stored whole under the
    id ``None``.  Pages that share an id each have a record.  An empty table gives no files.
    """
    spark = pages.sparkSession
    picked = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    dictionary = spark.sparkContext.broadcast(train_dictionary(picked, "html", sample_pages, dictionary_bytes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.zst"
        unfinished = f"{name}.{uuid.uuid4().hex}"
        records, out = 0, None
        trained = zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True)
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(unfinished, compression=None)
                    if dictionary.value:
                        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary.value)) + dictionary.value)
                row = {field: batch.column(i)[at].as_py() for i, field in enumerate(batch.schema.names)}
                out.write(packer.compress(_record(row | {"date": date})))
                records += 1
        if out is not None:
            out.close()
            store.move(unfinished, name)
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})

    manifest = f"{folder}/manifest"
    with_revisits(picked, "id", "html", min_revisit_bytes).mapInArrow(write, "path string, records long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def _frames(stream) -> Iterator[bytes]:
    """Decompressed records of one file, read in pieces."""
    data, trained = stream.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", data[4:])[0]))
        data = b""
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    while data := data or stream.read(1 << 18):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(data))
            data = b"" if frame.eof else stream.read(1 << 18)
            if not data and not frame.eof:
                raise ValueError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> dict[str, object]:
    """Headers of a record by lower-case name, with ``http`` header and ``payload``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    parsed: dict[str, object] = {name.lower(): value for name, value in fields.items()}
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return parsed | {"http": http.decode(), "payload": payload}


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read the records of ``files``, as :func:`write_archives` returns them.

    Returns one row per record: ``page_id``, ``url`` as stored, ``html`` (null
    for revisits), ``payload_bytes``, ``payload_digest`` (SHA-1 in hexadecimal),
    ``record_type`` and ``refers_to``.  A payload that does not match its digest
    raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_store(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[dict] = []
                with store.open_input_stream(path, compression=None) as stream:
                    for record in _frames(stream):
                        rows.append(_row(parse_record(record)))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ROW)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=_ROW)

    return files.select("path").mapInArrow(
        read,
        "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


_ROW = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ]
)


def _row(record: dict) -> dict:
    digest = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = record["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(record["payload"]).hexdigest() != digest:
        raise ValueError(f"record {record['warc-record-id']} does not match its digest")

    def page(urn: str | None) -> int | None:
        name = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(name) if name.lstrip("-").isdigit() else None

    return {
        "page_id": page(record["warc-record-id"]),
        "url": record.get("warc-target-uri"),
        "html": None if revisit else record["payload"].decode(),
        "payload_bytes": int(record["http"].rpartition("Content-Length: ")[2]),
        "payload_digest": digest,
        "record_type": record["warc-type"],
        "refers_to": page(record.get("warc-refers-to")),
    }
