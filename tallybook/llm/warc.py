"""Web archives in the WARC format, compressed with a dictionary of their own.

An archive file starts with a skippable Zstandard frame that holds a dictionary
built from the file's records; every record follows as a frame of its own, so a
reader can start at any record after reading the dictionary. A page whose payload
another page already has is stored as a revisit, without the payload.

Files are written by the tasks straight to a folder that all machines share. A
retried task writes a new file, and only files of finished tasks are in the
returned list.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that holds a dictionary
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20  # evenly spaced records that the dictionary is built from
FILE_BYTES = 32 << 20  # payload after which a new file starts
DATE = "1970-01-01T00:00:00Z"  # capture time where the caller names none

_FILES = "path string, records bigint"
_RECORDS = ("page_id bigint, record_type string, refers_to bigint, url string, "
            "payload_digest string, payload_bytes bigint, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One WARC record. A revisit keeps only the HTTP headers, which state the length
    of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if 32 < ord(c) != 127 else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive_bytes(records: list[bytes]) -> Iterator[bytes]:
    """The frames of one archive file: its dictionary, then each record."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    parts = [r[at:at + 8192] for r in records[::step] for at in range(0, len(r), 8192)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself will do
        trained = b"".join(parts)[-DICTIONARY_BYTES:].ljust(8, b"\n")
    yield struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True,
                                          dict_data=zstandard.ZstdCompressionDict(trained))
    for record in records:
        yield compressor.compress(record)


def _write(folder: str, date: str):
    def save(records: list[bytes]) -> pa.RecordBatch:
        system, path = _open(f"{folder}/{uuid.uuid4().hex}.warc.zst")
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            for frame in archive_bytes(records):
                out.write(frame)
        return pa.RecordBatch.from_pydict({
            "path": [f"{folder}/{path.rsplit('/', 1)[-1]}"],
            "records": pa.array([len(records)], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")),
                           strict=True):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                records.append(record_bytes(page_id, url, (html or "").encode(), refers_to, date))
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield save(records)
                    records, size = [], 0
        if records:
            yield save(records)
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = DATE
                   ) -> DataFrame:
    """Writes a record per row of `pages` (page_id, url, html) and returns the files
    as (path, records).

    A null html is an empty payload. Of rows with equal payloads of at least
    `least_bytes` bytes, those with the smallest page_id are responses and the others
    revisit that page; a null page_id never is the one revisited unless all are null,
    and then all are responses. `folder` must be shared by all machines.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payload = F.coalesce("html", F.lit(""))
    marks = own.select("page_id", F.unhex(F.sha1(payload)).alias("digest"),
                       F.octet_length(payload).alias("size")).filter(
                           F.col("size") >= least_bytes)
    first = (marks.groupBy("digest").agg(F.min("page_id").alias("first"),
                                         F.count(F.lit(1)).alias("n")).filter("n > 1"))
    # Only pages that repeat another travel; the payloads stay where they are unless
    # there are too many revisits for every task to hold.
    again = (marks.join(first, "digest").filter("NOT (page_id <=> first)")
             .select(F.col("page_id").alias("_p"), F.col("digest").alias("_d"),
                     F.col("first").alias("refers_to")).distinct())
    marked = own.join(again, F.col("page_id").eqNullSafe(F.col("_p"))
                      & (F.unhex(F.sha1(payload)) == F.col("_d")), "left")
    written = marked.select("page_id", "url", "html", "refers_to").mapInArrow(
        _write(folder.rstrip("/"), date), _FILES)
    return written.checkpoint()


def frames(stream) -> Iterator[bytes]:
    """The records of an archive file, read one after another."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file does not start with a dictionary")
    trained = zstandard.ZstdCompressionDict(stream.read(size))
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    rest = b""
    while True:
        one = unpacker.decompressobj()
        parts = []
        while not one.eof:
            data = rest or stream.read(1 << 20)
            if not data:
                if parts:
                    raise ValueError("the file ends inside a record")
                return
            parts.append(one.decompress(data))
            rest = one.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(value) if value not in ("", "None") else None

    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rsplit(b": ", 1)[1]),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the listed files. With `payloads`, the payload of responses is
    returned too; it is checked against its digest either way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, local = _open(path)
                found = []
                with system.open_input_stream(local, compression=None) as stream:
                    for record in frames(stream):
                        row = parse_record(record)
                        if (row["payload"] is not None
                                and payload_digest(row["payload"]) != row["payload_digest"]):
                            raise ValueError(f"damaged record of page {row['page_id']} in {path}")
                        found.append(row if payloads else row | {"payload": None})
                        if len(found) == 500:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores, "path").mapInArrow(run, _RECORDS)
