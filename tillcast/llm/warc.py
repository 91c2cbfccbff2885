"""Web archives in WARC files compressed with Zstandard, one frame for each record.

A file may begin with a skippable frame that holds the dictionary its records were compressed
with. Pages whose payload was stored under another page become revisit records without payload.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_ID = 0xEC30A437  # magic number of a Zstandard dictionary
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary, problem string")


class BadRecord(ValueError):
    """A record breaks the format."""


def record_bytes(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``payload`` is left out of revisits, whose HTTP header still has its size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE}{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    start, *lines = head.split(b"\r\n")
    if not start.startswith(first):
        raise BadRecord(f"starts with {start[:20]!r}")
    pairs = [line.decode().partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise BadRecord("header line without a colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` from one decoded record; raises ``BadRecord`` if anything is off."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    try:
        kind, length = fields["warc-type"], int(fields["content-length"])
        page_id = int(fields["warc-record-id"].strip("<>").removeprefix(PAGE))
        digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        refers_to = int(fields["warc-refers-to"].strip("<>").removeprefix(PAGE)) if kind == "revisit" else None
        if not found or len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
            raise BadRecord(f"{len(rest) - 4} bytes instead of {length}")
        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
        size = int(_fields(http, b"HTTP/")["content-length"])
    except (KeyError, ValueError) as error:
        raise BadRecord(str(error)) from error
    if kind == "response" and (len(payload) != size or sha1(payload).digest() != digest):
        raise BadRecord("payload doesn't match its length or digest")
    return {"page_id": page_id, "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": refers_to, "payload_bytes": size, "payload_digest": b16encode(digest).decode().lower(),
            "payload": payload if kind == "response" else None, "problem": None}


def _dictionary(data: memoryview) -> tuple[zstd.ZstdCompressionDict | None, int]:
    """The dictionary in the leading skippable frame, and where the records begin."""
    if len(data) < 8 or struct.unpack("<I", data[:4])[0] != DICTIONARY_FRAME:
        return None, 0
    end = 8 + struct.unpack("<I", data[4:8])[0]
    content = bytes(data[8:end])
    if content[:4] == struct.pack("<I", zstd.MAGIC_NUMBER):  # it may itself be compressed
        content = zstd.ZstdDecompressor().decompressobj().decompress(content)
    if content[:4] != struct.pack("<I", DICTIONARY_ID):
        raise BadRecord("the leading frame holds no dictionary")
    return zstd.ZstdCompressionDict(content), end


def frames(data: memoryview, step: int = 1 << 14) -> Iterator[bytes]:
    """Each record of an archive, decoded one frame at a time."""
    dictionary, at = _dictionary(data)
    decoder = zstd.ZstdDecompressor(dict_data=dictionary)
    while at < len(data):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise BadRecord("the archive ends within a record")
            chunk = data[at:at + step]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _trained_dictionary(pages: DataFrame, most_pages: int, size: int) -> bytes:
    """From the ``most_pages`` short pages with the smallest id hashes; empty if they are too few."""
    rows = pages.where((F.length("payload") > 0) & (F.length("payload") < 1 << 16)) \
        .orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages).select("payload").collect()
    try:
        return zstd.train_dictionary(size, [bytes(r["payload"]) for r in rows]).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z",
                   least_revisit_bytes: int = 1000, archive_bytes: int = 64 << 20,
                   dictionary_pages: int = 400, dictionary_bytes: int = 1 << 16) -> int:
    """Write ``page_id, url, html`` rows as archives into ``folder``; returns the record count.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the largest id
    holds the payload and the others refer to it. A null html is an empty payload, and rows
    without a page_id are left out. ``folder`` may be any address that pyarrow's file systems
    open. Each task writes one file under a passing name and renames it when complete, so that a
    repeated task replaces its file.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.where("page_id is not null").select("page_id", "url", html.alias("payload"))
    keyed = pages.withColumn("digest", F.sha1("payload"))
    keys = stored(keyed.select("page_id", "digest", F.length("payload").alias("size")), "payload-keys")
    owners = keys.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(stored(owners, "payload-owners"), "digest") \
        .where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    # With fewer partitions than a join's default the join would shuffle the payloads again.
    files = max(-(-(keys.agg(F.sum("size")).first()[0] or 0) // archive_bytes),
                int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = keyed.repartition(files, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
    trained = _trained_dictionary(pages, dictionary_pages, dictionary_bytes)
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)  # an empty table leaves an empty folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
        passing, count = f"{path}/.{name}.{uuid.uuid4().hex}", 0
        dictionary = zstd.ZstdCompressionDict(trained) if trained else None
        encoder = zstd.ZstdCompressor(level=3, dict_data=dictionary)
        with system.open_output_stream(passing) as out:
            if trained:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained)
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page_id, digest, url, payload, refers_to = (v.as_py() for v in row)
                    out.write(encoder.compress(record_bytes(
                        page_id, url, payload, len(payload), digest, refers_to, date)))
                    count += 1
        system.move(passing, f"{path}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([count])], names=["records"])

    written = rows.select("page_id", "digest", "url", "payload", "refers_to").mapInArrow(write, "records long")
    return written.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, in the columns of ``RECORD``.

    Lengths, headers and digests are checked. A record that breaks the format gives a row with
    only ``problem`` set; if its frame can't be decoded, the rest of that file is lost to it.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]

    def parse(content: memoryview) -> Iterator[dict]:
        try:
            for record in frames(content):
                try:
                    row = parse_record(record)
                except BadRecord as error:
                    row = dict.fromkeys(names) | {"problem": str(error)}
                yield row if with_payload else row | {"payload": None}
        except (BadRecord, zstd.ZstdError) as error:
            yield dict.fromkeys(names) | {"problem": str(error)}

    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary()), ("problem", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in parse(memoryview(content.as_buffer())):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) >= 4096 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=types)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=types)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return archives.select("content").mapInArrow(read, RECORD)
