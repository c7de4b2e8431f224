"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block, which names the version and with it
the fields of every record's header line; the last field declares the record's
length.  ARC has no record types, identifiers or digests, so the converter
derives them: a payload that an earlier record holds already becomes a revisit
record, which refers to that record instead of repeating the payload.

WARC files are written and read with Spark's own sources, so they can live
wherever Spark can write.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.tables import join_groups, stored

# Fields of a record's header line by ARC version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
RECORD_SCHEMA = (
    "urn string, url string, ip string, captured_at string, content_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, url string, captured_at string, refers_to string, "
    "payload_bytes long, payload_digest string, block binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20


def _stream(content: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``BATCH_BYTES``, whatever the size of a row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, bytes))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def parse_arc(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of an ARC file: number, header fields and content.

    A header line has its URL first, which may hold spaces in old files, so
    the other fields are counted from the end.
    """
    fields, number = None, 0
    while line := stream.readline():
        if not line.strip():
            continue  # records are set apart by an empty line
        length = int(line.rsplit(None, 1)[-1])
        content = stream.read(length)
        if len(content) < length:
            raise ValueError(f"ARC record {number} ends after {len(content)} of {length} bytes")
        if fields is None:  # the version block: "<version> <reserved> <origin>"
            fields = ARC_FIELDS[content.split(None, 1)[0]]
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        yield number, dict(zip(fields, values, strict=True)), content
        number += 1


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _arc_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            for number, record, block in parse_arc(_stream(content.as_py())):
                head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                date = record["date"].ljust(14, "0")
                yield (
                    uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{number}").urn,
                    record["url"],
                    record["ip"],
                    f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                    record["content_type"],
                    head + gap,
                    payload,
                    len(payload),
                    payload_digest(payload),
                )


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as path and content (see Spark's ``binaryFile``
    source), plain or gzipped.  See ``RECORD_SCHEMA`` for the columns."""
    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.binary()] * 2 + [pa.int64(), pa.string()]
    return archives.select("path", "content").mapInArrow(lambda it: _batches(_arc_rows(it), names, types), RECORD_SCHEMA)


def convert_archives(archives: DataFrame, path: str, record_id: Column | None = None, order: Column | None = None) -> None:
    """Write the records of ARC files as gzipped WARC files under ``path``.

    ``record_id`` and ``order`` are expressions over the columns of
    ``read_arc``: the URI of each record, which must be unique (default: made
    from the archive's path and the record's place in it), and which record of
    equal payloads is the response that the others revisit (default: the first
    captured).  Empty payloads count as equal payloads too.
    """
    records = read_arc(archives).withColumn("id", F.col("urn") if record_id is None else record_id)
    keys = stored(
        records.select("id", "payload_digest", F.struct((F.col("captured_at") if order is None else order).alias("by"), "id").alias("rank")),
        "archive-records",
    )
    firsts = stored(
        keys.groupBy("payload_digest").agg(F.min("rank")["id"].alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"),
        "archive-payloads",
    )
    revisits = join_groups(keys, firsts, ["payload_digest"], "copies", keys.count()).where("id != first").select("id", "first")
    is_revisit = F.col("first").isNotNull()
    block = F.when(is_revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    is_http = F.octet_length("head") > 0

    def line(name: str, value: Column, given: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), value)
        return text if given is None else F.when(given, text)

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(is_revisit, "revisit").when(is_http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "id", F.lit(">"))),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip"), F.col("ip") != "0.0.0.0"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "first", F.lit(">")), is_revisit),
        line("WARC-Profile", F.lit(REVISIT_PROFILE), is_revisit),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(is_http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    # A record ends with two line ends; the text source adds the last character.
    record = F.concat(header.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r")).cast("string")
    (
        records.join(revisits, "id", "left")
        .select(record.alias("record"))
        .write.option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .option("lineSep", "\n")
        .text(path)
    )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of a WARC file: header fields by lower-case name, and the block."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _warc_rows(batches: Iterable[pa.RecordBatch], with_blocks: bool) -> Iterator[tuple]:
    for batch in batches:
        for content in batch.column(0):
            for fields, block in parse_warc(_stream(content.as_py())):
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] != "revisit":
                    payload = block.partition(b"\r\n\r\n")[2] if fields["content-type"].startswith("application/http") else block
                    if payload_digest(payload) != digest:
                        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                yield (
                    fields["warc-record-id"].strip("<>"),
                    fields["warc-type"],
                    fields.get("warc-target-uri"),
                    fields["warc-date"],
                    fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                    int(fields["x-payload-length"]),
                    digest,
                    block if with_blocks else None,
                )


def read_warc(spark: SparkSession, path: str, with_blocks: bool = True) -> DataFrame:
    """Records of the WARC files that ``convert_archives`` wrote under ``path``.

    Each payload is checked against its digest.  See ``WARC_SCHEMA`` for the
    columns; ``with_blocks=False`` leaves the content out.
    """
    names = [column.split()[0] for column in WARC_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(lambda it: _batches(_warc_rows(it, with_blocks), names, types), WARC_SCHEMA)
