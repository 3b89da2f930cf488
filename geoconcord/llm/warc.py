"""WARC archives in which equal payloads are stored once.

The first record of a payload, by id, is written as a ``response``; later ones
become ``revisit`` records that name it. Only digests and ids are compared to
find them. Each record is a gzip member of its own, as the format advises, so that a
reader who knows its place in the file needs no other record. Spark writes and
commits the files and names them; other tools call their content ``.warc.gz``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
URN = "urn:record:"
RECORD_COLUMNS = "record_id string, record_type string, uri string, warc_date string, payload_digest string, " \
                 "payload_bytes long, refers_to string, payload string"
_ARROW = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string())
                    for c in (part.split()[0] for part in RECORD_COLUMNS.split(", "))])
_BATCH_BYTES = 8 << 20
_REVISIT_BYTES = 120  # of a revisit's ids and digest
_MEMBER_BYTES = (1 << 24) - 1


def resolve_revisits(records: DataFrame, min_bytes: int = 100, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Add digest, size and, for repeated payloads, the record that holds the payload.

    ``records`` has ``record_id``, ``uri`` and ``payload``; a null payload counts
    as empty. Adds ``payload_digest``, ``payload_bytes``, and ``original_id`` and
    ``original_uri``, which are null unless a payload of at least ``min_bytes``
    also belongs to a record with a smaller id. Rows that repeat the id of the
    original stay responses, as do rows without an id. Other columns are dropped.

    Repeats are found among headers alone (id, address, digest and size), so
    payloads aren't shuffled for it. Revisits of up to ``broadcast_bytes`` together are
    then sent to where the payloads are read; only if there are more do payloads move, by id.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    full = records.select("record_id", "uri", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                          F.octet_length(payload).cast("long").alias("payload_bytes"))
    headers = full.where((F.col("payload_bytes") >= min_bytes) & F.col("record_id").isNotNull()).drop("payload") \
        .checkpoint()
    originals = headers.groupBy("payload_digest").agg(
        F.min(F.struct("record_id", "uri")).alias("original"), F.max("record_id").alias("last")) \
        .where("last != original.record_id")
    revisits = headers.join(originals, "payload_digest").where("record_id != original.record_id").select(
        "record_id", "payload_digest", F.col("original.record_id").alias("original_id"),
        F.col("original.uri").alias("original_uri")).distinct().checkpoint()
    size = revisits.agg(F.sum(F.octet_length(F.coalesce("original_uri", F.lit(""))) + _REVISIT_BYTES)).first()[0]
    if (size or 0) <= broadcast_bytes:
        revisits = F.broadcast(revisits)
    return full.join(revisits, ["record_id", "payload_digest"], "left")


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; control characters and spaces cannot break the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x20\x7F]+", "%20"), F.lit(CRLF)),
                      F.lit(""))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte.

    A member ends with the size of its content, lowest byte first. Below 16 MB the last
    byte is zero, which the text writer adds as its line end. Larger records take several members.
    """
    for batch in batches:
        rows, size = [], 0
        for record in batch.column(0):
            data = record.as_py()
            rows.append(b"".join(gzip.compress(data[at:at + _MEMBER_BYTES], 6, mtime=0)
                                 for at in range(0, len(data), _MEMBER_BYTES))[:-1])
            size += len(rows[-1])
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["member"])
                rows, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["member"])


def write_archives(resolved: DataFrame, path: str, warc_date: str, records_per_file: int = 2000) -> None:
    """Write resolved records as gzipped WARC files below ``path``, a new folder."""
    urn = lambda c: F.concat(F.lit(f"<{URN}"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("original_id").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html;charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(CRLF * 2))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", urn("record_id")), _header("WARC-Date", F.lit(warc_date)),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", urn("original_id")), _header("WARC-Refers-To-Target-URI", F.col("original_uri")),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(CRLF * 2))
    resolved.select(F.concat(head, http, body, F.lit(CRLF * 2)).cast("binary").alias("record")).mapInArrow(_members, "member binary") \
        .select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0") \
        .option("compression", "none").option("maxRecordsPerFile", records_per_file).text(path)


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _records(content: bytes, with_payload: bool) -> Iterator[dict]:
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 16)
    ident = lambda v: v[len(URN) + 1:-1] if v and v.startswith(f"<{URN}") else v
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        if head.get("warc-type") not in ("response", "revisit"):
            continue
        block.readline()
        http = _headers(block)
        revisit, payload = head["warc-type"] == "revisit", block.read()
        yield {
            "record_id": ident(head.get("warc-record-id")), "record_type": head["warc-type"],
            "uri": head.get("warc-target-uri"), "warc_date": head.get("warc-date"),
            "payload_digest": head["warc-payload-digest"].rpartition(":")[2] if revisit
            else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(http["content-length"]) if revisit else len(payload),
            "refers_to": ident(head.get("warc-refers-to")),
            "payload": payload.decode("utf-8", "replace") if with_payload and not revisit else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The response and revisit records of all archives below ``path`` (RECORD_COLUMNS).

    Digests and sizes of responses are taken from the stored payloads, those of
    revisits from their headers. A revisit has no payload of its own.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _records(content.as_py(), with_payload):
                    rows.append(record)
                    size += record["payload_bytes"] if with_payload else 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse, RECORD_COLUMNS)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Every record with its full payload: revisits take that of the response they name."""
    held = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"),
                                                            F.col("payload").alias("_held"))
    return records.join(held, "refers_to", "left").withColumn("payload", F.coalesce("payload", "_held")) \
        .select(records.columns)
