"""Deduplicated WARC archives: equal payloads are stored once.

Only headers are compared: payloads meet by digest, one record per digest stays
a response and the others become revisit records that refer to it. Archives are
then written with fresh headers and without the repeated payloads. Reading them
back joins each revisit record to its original response.

Archives are written and read by Spark's own file sources, so they may lie in
any storage that Spark reaches. A WARC record ends with two line breaks, which
is what separates the lines of the text file that Spark writes.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import checkpointed

END = "\r\n\r\n"
ID_PREFIX = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 as upper-case base32, eight characters from each 40 bits."""
    parts = [
        F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)
    ]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide which records repeat another one's payload.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``. Of
    records with equal payloads of at least ``min_bytes``, that with the largest
    ``page_id`` is the response; ``refers_to`` names it for the others, and is
    null for responses. Rows that repeat the response's id are responses too,
    and records without an id are revisits if any other has one.
    """
    large = F.col("payload_bytes") >= min_bytes
    original = headers.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    joined = headers.join(original, "payload_digest", "left")
    repeats = large & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.withColumn("refers_to", F.when(repeats, F.col("original"))).drop("original")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, file_bytes: int = 256 << 20) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in ``path``.

    The folder must be new. Records are dated with the time of writing. A file
    takes as many records of mean size as make up ``file_bytes``, as it is later
    read in one piece. A null ``html`` is an empty payload; a null ``url`` or
    ``page_id`` leaves its header out or empty. Line breaks in an address, which
    no header can hold, are percent-encoded. An empty table gives archives
    without records.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("payload_digest"))
    headers = checkpointed(pages.select("page_id", "payload_digest", F.octet_length("html").cast("long").alias("payload_bytes")))
    mean = headers.agg(F.avg("payload_bytes")).first()[0] or 0
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    key = F.concat_ws(":", "payload_digest", F.col("page_id").cast("string")).alias("key")
    revisits = resolve_revisits(headers, min_bytes).where("refers_to is not null").select(key, "refers_to").distinct()
    pages = pages.select("*", key).join(revisits, "key", "left")
    again = F.col("refers_to").isNotNull()
    body = F.when(again, "").otherwise(F.col("html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(again, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.lit(f"WARC-Date: {date}\r\n"),
        F.coalesce(_header("WARC-Target-URI", url), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(again, F.concat(
            _header("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("refers_to").cast("string"), F.lit(">"))),
            F.lit(f"WARC-Profile: {PROFILE}\r\n"),
        )).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body,
    )
    records = pages.select(record.alias("value"))
    # Headers take about as much as a short payload.
    records = records.write.option("maxRecordsPerFile", max(1, int(file_bytes / (mean + 512))))
    records.option("lineSep", END).option("compression", "gzip").text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every record in an uncompressed archive, one at a time."""
    while archive.readline():
        headers = {}
        while line := archive.readline().decode().removesuffix("\r\n"):
            name, value = line.split(": ", 1)
            headers[name] = value
        yield headers, archive.read(int(headers["Content-Length"]))
        archive.read(len(END))


def _id(value: str | None) -> str | None:
    return value.removeprefix(f"<{ID_PREFIX}").removesuffix(">") or None if value else None


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all archives in ``path``, one file per task.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to`` and, of
    what the record itself holds, ``payload_bytes`` and ``payload_digest``; for
    revisits the digest is that of their header. With ``payloads``, the
    payload too.
    """
    names = ["record_id", "url", "record_type", "refers_to", "payload_digest"]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("payload_bytes", T.LongType())])
    if payloads:
        schema.add("payload", T.BinaryType())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            records, held = [], 0
            for headers, block in parse_records(gzip.open(BytesIO(content.as_py()))):
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else b32encode(sha1(block).digest()).decode()
                records.append({
                    "record_id": _id(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                    "record_type": headers["WARC-Type"], "refers_to": _id(headers.get("WARC-Refers-To")),
                    "payload_digest": digest, "payload_bytes": len(block),
                } | ({"payload": block} if payloads else {}))
                held += len(block)
                if len(records) == 10_000 or held > 64 << 20:
                    yield pa.RecordBatch.from_pylist(records, schema=arrow)
                    records, held = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records, schema=arrow)

    arrow = pa.schema([(n, pa.string()) for n in names] + [("payload_bytes", pa.int64())] + [("payload", pa.binary())] * payloads)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(work, schema)


def join_originals(records: DataFrame) -> DataFrame:
    """Give revisit records the size (and payload, if read) of the response they refer to."""
    held = [c for c in ("payload_bytes", "payload") if c in records.columns]
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("payload_digest").alias("_digest"), *[F.col(c).alias(f"_{c}") for c in held]
    ).dropDuplicates(["_id", "_digest"])
    same = (records["refers_to"] == originals["_id"]) & (records["payload_digest"] == originals["_digest"])
    revisit = F.col("record_type") == "revisit"
    joined = records.join(originals, same, "left")
    return joined.select(*[
        F.when(revisit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in held else F.col(c) for c in records.columns
    ])
