"""Write captured pages to WARC archives, and assemble captures from archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from conceptlens.llm.tables import read_table
from conceptlens.session import bounded_broadcast

CRLF = "\r\n"
#: Every capture of a crawl bears the same date, as the tables of pages hold none.
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGES_PER_FILE = 2000

RECORD = (
    "record_id string, record_type string, concurrent_to string, target_uri string, page_id long, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)


@F.pandas_udf(StringType())
def base32(digest: pd.Series) -> pd.Series:
    """Upper-case base32 of a hexadecimal digest."""
    return digest.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())


def record_id(page: str, kind: str) -> F.Column:
    name = F.md5(F.concat(F.lit(f"{kind} "), F.col(page).cast("string")))
    parts = [F.substring(name, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def record(headers: list[tuple[str, F.Column | str]], block: F.Column) -> F.Column:
    """A WARC record; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{CRLF}{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers]
    length = F.concat(F.lit(f"{CRLF}Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit("WARC/1.1"), *(F.coalesce(x, F.lit("")) for x in lines), length, F.lit(CRLF * 2), block)


def with_originals(pages: DataFrame) -> DataFrame:
    """Add payload, digest and, for pages whose payload a larger page_id has too, `original`."""

    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload")
    )
    pages = pages.withColumn("digest", F.sha1("payload"))
    digests = pages.select("page_id", "digest")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(last, "digest").where("page_id < original").select("page_id", "original").distinct()
    return pages.join(bounded_broadcast(revisits, 1_000_000), "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    `pages` needs page_id, url and html. Of pages with equal html the one with the largest page_id
    is stored as a response and the others as revisits of it. A null html is an empty payload.
    Rows without a page_id are left out. Files are compressed WARC files; `folder` must be new.
    """
    page = with_originals(pages)
    size = F.octet_length("payload").cast("string")
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A")
    common = [("WARC-Target-URI", target), ("WARC-Date", DATE)]
    capture = record_id("page_id", "response")
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "), size, F.lit(CRLF * 2))
    response = record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", capture),
            *common,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32("digest"))),
            ("WARC-Refers-To", F.when(revisit, record_id("original", "response"))),
            ("WARC-Profile", F.when(revisit, PROFILE)),
            ("Content-Type", "application/http; msgtype=response"),
        ],
        F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))),
    )
    request = record(
        [
            ("WARC-Type", "request"),
            ("WARC-Record-ID", record_id("page_id", "request")),
            *common,
            ("WARC-Concurrent-To", capture),
            ("Content-Type", "application/http; msgtype=request"),
        ],
        F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{CRLF * 2}")),
    )
    metadata = record(
        [
            ("WARC-Type", "metadata"),
            ("WARC-Record-ID", record_id("page_id", "metadata")),
            *common,
            ("WARC-Concurrent-To", capture),
            ("Content-Type", "application/warc-fields"),
        ],
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)),
    )
    records = page.select(F.explode(F.array(request, response, metadata)).alias("value"))
    writer = records.write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", 3 * PAGES_PER_FILE).text(folder)


def unzipped(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def parse_records(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """Rows of RECORD; each record says how long it is, so payloads may hold anything."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        stop = content.index(b"\r\n\r\n", at)
        lines = content[at:stop].decode().split(CRLF)[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = stop + 4 + int(headers["content-length"])
        block = content[stop + 4 : at]
        kind, payload, page = headers["warc-type"], b"", None
        size = None
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            fields = dict(line.lower().split(b":", 1) for line in head.split(CRLF.encode()) if b":" in line)
            size = int(fields.get(b"content-length", len(payload))) if kind == "revisit" else len(payload)
        elif kind == "metadata":
            fields = dict(line.split(b":", 1) for line in block.split(CRLF.encode()) if b":" in line)
            page = int(fields[b"page-id"]) if b"page-id" in fields else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            headers["warc-record-id"], kind, headers.get("warc-concurrent-to"), headers.get("warc-target-uri"), page,
            size, digest, headers.get("warc-refers-to"), payload if with_payload and kind == "response" else None,
        )


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in a folder, as rows of RECORD."""
    fields = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.string()] * 2 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse_records(unzipped(content.as_py()), with_payload))
                for i in range(0, len(rows), 3000):
                    columns = zip(*rows[i : i + 3000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with the request and metadata that were recorded with it.

    Records name each other through `concurrent_to`. A capture without a request or metadata has
    null there; of several, one is taken. Where a record id repeats, one capture is kept.
    """
    whole = F.struct("record_id", "target_uri", "page_id")
    side = lambda kind: (
        records.where(F.col("record_type") == kind)
        .groupBy(F.col("concurrent_to").alias("capture_id"))
        .agg(F.min(whole).alias(kind))
    )
    captures = records.where("record_type in ('response', 'revisit')").dropDuplicates(["record_id"])
    nested = F.struct("record_type", "target_uri", "payload_bytes", "payload_digest", "refers_to", "payload")
    captures = captures.select(F.col("record_id").alias("capture_id"), nested.alias("response"))
    return captures.join(side("request"), "capture_id", "left").join(side("metadata"), "capture_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and say how each page was stored.

    The archives lie in a new folder beside the session's checkpoints.
    """
    folder = f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4()}"
    write_archives(read_table(spark, data_dir, "pages"), folder)
    captures = assemble_captures(read_records(spark, folder, with_payload=False))
    pages = captures.select("capture_id", F.col("metadata.page_id").alias("page_id"), "response.*")
    originals = pages.where("record_type = 'response'").select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"))
    referred = pages.where("refers_to is not null").select("page_id", "refers_to").join(originals, "refers_to")
    return pages.drop("refers_to").join(referred.select("page_id", "original"), "page_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to")
    )
