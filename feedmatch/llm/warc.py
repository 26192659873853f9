"""Writing web pages as WARC archives in which repeated payloads are stored once.

Headers are grouped by payload digest. Of large payloads that are equal, one record is the
response and the others become revisit records that refer to it. Records are written by
Spark's text writer, with the two line breaks that end a record as its separator.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.stored import stored
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

LEAST_REVISIT_BYTES = 1000
#: Aimed size of an archive file; a reader holds one file at a time.
FILE_BYTES = 1 << 24
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``payload`` text, ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    ``refers_to`` is null for responses. Of equal payloads of ``least_bytes`` or more the row
    with the largest ``page_id`` is the response; rows that repeat its id are responses too.
    """
    folder = work_dir(pages.sparkSession, "revisits")
    pages = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
             .withColumn("payload_digest", F.sha1(F.col("payload").cast("binary"))))
    originals = stored(pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                       .agg(F.max("page_id").alias("original"), F.count("*").alias("records"))
                       .where("records > 1").drop("records"), folder, "originals")
    return (pages.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("payload_bytes") >= least_bytes,
                                            F.nullif("original", "page_id"))).drop("original"))


def _uri(url: Column, page_id: Column) -> Column:
    """The address, with the characters that would end a header line percent-encoded."""
    for c in "\r\n\t ":
        url = F.replace(url, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return F.coalesce(url, F.concat(F.lit("urn:page:"), page_id))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def archive_records(pages: DataFrame, written: datetime) -> DataFrame:
    """One WARC record per row of :func:`revisits`, without the line breaks that end it."""
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    lines = [
        F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(page_id)),
        F.lit(f"WARC-Date: {written:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), _uri(F.col("url"), page_id)),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to").cast("string"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return pages.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block).alias("record"))


def write_archives(pages: DataFrame, path: str, written: datetime | None = None,
                   least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Writes ``pages`` (``page_id, url, html``) as WARC files at ``path``, a record per row.

    A null ``html`` is an empty payload; a null ``url`` becomes an address made of the id.
    Files are cut by the mean record size. Other columns are ignored.
    """
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 1
    records = archive_records(revisits(pages, least_bytes), written or datetime.now(UTC))
    (records.write.option("lineSep", END).option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 500)))).text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """The headers and payload of each record of a WARC file's ``content``."""
    at, whole = 0, memoryview(content)
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        lines = content[at:head].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = head + 4 + int(headers["Content-Length"])
        body = content.index(b"\r\n\r\n", head + 4, end) + 4
        yield headers, whole[body:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per record of the WARC files at ``path``: its page, type, payload size and digest.

    A response's payload is measured and must match its header; a revisit has its original's.
    """
    page = lambda x: None if x is None or x == "<urn:page:none>" else int(x[len("<urn:page:"):-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, payload in parse_archive(content.as_py()):
                    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["WARC-Payload-Length"])
                    if headers["WARC-Type"] == "response":
                        if (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                    rows.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                                 page(headers.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (spark.read.format("binaryFile").load(path).where("length > 0").select("content")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all stored pages, and lists what the archives hold."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path)
