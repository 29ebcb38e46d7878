"""WARC archives whose repeated payloads are revisit records.

Only the headers of the records are shuffled to find repeated payloads; each record is then
written once, as a response with its payload or as a revisit that refers to it. Archives are
gzip files of at most ``RECORDS_PER_FILE`` records, written and read by Spark, so they may
lie in any store it reaches and a lost task is simply run again.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.session import fresh_dir
from urnestat.sources.tables import Tables

LEAST_REPEATED_BYTES = 1000
RECORDS_PER_FILE = 1000
RECORD_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def _with_originals(records: DataFrame) -> DataFrame:
    """``records(page_id, payload_digest, payload_bytes, ...)`` with ``refers_to``: the largest
    page_id of the same payload, for records other than that one; null for short payloads."""
    headers = records.select("page_id", "payload_digest", "payload_bytes")
    repeated = (headers.where(F.col("payload_bytes") >= LEAST_REPEATED_BYTES).groupBy("payload_digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("times"))
                .where("times > 1").drop("times"))
    return (records.join(repeated, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("original"), F.col("original")))
            .drop("original"))


def records_of_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, payload, payload_bytes, payload_digest)`` of ``pages(page_id, url, html)``:
    the html in UTF-8, null as the empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload).alias("payload_digest"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records_of_pages`` rows as WARC/1.1 files into the new folder ``path``.

    Of equal payloads of at least ``LEAST_REPEATED_BYTES`` bytes the one with the largest
    page_id is a response and the others are revisits without a body. A null page_id or url
    is left out of the header; such a page is always a response."""
    line = lambda name, *value: F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))
    # Line ends and other control characters in a url can't be part of a header.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    is_revisit = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">")),
        line("WARC-Date", F.lit(RECORD_DATE)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("payload_digest")),
        F.when(is_revisit, line("WARC-Profile", F.lit(PROFILE))).otherwise(""),
        line("WARC-Refers-To", F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(is_revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"))
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    (_with_originals(records).select(F.concat(header, body).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record of a gzip archive, read one record at a time."""
    with gzip.open(io.BufferedReader(io.BytesIO(archive))) as stream:
        while (line := stream.readline()):
            headers = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            body = stream.read(int(headers["Content-Length"]))
            stream.read(4)
            yield headers, body


def _page(name: str | None) -> int | None:
    return int(name.removeprefix(f"<{RECORD_ID}").rstrip(">")) if name else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """``(page_id, url, record_type, payload_digest, refers_to, payload_bytes, payload)`` of
    every record under ``path``. Revisits have a null payload and size here."""
    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                rows = [(_page(h.get("WARC-Record-ID")), h.get("WARC-Target-URI"), h["WARC-Type"],
                         h["WARC-Payload-Digest"].removeprefix("sha1:"), _page(h.get("WARC-Refers-To")),
                         len(body) if h["WARC-Type"] == "response" else None,
                         body if payloads and h["WARC-Type"] == "response" else None)
                        for h, body in parse_records(content)]
                frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_digest", "refers_to",
                                                    "payload_bytes", "payload"], dtype=object)
                yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(
        read, "page_id long, url string, record_type string, payload_digest string, refers_to long, "
              "payload_bytes long, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Archive records with the size and payload of the original for every revisit, found by
    the payload's digest."""
    originals = (records.where("refers_to is null").groupBy("payload_digest")
                 .agg(F.first("payload_bytes").alias("size"), F.first("payload").alias("original")))
    revisits = (records.where("refers_to is not null").drop("payload_bytes", "payload")
                .join(originals, "payload_digest", "left")
                .withColumnsRenamed({"size": "payload_bytes", "original": "payload"}))
    return records.where("refers_to is null").unionByName(revisits)


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared folder, then list what the archives hold."""
    path = fresh_dir(spark, "warc")
    write_archives(records_of_pages(Tables(spark, root).read("pages")), path)
    records = read_archives(spark, path, payloads=False)
    return resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
