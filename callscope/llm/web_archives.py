"""De-duplicated WARC archives of crawled pages.

Only headers are shuffled to find repeated payloads: records meet by payload digest, the one with
the smallest page id stays a response, and the others become revisit records that refer to it.
The archives are written by Spark's text writer, so any file system it knows will do and a lost
executor leaves no half file. Files are cut by bytes, whatever the number of records, so a reader's
memory is bounded by ``FILE_BYTES`` or the largest record. A record is its header lines, an empty line, the HTTP header and
(for responses) the payload. Revisits keep the HTTP header and with it the payload's length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.context import new_run_dir
from callscope.llm.text import map_batches, map_rows, utf8
from callscope.sources.tables import materialize, read_table

#: Smaller payloads are always written in full.
MIN_BYTES = 0
#: Uncompressed bytes after which an archive file ends; a larger record has a file of its own.
FILE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"

CAPTURE = "record_id string, page_id long, url string, digest string, bytes long, html string"


def captures(pages: DataFrame) -> DataFrame:
    """Pages with their payload's digest (base32 SHA-1) and length, and an id for every row."""
    numbered = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                 F.monotonically_increasing_id()).alias("record_id"),
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
    )

    def convert(batch: pa.RecordBatch) -> list:
        payloads = [utf8(t) for t in batch.column("html").to_pylist()]
        digest = [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
        kept = [batch.column(c) for c in ("record_id", "page_id", "url")]
        return [*kept, digest, [len(p) for p in payloads], batch.column("html")]

    return map_batches(numbered, CAPTURE, convert)


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(record_id, refers_to)``: the response that each repeated payload revisits, else null.

    Null page ids come last. The digest's first record is found before headers are joined to it,
    so a payload that very many pages share is no hot group.
    """
    first = F.min(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "record_id"))
    originals = headers.filter(F.col("bytes") >= min_bytes).groupBy("digest").agg(first.alias("first"))
    original = F.when(F.col("first.record_id") != F.col("record_id"), F.col("first.record_id"))
    return headers.join(originals, "digest", "left").select("record_id", original.alias("refers_to"))


def record_text(written: str) -> Column:
    """The WARC record of a capture with ``refers_to``, without the closing empty lines."""
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("bytes"), F.lit(LINE * 2),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), line("WARC-Date", F.lit(written)),
        line("WARC-Target-URI", url), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat_ws(LINE, line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
                                    line("WARC-Profile", F.lit(PROFILE)))),
        F.lit("Content-Type: application/http;msgtype=response"), line("Content-Length", F.octet_length(block)),
    )
    return F.concat(header, F.lit(LINE * 2), block)


def fill_files(records: Iterator[tuple[str]], file_bytes: int) -> Iterator[tuple[str]]:
    """Join consecutive records to texts of at most ``file_bytes`` bytes, one for each file."""
    held, size = [], 0
    for (record,) in records:
        n = len(record.encode()) + 2 * len(LINE)
        if held and size + n > file_bytes:
            yield ((LINE * 2).join(held),)
            held, size = [], 0
        held.append(record)
        size += n
    if held:
        yield ((LINE * 2).join(held),)


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, min_bytes: int = MIN_BYTES, file_bytes: int = FILE_BYTES
) -> None:
    """Write gzip-compressed archives of ``pages`` (``page_id``, ``url``, ``html``) to a new folder."""
    taken = materialize(spark, captures(pages), f"{new_run_dir(spark, 'web_archives')}/captures")
    decided = resolve_revisits(taken.drop("html", "url"), min_bytes)
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = taken.join(decided, "record_id").select(record_text(written).alias("value"))
    (
        map_rows(records, "value string", lambda found: fill_files(found, file_bytes), batch_rows=1)
        .write.option("lineSep", LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", 1).text(folder)
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive."""
    while stream.readline():
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            header[name] = value
        yield header, stream.read(int(header["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record; a revisit has no ``html``, but its full payload's length."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, html string"
    )
    page = lambda record_id: int(x) if (x := record_id.split(":")[2]) else None

    def rows(contents: Iterator[tuple[bytes]]) -> Iterator[tuple]:
        for (content,) in contents:
            for header, block in parse_records(gzip.open(io.BytesIO(content))):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = header["WARC-Type"] == "revisit"
                yield (
                    page(header["WARC-Record-ID"]), header.get("WARC-Target-URI"),
                    int(http.rpartition(b": ")[2]), header["WARC-Payload-Digest"].removeprefix("sha1:"),
                    header["WARC-Type"], page(header["WARC-Refers-To"]) if revisit else None,
                    None if revisit else payload.decode(),
                )

    return map_rows(files, schema, rows)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back. Null payloads count as empty."""
    folder = f"{new_run_dir(spark, 'web_archives')}/archives"
    write_archives(spark, read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
