"""Web archives in WARC format, written without repeating equal payloads.

Only headers (id, digest, length) are shuffled by payload digest.  Of equal payloads one
record is stored as response; the others become revisit records that name it.  Archives
go through Spark's own text sink, a record being a line that ends in two line breaks, so
they may lie in any store Spark writes and survive lost executors.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
RECORD_ID = "urn:page:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END


def revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, refers_to) of headers (page_id, digest, payload_bytes) whose payload a later page stores.

    Payloads under ``min_bytes`` are never revisited, as a record naming another would save nothing.
    """
    large = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(originals, "digest").where("page_id != refers_to").select("page_id", "refers_to")


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """(page_id, url, payload, payload_bytes, digest, refers_to); a null html is an empty payload."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload"), "digest": F.sha1("payload")})
    repeated = revisits(pages.select("page_id", "digest", "payload_bytes"), min_bytes)
    return pages.join(repeated, "page_id", "left")


def write_archives(pages: DataFrame, path: str) -> None:
    """One WARC record per row of ``with_revisits``, in gzip files below ``path``."""
    again = F.col("refers_to").isNotNull()

    def line(name, value):
        return F.concat(F.lit(f"\r\n{name}: "), value)

    body = F.when(again, HTTP_HEAD).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), "page_id", F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            again,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), "refers_to", F.lit(">"))),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(END),
        body,
    )
    pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(length := int(headers["content-length"]))
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


READ_ROWS = "page_id long, url string, record_type string, refers_to long, header_digest string, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``; a revisit record has an empty payload of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in READ_ROWS.split(", ")]
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()], strict=True)))
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for headers, block in _records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    refers = headers.get("warc-refers-to")
                    payload = block.partition(END.encode())[2]
                    rows.append({
                        "page_id": int(headers["warc-record-id"].strip("<>").removeprefix(RECORD_ID)),
                        "url": headers.get("warc-target-uri"),
                        "record_type": headers["warc-type"],
                        "refers_to": int(refers.strip("<>").removeprefix(RECORD_ID)) if refers else None,
                        "header_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
                        "payload": payload,
                    })
                    held += len(payload)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, READ_ROWS)


def resolve(records: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) with revisits resolved.

    Length and digest are those of the stored payload, taken from the response a revisit names.
    """
    read = records.select(
        "page_id", "url", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    responses = read.where("record_type = 'response'")
    named = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisited = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(named, "refers_to")
    return responses.select(columns).union(revisited.select(columns))
