"""Web captures written to and assembled from WARC archives.

An archive holds a capture as several records: the request, the response (or
a revisit that refers to an earlier response with the same payload), and
metadata.  They name each other by ``WARC-Concurrent-To``, in either
direction.  :func:`write_captures` writes pages as such records;
:func:`read_records` parses archives; :func:`assemble` joins the records of
each capture into one nested row.

Writing and reading go through Spark's text source, so archives can lie in any
store that Spark reads.  Archives are gzip files; each is streamed by one task
that holds a batch of lines and the record it is in.  Records are cut by their
stated length, so a payload may hold any text.  Payloads are shuffled at most
once, when they are written, to find equal ones; the join moves headers only,
unless payloads are asked for.

Defined results: a null page counts as empty and a null address is left out.
Page rows repeated in full become one capture, as a record id names one
record.  A record cut short at an archive's end comes back with ``truncated``
set.  Columns other than those named are not written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.common import read, written
from ordergate.sources.store import job_folder

END = "\r\n\r\n"
MAIN_TYPES = ("response", "revisit", "resource")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str, *of: Column) -> Column:
    """A UUID derived from what the record is about, so that a repeated task writes the same one."""
    digest = F.md5(F.concat_ws("\n", F.lit(kind), *[F.coalesce(value.cast("string"), F.lit("-")) for value in of]))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record without the blank lines that end it; headers that are null are left out."""
    lines = [F.lit("WARC/1.1")]
    for name, value in headers.items():
        lines.append(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value))
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_captures(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
) -> None:
    """Write a request, a response or revisit, and a metadata record per page.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one
    with the smallest id is written as the response; the others refer to it.
    """
    url = F.translate(F.col(url_col), "\r\n ", "")
    rows = (
        pages.select(F.col(id_col).alias("page"), url.alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
        .select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
        .select("*", _record_id("response", F.col("page"), F.col("url"), F.col("digest")).alias("record"))
    )
    shared = (
        rows.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("page", "record")).alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", F.col("first.record").alias("original"))
    )
    rows = rows.join(shared, "digest", "left")

    revisit = F.col("original") != F.col("record")
    about = {
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
    }
    host = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1)
    path = F.regexp_replace("url", "^[a-z]+://[^/?#]*|#.*$", "")
    request = _record(
        {
            "WARC-Type": "request",
            "WARC-Record-ID": _record_id("request", F.col("record")),
            **about,
            "WARC-Concurrent-To": F.col("record"),
            "Content-Type": "application/http;msgtype=request",
        },
        F.concat(F.lit("GET "), F.coalesce(path, F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit(END)),
    )
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END)
    )
    response = _record(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record"),
            **about,
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Refers-To": F.when(revisit, F.col("original")),
            "WARC-Profile": F.when(revisit, IDENTICAL),
            "Content-Type": "application/http;msgtype=response",
        },
        F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": _record_id("metadata", F.col("record")),
            **about,
            "WARC-Concurrent-To": F.col("record"),
            "Content-Type": "application/warc-fields",
        },
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page").cast("string"), F.lit("\r\n")), F.lit("")),
    )
    rows.select(F.concat_ws(END, request, response, metadata).alias("value")).write.option("lineSep", END).option(
        "compression", "gzip"
    ).text(folder)


_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("date", pa.string()),
        ("url", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("fields", pa.string()),
        ("payload", pa.binary()),
        ("truncated", pa.bool_()),
    ]
)
_DDL = (
    "record_id string, record_type string, date string, url string, concurrent_to array<string>, refers_to string,"
    " payload_bytes bigint, payload_digest string, fields string, payload binary, truncated boolean"
)


def _headers(head: bytes) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def _parsed(head: bytes, block: bytes, size: int, payloads: bool) -> dict:
    headers = _headers(head)
    first = lambda name: headers.get(name, [None])[0]
    kind, payload, http = first("warc-type"), block, {}
    if (first("content-type") or "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(http_head)
    if kind == "revisit":
        # A revisit repeats the headers only; they and the stated digest describe the full payload.
        length = int(http["content-length"][0]) if "content-length" in http else None
        digest = (first("warc-payload-digest") or "").removeprefix("sha256:") or None
    else:
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {
        "record_id": first("warc-record-id"),
        "record_type": kind,
        "date": first("warc-date"),
        "url": first("warc-target-uri"),
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "refers_to": first("warc-refers-to"),
        "payload_bytes": length,
        "payload_digest": digest,
        "fields": payload.decode("utf-8", "replace") if first("content-type") == "application/warc-fields" else None,
        "payload": payload if payloads else None,
        "truncated": len(block) < size,
    }


def _cut(text: bytes, payloads: bool, last: bool) -> tuple[list[dict], bytes]:
    """The whole records at the start of ``text``, and what is left of it."""
    records, at = [], 0
    while True:
        while text.startswith(b"\r\n", at):
            at += 2
        end = text.find(b"\r\n\r\n", at)
        if end < 0:
            return records, text[at:]
        head = text[at:end]
        size = int(_headers(head).get("content-length", ["0"])[0])
        if end + 4 + size > len(text) and not last:
            return records, text[at:]
        records.append(_parsed(head, text[end + 4 : end + 4 + size], size, payloads))
        at = end + 4 + size


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the gzip archives under ``path``, in no set order.

    Without ``payloads`` they are measured and hashed but not returned.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, archive = b"", None
        for batch in batches:
            lines, archives, records = batch["line"].to_pylist(), batch["archive"].to_numpy(), []
            starts = [0, *(np.flatnonzero(archives[1:] != archives[:-1]) + 1).tolist()]
            for start, end in zip(starts, [*starts[1:], len(lines)], strict=True):
                if archives[start] != archive:
                    records += _cut(left, payloads, last=True)[0]
                    left, archive = b"", archives[start]
                found, left = _cut(left + b"\n".join(lines[start:end]) + b"\n", payloads, last=False)
                records += found
            yield pa.RecordBatch.from_pylist(records, _SCHEMA)
        yield pa.RecordBatch.from_pylist(_cut(left, payloads, last=True)[0], _SCHEMA)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("value").cast("binary").alias("line"), F.xxhash64("_metadata.file_path").alias("archive")
    ).mapInArrow(parse, _DDL)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response, revisit or resource record,
    its request, and all its other records.

    ``records`` is read several times, so pass a table, not a long plan.
    """
    records = records.dropDuplicates(["record_id"])
    main = F.col("record_type").isin(*MAIN_TYPES)
    others = records.where(~main)
    links = (
        others.select(F.explode("concurrent_to").alias("capture"), F.col("record_id").alias("other"))
        .union(records.where(main).select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("other")))
        .distinct()
    )
    beside = (
        others.select(F.col("record_id").alias("other"), F.struct(*records.columns).alias("record"))
        .join(links, "other")
        .groupBy("capture")
        .agg(F.array_sort(F.collect_list(F.struct("other", "record"))).alias("beside"))
        .select("capture", F.col("beside.record").alias("beside"))
    )
    request = F.filter("beside", lambda record: record["record_type"] == "request")
    rest = F.filter("beside", lambda record: record["record_type"] != "request")
    return (
        records.where(main)
        .select(F.col("record_id").alias("capture"), F.struct(*records.columns).alias("response"))
        .join(beside, "capture", "left")
        .select("capture", "response", F.get(request, F.lit(0)).alias("request"), F.coalesce(rest, F.array()).alias("metadata"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each page's
    capture holds and which earlier page it repeats."""
    folder = job_folder(spark, "archives")
    write_captures(read(spark, data_dir, "pages"), folder)
    captures = assemble(written(read_records(spark, folder, payloads=False).drop("payload"), "records"))
    page = F.regexp_extract(F.get(F.col("metadata.fields"), F.lit(0)), "page-id: (-?[0-9]+)", 1)
    found = captures.select(
        "capture",
        F.when(page != "", page).cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        F.col("response.refers_to").alias("original"),
    )
    originals = found.where("record_type = 'response'").select(F.col("capture").alias("original"), F.col("page_id").alias("refers_to"))
    return found.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
