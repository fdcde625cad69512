"""Web archives: pages to WARC files, and whole-stream files to ones with random access.

Crawl exports are often one gzip stream for a whole file, which only a reader that starts
at the front can use.  ``normalize`` inflates each stream once, writes every record as a
gzip member of its own, and keeps an index of offsets beside the files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.files import locate, new_file
from gapwatch.session import small_side

_HEX5 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Compressed bytes that a task reads back.
READ_BYTES = 16 << 20
_INDEX = "file string, offset bigint, length bigint, record_id string"
_RECORD = "record_id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC writes digests."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), _HEX5, _BASE32)


def export_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row (page_id, url, html) to files of one gzip stream each.

    Of records with equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is the response, and the others are revisits that refer to it and leave the
    payload out.  A null html is an empty payload; a null url gives a record without one, and
    a null page_id is always a response.  Page ids must be unique.  No rows give no records.
    """
    payload = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", payload.alias("html"), sha1_base32(payload.cast("binary")).alias("digest"),
                        F.octet_length(payload).cast("long").alias("n_bytes"))
    # Only ids and digests move to find copies; payloads stay where they are while copies are few.
    sums = full.where(F.col("n_bytes") >= least_bytes).select("page_id", "digest")
    first = sums.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = sums.join(first, "digest").where("page_id <> original").select("page_id", "original").distinct()
    linked = full.join(small_side(copies, 1_000_000), "page_id", "left")
    revisit = F.col("original").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))), line("WARC-Target-URI", url),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Refers-To", F.when(revisit, name(F.col("original")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # The writer ends each value with the last character of the record's end.
    linked.select(F.concat(head, block, F.lit("\r\n\r")).alias("value")).write.option("compression", "gzip").text(folder)


def records_of(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of a stream, cut by their Content-Length; ValueError if one is cut short."""
    held, have, need = [], 0, 0
    for chunk in chunks:
        held.append(chunk)
        have += len(chunk)
        while have and have >= need:
            data = b"".join(held)
            head = data.find(b"\r\n\r\n")
            if head < 0:
                held, need = [data], have + 1
                break
            size = re.search(rb"\r\ncontent-length:\s*(\d+)", data[:head], re.I)
            if not data.startswith(b"WARC/") or not size:
                raise ValueError("not a WARC record")
            need = head + 8 + int(size[1])
            if have < need:
                held = [data]
                break
            yield data[:need]
            held, have, need = [data[need:]], have - need, 0
    if have:
        raise ValueError("the last record is cut short")


def normalize(spark: SparkSession, source: str, folder: str) -> None:
    """Rewrite whole-stream gzip archives as files with a gzip member for each record.

    Each stream is inflated once, in one task, that holds a record at a time.  The files go
    to ``folder``/records, and ``folder``/index has each record's file, offset and length.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select(
        F.col("value").cast("binary").alias("line"), F.input_file_name().alias("archive"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                yield from zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())

        pending = each()
        first = next(pending, None)
        while first:
            archive, rest = first[0], []

            def chunks(line: bytes = first[1]) -> Iterator[bytes]:
                yield line + b"\n"
                for name, line in pending:
                    if name != archive:
                        rest.append((name, line))
                        return
                    yield line + b"\n"

            name, store, path = new_file(f"{folder}/records", re.sub(r"\W.*", "", archive.rsplit("/", 1)[-1].replace("-", "_")))
            with store.open_output_stream(path, compression=None) as out:
                at, rows = 0, []
                for record in records_of(chunks()):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    rows.append((name, at, len(member), _fields(record)[0].get("warc-record-id", "")))
                    at += len(member)
                    if len(rows) == 1000:
                        yield _batch(rows, _INDEX)
                        rows = []
            yield _batch(rows, _INDEX)
            first = rest[0] if rest else None

    lines.mapInArrow(rewrite, _INDEX).write.parquet(f"{folder}/index")


def _fields(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's named fields in lower case, and its block."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, block


def parse_record(record: bytes) -> tuple:
    """Id, type, referred id, and the full payload's size and digest, with the payload if held.

    A response's size and digest come from its payload, a revisit's from what it says of
    the payload that it leaves out.
    """
    fields, block = _fields(record)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        size = int(re.search(rb"content-length:\s*(\d+)", http, re.I)[1])
        digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), size, digest, payload


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a normalized archive, read through its index in parallel."""
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = locate(f"{folder}/records")
        name, file, rows, held = "", None, [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["file"] != name:
                name, file = row["file"], store.open_input_file(f"{path}/{row['file']}")
            file.seek(row["offset"])
            rows.append(parse_record(gzip.decompress(file.read(row["length"]))))
            held += rows[-1][3]
            if held > 1 << 22 or len(rows) == 1000:
                yield _batch(rows, _RECORD)
                rows, held = [], 0
        yield _batch(rows, _RECORD)

    return index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [x.split(" ") for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])
