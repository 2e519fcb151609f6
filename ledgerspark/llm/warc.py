"""Web archives: write pages as WARC records, and read archives back as a table of chunks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.storage import new_folder, read_table, staged

CHUNK_BYTES = 1 << 20

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 0

_PAGE_ID = "urn:page:"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
#: Payloads of more bytes are stored in pieces of so many, in HTTP's chunked coding. Readers then meet no longer line.
PIECE_BYTES = 1 << 20


def _base32_sha1(text: Column) -> Column:
    """The SHA-1 digest in base 32, converted 20 bits at a time."""
    digest = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _http_body(html: Column) -> Column:
    """The end of the HTTP header and the payload, long ones in chunked coding."""
    data = html.cast("binary")

    def piece(number: Column) -> Column:
        part = F.substring(data, (number * PIECE_BYTES + 1).cast("int"), F.lit(PIECE_BYTES))
        return F.concat(F.hex(F.octet_length(part)), F.lit("\r\n"), part.cast("string"), F.lit("\r\n"))

    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.octet_length(html) - 1) / PIECE_BYTES).cast("int")), piece)
    chunked = F.concat(F.lit("Transfer-Encoding: chunked\r\n\r\n"), F.array_join(pieces, ""), F.lit("0\r\n\r\n"))
    return F.when(F.octet_length(html) > PIECE_BYTES, chunked).otherwise(F.concat(F.lit("\r\n"), html))


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write each page as one record into compressed WARC files under ``path``.

    ``pages`` has the columns ``page_id``, ``url`` and ``html``; a null ``html``
    is an empty payload. Of the pages with equal payloads of at least
    ``least_revisit_bytes`` bytes, the one with the smallest ``page_id`` becomes a
    response record, and the others become revisit records that refer to it and
    carry no payload. Equal payloads are found by digest; only ids and digests
    take part in that, so a payload that many pages share is no burden to a task.
    Pages without a ``page_id`` can't be named in a record and are left out.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"), html.alias("html"))
    digests = rows.where(F.octet_length("html") >= least_revisit_bytes).select("page_id", _base32_sha1(F.col("html")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = digests.join(first, "digest").where("page_id <> first").groupBy("page_id").agg(F.min("first").alias("first"))
    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(_HTTP_HEADER), F.when(revisit, "\r\n").otherwise(_http_body(F.col("html"))))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_PAGE_ID}"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32_sha1(F.col("html"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit(f"WARC-Refers-To: <{_PAGE_ID}"), "first", F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = rows.join(revisits, "page_id", "left").select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of all records under ``path`` as rows of at most about ``chunk_bytes``.

    Each row has the ``record_id``, ``record_type`` and ``refers_to`` (null but
    for revisits) of its record, the number of the ``chunk``, its ``data``, and
    the ``payload_bytes`` and ``payload_digest`` up to its end; ``last`` marks the
    last chunk, whose digest is that of the payload. A record without payload
    has one empty chunk. Files are read line by line, so a task holds some lines and
    one chunk at a time. Payloads in chunked coding are decoded; other archives may
    have long payloads without line breaks, which are held as a whole.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "refers_to", "chunk", "data", "payload_bytes", "payload_digest", "last"]
        rows, held = [], 0
        for row in _chunks((line.as_py() for batch in batches for line in batch.column("line")), chunk_bytes):
            rows.append(row)
            held += len(row[4])
            if held >= chunk_bytes or len(rows) >= 10_000:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names)
                rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names)

    schema = "record_id string, record_type string, refers_to string, chunk int, data binary, payload_bytes bigint, payload_digest string, last boolean"
    return lines.mapInArrow(parse, schema)


_KINDS = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]


def _chunks(lines: Iterator[bytes], chunk_bytes: int) -> Iterator[tuple]:
    """The chunk rows of the records that ``lines`` spell, each line without its line feed."""
    for line in lines:
        if not line.startswith(b"WARC/"):  # the blank lines after a record
            continue
        fields = {}
        while (line := next(lines).strip()) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        kind, left = fields.get("warc-type"), int(fields["content-length"])
        record = (fields["warc-record-id"].strip("<>"), kind, fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None)
        digest, total, number, waiting, size = hashlib.sha1(), 0, 0, [], 0
        for piece in _payload(lines, left, fields.get("content-type", "").startswith("application/http")):
            for at in range(0, len(piece), chunk_bytes):
                part = piece[at : at + chunk_bytes]
                if size and size + len(part) > chunk_bytes:
                    yield (*record, number, b"".join(waiting), total, base64.b32encode(digest.digest()).decode(), False)
                    number, waiting, size = number + 1, [], 0
                digest.update(part)
                total, size = total + len(part), size + len(part)
                waiting.append(part)
        yield (*record, number, b"".join(waiting), total, base64.b32encode(digest.digest()).decode(), True)


def _payload(lines: Iterator[bytes], left: int, in_header: bool) -> Iterator[bytes]:
    """The payload in the next ``left`` bytes, line by line, without the HTTP header and the marks of chunked coding."""
    chunked, in_chunk = False, 0
    while left > 0:
        line = next(lines) + b"\n"
        line, left = line[:left], left - len(line)
        if in_header:
            chunked |= line.lower().replace(b" ", b"").startswith(b"transfer-encoding:chunked")
            in_header = line.strip() != b""
        elif not chunked:
            yield line
        elif in_chunk > 0:
            yield line[:in_chunk]
            in_chunk -= len(line)
        elif line.strip():  # the next chunk's size; an empty line ends a chunk whose data ended with a line feed
            in_chunk = int(line.split(b";")[0], 16)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and tell how each page was stored."""
    path = new_folder(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), path)

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("bigint")

    last = read_archive(spark, path).where("last")
    records = staged(last.select(page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"), "payload_bytes", "payload_digest"), "warc-records")
    # A revisit's payload is that of the response it refers to; a response refers to itself here, so no key is null.
    payloads = records.where("record_type = 'response'").select(F.col("page_id").alias("stored_in"), "payload_bytes", "payload_digest")
    pages = records.drop("payload_bytes", "payload_digest").withColumn("stored_in", F.coalesce("refers_to", "page_id"))
    return pages.join(payloads, "stored_in").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
