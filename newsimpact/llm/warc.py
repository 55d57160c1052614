"""Web archives: writing pages as WARC records and reading them back whole.

A long record is written in segments: the first keeps the record's type, the rest are
``continuation`` records that name the first as their origin, and the last states the total
length. Reading groups the segments by origin, orders them by number, checks that none is
missing and that the lengths add up, and then removes the HTTP headers and the chunked transfer
framing from the body.

Pages with equal payloads are stored once: the page with the smallest key is the ``response``,
the others are ``revisit`` records without a body.

Archives are written and read by Spark's text source with the record mark as separator, so any
file system that Spark knows will do. They are compressed with gzip, one file for each writing task,
and a file is read again by one task.

Defined cases: a null payload is empty; among rows with equal payloads those with the smallest key
are responses, a row without a key being one only when no row has a key; a repeated row is written
and read as often as it occurs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

MARK = "WARC/1.1\r\n"
# Ends a record: what follows can only be the next one.
END = "\r\n\r\n"
CHUNK_BYTES = 16 * 1024
SEGMENT_BYTES = 64 * 1024
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary ``data`` in upper-case base32, 32 characters."""
    digest = F.sha1(data)
    # 40 bits are ten hexadecimal and eight base32 digits; conv writes 5 bits as 0-9, A-V.
    parts = [F.lpad(F.upper(F.conv(F.substring(digest, at, 10), 16, 32)), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """An HTTP response with ``payload`` in chunked framing.

    Chunks also end inside every copy of the record separator, so it never occurs in a body.
    """
    mark = (END + MARK).encode()
    cuts, at = set(range(0, len(payload), CHUNK_BYTES)), payload.find(mark)
    while at >= 0:
        cuts.add(at + len(END) + 2)
        at = payload.find(mark, at + 1)
    ends = sorted(cuts | {len(payload)})
    chunks = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(ends, ends[1:])]
    return b"".join([HTTP, *chunks, b"0\r\n\r\n"])


def unchunked(message: bytes | None) -> bytes | None:
    """The payload of an HTTP response; None if its framing is broken."""
    if message is None:
        return None
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    pieces, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if end < 0 or size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(pieces)
        pieces.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


@F.pandas_udf(BinaryType())
def _chunked(payload: pd.Series) -> pd.Series:
    return payload.map(lambda p: chunked(bytes(p)))


@F.pandas_udf(BinaryType())
def _unchunked(message: pd.Series) -> pd.Series:
    return message.map(unchunked)


def _lines(fields: dict[str, Column]) -> Column:
    """Header lines; a field without a value is left out and line breaks in values are escaped."""
    escaped = {k: F.replace(F.replace(v.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
               for k, v in fields.items()}
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit(""))
                      for k, v in escaped.items()])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` below ``path``, a new folder."""
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    first = rows.groupBy("digest").agg(F.min("key").alias("first"))
    revisit = ~F.col("key").eqNullSafe(F.col("first"))
    records = rows.join(first, "digest").select(
        "key", "url", "digest", F.expr("uuid()").alias("id"), revisit.alias("revisit"),
        F.when(revisit, F.col("first")).alias("refers_to"),
        F.when(revisit, F.lit(b"")).otherwise(_chunked("payload")).alias("block"))

    total = F.octet_length("block")
    count = F.greatest(F.ceil(total / segment_bytes), F.lit(1)).cast("int")
    segments = records.select("*", total.alias("total"), count.alias("count"),
                              F.explode(F.sequence(F.lit(1), count)).alias("number"))
    number, count = F.col("number"), F.col("count")
    block = F.when(count == 1, F.col("block")).otherwise(
        F.substring("block", (number - 1) * segment_bytes + 1, F.lit(segment_bytes)))
    origin = F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(">"))
    many = count > 1
    header = _lines({
        "WARC-Type": F.when(number > 1, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(number == 1, origin).otherwise(F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.when(number == 1, F.concat(F.lit("sha1:"), F.col("digest"))),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Number": F.when(many, number),
        "WARC-Segment-Origin-ID": F.when(number > 1, origin),
        "WARC-Segment-Total-Length": F.when(many & (number == count), F.col("total")),
        # Extension fields: the page's key, and for a revisit that of the page it repeats.
        "Page-Key": F.when(number == 1, F.col("key")),
        "Refers-To-Page-Key": F.when(number == 1, F.col("refers_to")),
        "Content-Type": F.when(number == 1, "application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    })
    segments.select(F.concat(F.lit(MARK), header, F.lit("\r\n"), block.cast("string")).alias("value")) \
        .write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``, segments put together.

    Columns: ``record_id``, ``record_type``, ``url``, ``page_key``, ``refers_to_key``,
    ``stated_digest``, ``payload`` (binary; null for a revisit and for a record with missing
    segments, a wrong total length or broken framing).
    """
    raw = spark.read.option("lineSep", END + MARK).text(path)
    value = F.col("value")
    # The first record of a file has no separator before it.
    value = F.when(F.startswith(value, F.lit(MARK)), F.substring(value, len(MARK) + 1, 1 << 30)).otherwise(value)
    parts = raw.select(value.alias("value")).select(
        "value", F.concat(F.lit("\r\n"), F.substring_index("value", END, 1), F.lit("\r\n")).alias("header"))

    def field(name: str) -> Column:
        found = F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    length = field("Content-Length").cast("long")
    # The header column has two line breaks of its own, as long as the blank line behind the header.
    start = F.octet_length("header") + 1
    parts = parts.select(
        field("WARC-Record-ID").alias("record_id"), field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"), field("Page-Key").alias("page_key"),
        field("Refers-To-Page-Key").alias("refers_to_key"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        field("WARC-Segment-Number").cast("int").alias("number"),
        field("WARC-Segment-Origin-ID").alias("origin"),
        field("WARC-Segment-Total-Length").cast("long").alias("total"),
        length.alias("length"),
        F.substring(F.col("value").cast("binary"), start, length.cast("int")).alias("block"))
    columns = ["record_id", "record_type", "url", "page_key", "refers_to_key", "stated_digest"]
    whole = parts.where(F.col("number").isNull()).select(
        *columns, F.when(F.octet_length("block") == F.col("length"), F.col("block")).alias("message"))

    # A group is one record, however many records an archive holds.
    segment = F.struct("number", "total", "block", *columns)
    grouped = parts.where(F.col("number").isNotNull()) \
        .groupBy(F.coalesce("origin", "record_id").alias("of")) \
        .agg(F.sort_array(F.collect_list(segment)).alias("segments"))
    blocks = F.transform("segments", lambda s: s["block"])
    joined = F.aggregate(blocks, F.lit(b""), lambda a, b: F.concat(a, b))
    last = F.element_at("segments", -1)
    complete = (last["number"] == F.size("segments")) & (F.octet_length("message") == last["total"])
    together = grouped.select("segments", joined.alias("message")).select(
        *[F.element_at("segments", 1)[c].alias(c) for c in columns],
        F.when(complete, F.col("message")).alias("message"))
    return whole.unionByName(together).select(
        *columns, F.when(F.col("record_type") == "response", _unchunked("message")).alias("payload"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with digest and size of the full payload, for revisits that of their response."""
    measured = records.withColumn("digest", F.coalesce(base32_sha1(F.col("payload")), F.col("stated_digest"))) \
        .withColumn("bytes", F.octet_length("payload").cast("long")).drop("payload", "stated_digest")
    responses = measured.where(F.col("record_type") == "response") \
        .groupBy("digest").agg(F.max("bytes").alias("response_bytes"))
    return measured.join(responses, "digest", "left") \
        .withColumn("bytes", F.coalesce("bytes", "response_bytes")).drop("response_bytes")
