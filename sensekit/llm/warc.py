"""Web archives: writing pages as WARC files, and reading such files in parallel.

A WARC record says how long it is, so a reader has to walk from one record to the next; what looks like a record may be part of
a page. To read a large file in parallel, every task lists the places that look like records, with the place where the
next record would begin. Pointer jumping from the start of each file, over twice as many records every round, then keeps
what the walk would have reached.
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.tables import read_table
from .batches import map_rows
from .storage import stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
ID = "urn:page:"
SEGMENT = """file string, block bigint, digest binary, at bigint, size bigint, length bigint, type string, id string,
    refers_to string, payload_bytes bigint, payload_digest string"""


def base32_sha1(data: Column) -> Column:
    """SHA-1 of ``data`` in upper-case base32, from hexadecimal digits taken ten at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    Of pages with equal html the one with the largest page_id is a response, the others are revisits that refer to it and
    hold no page. Null html is empty; a null url is left out; pages without an id refer to others but are never referred to.
    ``date`` is the records' capture time.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stored(repeated.select("digest", "response_id"), "repeated-pages"), "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("response_id")) & F.col("response_id").isNotNull(), F.lit(False))

    def uri(page: Column) -> Column:
        return F.concat(F.lit(f"<{ID}"), page.cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", F.lit("text/html; charset=UTF-8")), ("Content-Length", F.octet_length("html").cast("string"))), F.lit("\r\n"))
    rows = rows.select("*", revisit.alias("revisit"), F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html"))).alias("content"))
    head = _lines(
        ("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.coalesce(uri(F.col("page_id")), F.lit(f"<{ID}>"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Refers-To", F.when(F.col("revisit"), uri(F.col("response_id")))),
        ("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("content").cast("string")),
    )
    # Every row of the text writer ends with the line separator, here the end of a record.
    rows.select(F.concat(F.lit(MAGIC), head, F.lit("\r\n"), F.col("content"))).write.option("lineSep", END).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> tuple | None:
    """Length and fields of the record whose text after the magic starts ``data``; None if it has no proper head.

    The payload is described as far as ``data`` holds the record: a digest is given only for a whole one.
    """
    head, found, rest = data.partition(END.encode())
    fields = _fields(head)
    if not found or not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
        return None
    content = int(fields["content-length"])
    length = len(MAGIC) + len(head) + len(END) + content + len(END)
    block, kind = rest[:content], fields["warc-type"]
    http, split, payload = block.partition(END.encode()) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size, digest = len(payload), None
    if kind == "revisit":  # describes a payload stored elsewhere
        size, digest = int(_fields(http).get("content-length") or 0), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    elif len(block) == content:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return length, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), size, digest


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The text between one magic and the next: file, block (start of the task's part of the file), digest and body."""
    lines = spark.read.option("lineSep", MAGIC).text(path).withColumn("body", F.col("value").cast("binary"))
    digest = F.substring(F.unhex(F.sha2("body", 256)), 1, 16).alias("digest")
    return lines.select("_metadata.file_name", "_metadata.file_block_start", digest, "body")


def _candidates(rows):
    last, at = None, 0  # offset from the block's first segment
    for file, block, digest, body in rows:
        if (file, block) != last:
            last, at = (file, block), 0
        size = len(body) + len(MAGIC)
        yield file, block, digest, at, size, *(parse_record(body) or (None,) * 6)
        at += size


def reachable(records: DataFrame) -> DataFrame:
    """The rows of ``records`` (file, at, next) that a walk from offset 0 of their file reaches."""
    nodes = stored(records.select("file", "at", "next", (F.col("at") == 0).alias("reached")), "record-links")
    while True:
        ahead = nodes.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        marks = nodes.where("reached").select("file", F.col("next").alias("at"), F.lit(True).alias("marked")).where("at is not null")
        jumped = nodes.join(ahead, ["file", "next"], "left").join(marks, ["file", "at"], "left")
        nodes = stored(jumped.select("file", "at", F.col("after").alias("next"), (F.col("reached") | F.coalesce("marked", F.lit(False))).alias("reached")), "record-links")
        if nodes.where("reached and next is not null").isEmpty():
            return nodes.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: file, at, type, id, refers_to, payload_bytes and payload_digest.

    Files are cut at Spark's usual block size, also within records. A file is read up to its first damaged record.
    """
    segments = stored(map_rows(_segments(spark, path), SEGMENT, _candidates), "archive-segments")
    # Offsets in the file: what the blocks before hold comes first. A file's text before its first magic is no record.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = segments.groupBy("file", "block").agg(F.sum("size").alias("size"))
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - len(MAGIC)).alias("base"))
    placed = segments.join(stored(blocks, "archive-blocks"), ["file", "block"])
    placed = stored(placed.withColumn("at", F.col("at") + F.col("base")).drop("base"), "placed-segments")
    records = placed.where(F.col("length").isNotNull())
    walked = reachable(records.select("file", "at", (F.col("at") + F.col("length")).alias("next")))
    records = records.join(walked, ["file", "at"])
    whole = records.where(F.col("length") == F.col("size"))
    parted = stored(records.where(F.col("length") > F.col("size")), "parted-records")
    kept = ["file", "at", "type", "id", "refers_to", "payload_bytes", "payload_digest"]
    if parted.isEmpty():
        return whole.select(*kept)
    return whole.select(*kept).union(_joined(spark, path, placed, parted).select(*kept))


def _joined(spark: SparkSession, path: str, placed: DataFrame, parted: DataFrame) -> DataFrame:
    """Records whose content holds the magic, put together from their segments.

    The bodies are read again and found by digest: Spark may cut the files at other places than before.
    """
    owner = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    starts = parted.select("file", "at", F.struct("at", F.expr("at + length").alias("end")).alias("record"))
    owned = placed.select("file", "digest", "at").join(starts, ["file", "at"], "left").withColumn("record", F.last("record", ignorenulls=True).over(owner))
    owned = stored(owned.where(F.col("at") < F.col("record.end")).select("file", "digest", "at", F.col("record.at").alias("start")), "parts")
    bodies = _segments(spark, path).select("digest", "body").join(owned.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    parts = owned.join(bodies, "digest").groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("at", "body"))).alias("parts"))

    def parse(rows):
        for file, start, found in rows:
            yield file, start, *parse_record(MAGIC.encode().join(p["body"] for p in found))[1:]

    return map_rows(parts, "file string, at bigint, type string, id string, refers_to string, payload_bytes bigint, payload_digest string", parse)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and describe every record as read back."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, rf"<{ID}(-?\d+)>", 1).try_cast("bigint")

    return records.select(
        page("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
