"""Write web pages as WARC archives and read such archives back.

Archives are gzip files that Spark's own text sink and source write and read, so they can lie in any
store that Spark reaches and a repeated task leaves no half-written file. Each task writes and reads
its files from start to end and holds one record at a time.

A page's body is sent in chunks, as a server would, and a record longer than a segment is cut: its
continuation records name the first one and carry a number. Reading gathers a record's segments by
that name, puts them in order, checks the length of the whole and undoes the chunks. A page whose body
was already stored is a revisit that refers to the stored record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
LEAST_REVISIT = 100  # bytes of a body that is worth a revisit record
SALTS = 64  # parts that the copies of one body are dealt into
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, digest string, "
    "origin_id string, segment long, total_length long, block binary"
)
FIELDS = ["WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Refers-To", "WARC-Payload-Digest", "WARC-Segment-Origin-ID"]


class Record(NamedTuple):
    """Named fields of a record, in lower case, and its block."""

    fields: dict[str, str]
    block: bytes


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunks: each with its length in hexadecimal before it, then an empty one."""
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(framed: bytes) -> bytes:
    """The body within chunks; extensions and trailers are passed over. Raises ``ValueError`` if it is cut short."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if len(framed) < at:
            raise ValueError("a chunk is cut short")
        parts.append(framed[end + 2 : at - 2])


def http_body(block: bytes) -> tuple[bytes, int | None]:
    """Body of an HTTP response and its stated length, null if it comes in chunks."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if b"chunked" in fields.get(b"transfer-encoding", b""):
        return unchunked(body), None
    length = fields.get(b"content-length", b"").strip()
    return body, int(length) if length.isdigit() else None


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in [*fields, ("Content-Length", len(block))] if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def stored_once(pages: DataFrame, key: str, url: str, html: str, least: int) -> DataFrame:
    """Pages as rows ``key, url, body, digest, record_id, refers_to``; the latter is null unless it is a revisit.

    Of equal bodies of at least ``least`` bytes, the row with the lowest key is stored. Copies of one body
    are dealt into parts by key; each part has one row in the search for the lowest, so that no task gets
    all copies.
    """
    body = F.coalesce(F.encode(F.col(html), "utf-8"), F.lit(b""))
    given = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"))
    given = given.withColumn("digest", F.sha2("body", 256)).withColumn("salt", F.pmod(F.xxhash64("key", "url"), F.lit(SALTS)))
    parts = given.groupBy("digest", "salt").agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "salt")).alias("lead"))
    lead = F.min("lead").over(Window.partitionBy("digest")).alias("lead")
    dealt = given.join(parts.select("digest", "salt", lead), ["digest", "salt"])
    within = Window.partitionBy("digest", "salt").orderBy(F.col("key").asc_nulls_last())
    dealt = dealt.withColumn("copy", F.row_number().over(within))

    def name(key: F.Column, salt: F.Column, copy: F.Column) -> F.Column:
        parts = [F.coalesce(key.cast("string"), F.lit("")), F.substring("digest", 1, 16), salt.cast("string"), copy.cast("string")]
        return F.concat(F.lit("<urn:page:"), F.concat_ws(":", *parts), F.lit(">"))

    own = name(F.col("key"), F.col("salt"), F.col("copy"))
    first = name(F.col("lead.key"), F.col("lead.salt"), F.lit(1))
    again = (F.octet_length("body") >= least) & (own != first)
    return dealt.select("key", "url", "body", "digest", own.alias("record_id"), F.when(again, first).alias("refers_to"))


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
    least_revisit: int = LEAST_REVISIT,
    written_at: dt.datetime | None = None,
) -> None:
    """Write a WARC record for every row of ``pages`` into new archives in ``folder``.

    A null ``html`` is an empty body; a null URL leaves the record without one. The key is part of the
    record's name (see :func:`key_of`). Repeated rows are records of their own, all but the first
    revisits. Other columns are left out.
    """
    date = (written_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                address = row["url"] and "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"])
                fields = [("WARC-Target-URI", address), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{row['digest']}")]
                fields += [("Content-Type", "application/http;msgtype=response")]
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                if row["refers_to"]:
                    fields += [("WARC-Type", "revisit"), ("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", row["refers_to"])]
                    block = head + b"Content-Length: %d\r\n\r\n" % len(row["body"])
                    records.append(_record([("WARC-Record-ID", row["record_id"]), *fields], block))
                    continue
                block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(row["body"])
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                number = 1 if len(parts) > 1 else None
                records.append(_record([("WARC-Record-ID", row["record_id"]), ("WARC-Type", "response"), *fields, ("WARC-Segment-Number", number)], parts[0]))
                for number, part in enumerate(parts[1:], 2):
                    own = [("WARC-Record-ID", f"{row['record_id'][:-1]}:part:{number}>"), ("WARC-Type", "continuation"), ("WARC-Date", date)]
                    own += [("WARC-Segment-Origin-ID", row["record_id"]), ("WARC-Segment-Number", number)]
                    own += [("WARC-Segment-Total-Length", len(block) if number == len(parts) else None)]
                    records.append(_record(own, part))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = stored_once(pages, key, url, html, least_revisit).mapInArrow(build, "record binary")
    text = records.select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def parse_records(lines: Iterator[bytes]) -> Iterator[Record]:
    """Records of archives given line by line, without the line ends. Raises ``ValueError`` if one is damaged."""
    fields: dict[str, str] | None = None
    head: list[bytes] = []
    block: list[bytes] = []
    missing = 0
    for line in lines:
        if fields is not None:
            block.append(line)
            missing -= len(line) + 1
        elif line.strip() or head:
            if not head and not line.startswith(b"WARC/"):
                raise ValueError(f"no record starts at {line[:80]!r}")
            head.append(line.strip())
            if head[-1]:
                continue
            fields = {k.strip().lower(): v.strip() for k, _, v in (h.decode("utf-8", "replace").partition(":") for h in head[1:-1])}
            missing = int(fields["content-length"])
        if fields is not None and missing <= 0:
            # Two line ends follow a block; they end its last line and are skipped as empty ones.
            data = b"\n".join([*block, b""])
            yield Record(fields, data[: int(fields["content-length"])])
            fields, head, block = None, [], []
    if fields is not None or head:
        raise ValueError("an archive ends within a record")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip archives in ``folder``, segments apart, as ``RECORD_SCHEMA``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        rows, size = [], 0
        for record in parse_records(line for batch in batches for line in batch.column(0).to_pylist()):
            get = record.fields.get
            number, total = (get(f"warc-segment-{n}") for n in ("number", "total-length"))
            rows.append((*(get(f.lower()) for f in FIELDS), number and int(number), total and int(total), record.block))
            size += len(record.block)
            if size > 1 << 22 or len(rows) == 5000:
                yield batch_of(rows, names)
                rows, size = [], 0
        if rows:
            yield batch_of(rows, names)

    def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.string()] * 6 + [pa.int64()] * 2 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(parse, RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records of the gzip archives in ``folder``: name, type, URI, ``refers_to``, ``digest``, ``payload``, its length.

    ``digest`` is the stated one, with its algorithm before a colon. A revisit has a null ``payload``; its
    ``payload_bytes`` is the length that it states. Segments may lie in different archives; a record whose
    segments are missing or do not add up to the stated length raises an error. Only segments are
    shuffled, and each record's must fit into one row, as its payload does.
    """
    records = read_records(spark, folder)
    named = ["record_type", "uri", "refers_to", "digest"]
    whole = records.where(F.col("segment").isNull()).select(
        "record_id", *named, F.array("block").alias("blocks"), F.octet_length("block").cast("long").alias("total"), F.lit(1).cast("long").alias("last")
    )
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block")))
    cut = (
        records.where(F.col("segment").isNotNull())
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(*(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in named), ordered.alias("parts"), F.max("total_length").alias("total"))
        .select("record_id", *named, F.col("parts.block").alias("blocks"), "total", F.element_at("parts", -1)["segment"].alias("last"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, lengths = [], []
            for name, kind, blocks, total, last in zip(*(batch.column(i).to_pylist() for i in (0, 1, 5, 6, 7)), strict=True):
                block = b"".join(blocks)
                if len(block) != total or len(blocks) != last:
                    raise ValueError(f"segments are missing of record {name}")
                body, stated = http_body(block) if block.startswith(b"HTTP/") else (block, None)
                payloads.append(None if kind == "revisit" else body)
                lengths.append(stated if kind == "revisit" else len(body))
            columns = [*batch.columns[:5], pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "payload", "payload_bytes"])

    schema = "record_id string, record_type string, uri string, refers_to string, digest string, payload binary, payload_bytes long"
    return whole.unionByName(cut).mapInArrow(decode, schema)


def key_of(record_id: F.Column) -> F.Column:
    """The page key within a record's name, as text; null if the page had none."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(.*):[0-9a-f]{16}:\d+:\d+>$", 1), F.lit(""))


ARCHIVED_PAGES_SQL = """WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS body FROM pages),
f AS (SELECT *, CASE WHEN octet_length(body) >= 100 THEN min(page_id) OVER (PARTITION BY body) ELSE page_id END AS lead FROM p)
SELECT page_id, octet_length(body) AS payload_bytes, sha256(body) AS payload_digest,
  CASE WHEN page_id = lead THEN 'response' ELSE 'revisit' END AS record_type, CASE WHEN page_id <> lead THEN lead END AS refers_to
FROM f"""
