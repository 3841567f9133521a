"""Write web pages as WARC archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .rows import saved, table

VERSION = "WARC/1.1"
DATE = "2025-03-01T00:00:00Z"
#: About the size of an archive file. A reader holds one archive at a time.
ARCHIVE_BYTES = 16_000_000
#: Bits of the filter of repeated pages, 8 MB. With very many repeats, more pages are looked up exactly.
FILTER_BITS = 1 << 26
END = "\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
#: A line break within a header field, and the mark of an HTTP body sent in chunks.
FOLDED = re.compile(rb"\r\n[ \t]+")
CHUNKED = re.compile(r"(?im)^transfer-encoding:.*chunked")
GZIP = b"\x1f\x8b\x08"
RECORD = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, http_header string"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _base32(hex_text):
    """Base32 of a SHA-1 in hexadecimal, in Spark's functions: eight groups of five hexadecimal digits give four letters each."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.conv(F.substring(hex_text, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*(F.substring(F.lit(letters), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html", revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page into archives below ``path``.

    Of pages with equal bodies of at least ``revisit_from`` bytes, the one with
    the smallest key is a response; the others are revisit records that name it
    and repeat its digest and length without the body. A NULL body is empty, a
    NULL address is left out. Pages that share the smallest key are all responses.

    Repeats are found on digests alone. A page that the filter of repeats doesn't
    know is written from where it was read; the others are looked up exactly.
    """
    payload = F.coalesce(F.col(body), F.lit(""))
    rows = pages.select(F.col(key).alias("_key"), F.regexp_replace(F.col(url), r"[\r\n]", "").alias("_url"), payload.alias("_body"))
    rows = rows.withColumns({"_sha1": F.sha1(F.col("_body").cast("binary")), "_bytes": F.octet_length("_body").cast("long")})
    digests = saved(rows.drop("_body"), "archive-digests")
    large = digests.filter(F.col("_bytes") >= revisit_from)
    copies = large.groupBy("_sha1").agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    revisits = saved(large.join(copies, "_sha1").filter("_first != _key"), "archive-revisits")
    rows = _maybe_among(rows, revisits, ["_key", "_sha1"])
    alone = rows.filter("NOT _maybe").drop("_maybe")
    checked = rows.filter("_maybe").drop("_maybe").join(revisits.select("_key", "_sha1"), ["_key", "_sha1"], "left_anti")
    mean = digests.agg(F.avg("_bytes")).first()[0] or 0
    rows = alone.unionByName(checked).unionByName(revisits, allowMissingColumns=True)
    records = rows.select(F.concat(_head(), F.coalesce("_body", F.lit(""))).alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 400)))).text(path)


def _maybe_among(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_maybe``: false only if no row of ``others`` has the same ``keys``, by a bitmap of their hashes."""
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = others.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, _bit) & 1") == 1
    found = rows.withColumn("_part", part).join(F.broadcast(bitmaps), "_part", "left")  # FILTER_BITS at most
    found = found.withColumns({"_byte": byte, "_bit": (bit % 8).cast("int")})
    return found.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("_maybe"))


def _head():
    """The header of a page's record; a revisit has ``_first``."""
    again = F.col("_first").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    line = lambda label, value: F.coalesce(F.concat(F.lit(f"\r\n{label}: "), value), F.lit(""))
    return F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", name(F.col("_key"))),
        line("WARC-Date", F.lit(DATE)), line("WARC-Target-URI", F.col("_url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("_sha1")))),
        line("WARC-Refers-To", name(F.col("_first"))),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("X-Payload-Length", F.when(again, F.col("_bytes").cast("string"))),
        line("Content-Length", F.when(again, "0").otherwise(F.col("_bytes").cast("string"))), F.lit(END),
    )


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and its end, or None if its checks fail."""
    unpack, content, end = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and end < len(data):
            content.append(unpack.decompress(data[end : end + 65536]))
            end += 65536
    except zlib.error:
        return None
    return (b"".join(content), min(end, len(data)) - len(unpack.unused_data)) if unpack.eof else None


def _agrees(said: str | None, data: bytes) -> bool:
    """Whether ``data`` has the digest ``said``, such as ``sha1:`` and base32 or hexadecimal; absent or of an unknown kind, it can't disagree."""
    kind, colon, value = (said or "").partition(":")
    if not colon or kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    right = hashlib.new(kind.lower(), data).digest()
    return value.rstrip("=").upper() == base64.b32encode(right).decode().rstrip("=") or value.lower() == right.hex()


def _record(data: bytes, at: int) -> tuple[tuple | None, int] | None:
    """The record at ``at`` and where the next may begin.

    None unless its header, length and end mark are right. If only its digests
    are wrong and another record or the end follows, its place is known but its
    content isn't to be trusted: the record itself is None then.

    In a record of an HTTP response, the payload is what follows the HTTP header.
    The payload of a chunked response is left as sent and its digest isn't
    checked, because writers take it before or after joining the chunks.
    """
    if not VERSION_LINE.match(data, at):
        return None
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        return None
    fields = {}
    for text in FOLDED.sub(b" ", data[at:stop]).split(b"\r\n")[1:]:
        label, colon, value = text.partition(b":")
        if not colon:
            return None
        fields[label.strip().lower()] = value.strip().decode("utf-8", "replace")
    length = fields.get(b"content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return None
    begin = stop + 4
    end = begin + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block, said = data[begin:end], fields.get(b"warc-payload-digest")
    kind, payload, http = fields.get(b"warc-type"), block, None
    if fields.get(b"content-type", "").lower().startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = head.decode("utf-8", "replace")
    checked = kind in ("response", "resource") and not (http and CHUNKED.search(http))
    if not _agrees(fields.get(b"warc-block-digest"), block) or checked and not _agrees(said, payload):
        known = end + 4 == len(data) or VERSION_LINE.match(data, end + 4)
        return (None, end + 4) if known else None
    size = fields.get(b"x-payload-length", "") if kind == "revisit" else str(len(payload))
    size = int(size) if size.isascii() and size.isdigit() else None
    said = said.removeprefix("sha1:") if said else None
    return (kind, fields.get(b"warc-record-id"), fields.get(b"warc-target-uri"), fields.get(b"warc-refers-to"), said, size, payload, http), end + 4


def salvage(data: bytes):
    """Yield ``(offset, length, record)`` over a whole archive; ``record`` is None for a gap that could not be read.

    The archive may be plain or made of gzip members. Where a record or member
    fails its checks, reading goes on at the next place where a version line or
    a member begins that passes them; the bytes between are one gap. A record
    whose digest alone is wrong is skipped whole, with any record quoted in it.
    """
    at, bad = 0, None
    while at < len(data):
        found = []
        if data.startswith(GZIP, at) and (member := _member(data, at)):
            content, after = member
            inner = 0
            while inner < len(content) and (one := _record(content, inner)) and one[0]:
                found.append(one[0])
                inner = one[1]
            if inner < len(content) or not content:
                found = [r for _, _, r in salvage(content)] if content else []
        elif (one := _record(data, at)) and one[0]:
            found, after = [one[0]], one[1]
        else:
            if bad is None:
                bad = at
            if one:
                at = one[1]
                continue
            line = VERSION_LINE.search(data, at + 1)
            places = [p for p in (line.start() if line else -1, data.find(GZIP, at + 1)) if p >= 0]
            at = min(places, default=len(data))
            continue
        if bad is not None:
            yield bad, at - bad, None
            bad = None
        for record in found:
            yield at, after - at, record
        at = after
    if bad is not None:
        yield bad, len(data) - bad, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, with ``archive``, ``offset`` and ``length``.

    Damaged stretches are rows too: their ``record_type`` is ``quarantined`` and
    their other record columns are NULL, so nothing is lost without a trace.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def run(batches):
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, size = [], 0
                for offset, length, record in salvage(data.as_py()):
                    rows.append((name, offset, length, *(record or ("quarantined", *[None] * 7))))
                    size += length
                    if size > 4_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return files.mapInArrow(run, f"archive string, offset long, length long, {RECORD}")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    types = [text, number, number, text, text, text, text, text, number, pa.binary(), text]
    names = ["archive", "offset", "length", *(f.split()[0] for f in RECORD.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into WARC archives and read them back: one row per page with its payload's size, digest and record type."""
    path = work_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "archive", "offset"
    )
