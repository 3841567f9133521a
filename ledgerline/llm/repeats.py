"""Remove long passages that occur more than once in a corpus, found by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .rows import chunks, saved, table

#: Bytes of a gram. Every window is filed under the gram in it that hashes lowest.
GRAM = 32
#: Bytes of a text that are looked at together.
BLOCK = 8_000_000
#: Bytes whose suffixes a task sorts at once; three ranks below this size fit into one 64-bit key.
SORTED = 3_000_000
#: Turns bytes into numbers for the rolling hash.
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every place on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), dtype=np.uint64)])
    out = (sums[GRAM:] - sums[:-GRAM]) * _powers(pow(BASE, -1, 2**64), len(data) - GRAM + 1)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def stretches(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Successive windows of ``length`` bytes that are filed under the same gram: text number, first and last start, gram hash, digest of all their bytes."""
    data = b"".join(texts)
    if len(data) < length:
        return
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    # the place in the low bits makes the leftmost of equal grams the lowest
    places = np.uint64((1 << 24) - 1)
    low = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - width + reach], low[width - reach :]) & places
    ends = np.cumsum([len(t) for t in texts])
    inside = np.ones(len(data), bool)
    for end in ends.tolist():
        inside[max(0, end - length + 1) : end] = False
    inside = inside[: len(low)]
    new = np.concatenate([[True], (low[1:] != low[:-1]) | ~inside[:-1]]) & inside
    old = np.concatenate([(low[1:] != low[:-1]) | ~inside[1:], [True]]) & inside
    first, last = np.flatnonzero(new), np.flatnonzero(old)
    text = np.searchsorted(ends, first, "right")
    begin = (ends - [len(t) for t in texts])[text]
    digest = xxhash.xxh3_128_digest
    grams = hashes[low[first]].view(np.int64)
    for t, a, b, g, at in zip(text.tolist(), first.tolist(), last.tolist(), grams.tolist(), begin.tolist()):
        yield t, a - at, b - at, g, digest(data[a : b + length])


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of every suffix in sorted order, for numbers from 1 on, by the difference cover {1, 2} of 3.

    Suffixes that start at places 1 and 2 of every three are sorted by their first
    three numbers; where these don't tell all apart, the names of the triples
    are a shorter text whose suffixes are sorted in the same way. A suffix at
    place 0 is a number before a sorted suffix, so one more sort orders these. The
    two orders are merged by counting, for each suffix of one, those of the other before it.
    """
    n = len(text)
    if n < 3:
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        ranks = np.empty(n, np.int64)
        ranks[order] = np.arange(n)
        return ranks
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    base = int(padded.max()) + 1
    zero, one, two = np.arange(0, n, 3), np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    names, found = np.unique((padded[sample] * base + padded[sample + 1]) * base + padded[sample + 2], return_inverse=True)
    if len(names) < len(sample):
        found = suffix_ranks(found + 1)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = found + 1
    size = len(sample) + 2

    by_one = lambda at: padded[at] * size + ranks[at + 1]
    by_two = lambda at: (padded[at] * base + padded[at + 1]) * size + ranks[at + 2]
    zero = zero[np.argsort(by_one(zero), kind="stable")]
    one, two = one[np.argsort(ranks[one])], two[np.argsort(ranks[two])]
    zero_in_one, zero_in_two = np.searchsorted(by_one(one), by_one(zero)), np.searchsorted(by_two(two), by_two(zero))
    out = np.empty(n + 1, np.int64)
    out[zero] = np.arange(len(zero)) + zero_in_one + zero_in_two
    before = np.bincount(zero_in_one, minlength=len(one) + 1).cumsum()
    out[one] = ranks[one] - 1 + before[:-1]
    before = np.bincount(zero_in_two, minlength=len(two) + 1).cumsum()
    out[two] = ranks[two] - 1 + before[:-1]
    return out[:n] - (n % 3 == 1)  # the empty suffix at the end took part as a place 1


def repeated_windows(bodies: list[bytes], length: int) -> list[tuple[int, int] | None]:
    """First and last start in each body of windows that occur at another place in any of them."""
    data = np.frombuffer(b"".join([*bodies, bytes(8)]), np.uint8)
    ranks = suffix_ranks(data[:-8].astype(np.int64) + 1)
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    body = np.repeat(np.arange(len(bodies)), counts)
    starts = np.arange(len(body)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[body] + starts
    order = np.argsort(ranks[at])
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    a, b = at[order[:-1]], at[order[1:]]
    same = np.arange(len(a))
    for offset in (*range(length - 8, 0, -8), 0):  # neighbours in sorted order tend to differ late
        same = same[eight[a[same] + offset] == eight[b[same] + offset]]
    hit = np.unique(np.concatenate([order[same], order[same + 1]]))
    found: list = [None] * len(bodies)
    if len(hit):
        first = np.flatnonzero(np.concatenate([[True], body[hit[1:]] != body[hit[:-1]]]))
        last = np.append(first[1:], len(hit)) - 1
        for i, a, b in zip(body[hit[first]].tolist(), starts[hit[first]].tolist(), starts[hit[last]].tolist()):
            found[i] = a, b
    return found


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """(key, text) rows as the stretches of their texts."""

    def run(batches):
        for batch in batches:
            keys, bodies = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            # a text longer than a block is looked at in blocks that share all but one byte of a window
            parts = [(k, at, t[at : at + BLOCK + length - 1]) for k, t in zip(keys, bodies, strict=True) for at in range(0, max(len(t) - length + 1, 0), BLOCK)]
            for a, b in chunks([p[2] for p in parts]):
                rows = [(parts[a + t][0], g, d, parts[a + t][1] + i, parts[a + t][1] + j) for t, i, j, g, d in stretches([p[2] for p in parts[a:b]], length)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "gram", "digest", "first", "last"])

    return texts.mapInArrow(run, "key binary, gram long, digest binary, first long, last long")


def _bodies(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """The bytes of the asked stretches, taken from one copy of each text."""
    places = asked.groupBy("key").agg(F.collect_list(F.struct("gram", "first", "last", "alone", "crowded")).alias("places"))
    one = F.explode("places").alias("p")
    body = F.substring(F.col("text").cast("binary"), (F.col("p.first") + 1).cast("int"), (F.col("p.last") - F.col("p.first") + length).cast("int"))
    joined = texts.dropDuplicates(["key"]).join(places, "key").select("key", "text", one)
    return joined.select("key", "p.gram", "p.first", "p.alone", "p.crowded", body.alias("body"))


def _sorted_suffixes(bodies: DataFrame, length: int) -> DataFrame:
    """Repeated windows among stretches of the same gram, by sorting their suffixes."""
    columns = ["gram", "key", "first", "alone", "body"]

    def portions(rows):
        """Rows of whole grams, together no longer than a task sorts at once."""
        held, size = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            group = list(group)
            own = sum(len(r[4]) for r in group)
            if held and size + own > SORTED:
                yield held
                held, size = [], 0
            held += group
            size += own
        if held:
            yield held

    def run(batches):
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for held in portions(rows):
            found = repeated_windows([r[4] for r in held], length)
            hits = [(r[1], r[2] + f[0], r[2] + f[1] + length) for r, f in zip(held, found, strict=True) if f and r[3]]
            if hits:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*hits)], ["key", "start", "end"])

    ordered = bodies.filter(~F.col("crowded")).select(*columns).repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(run, "key binary, start long, end long")


def _counted_windows(bodies: DataFrame, length: int) -> DataFrame:
    """The same for grams with more stretches than a task can sort: every window is counted by its digest, wherever it is."""

    def run(batches):
        for batch in batches:
            for key, first, alone, body in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                n = len(body) - length + 1
                digests = [xxhash.xxh3_128_digest(body[i : i + length]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests), pa.repeat(pa.scalar(key, pa.binary()), n), pa.repeat(first, n), pa.array(range(first, first + n), pa.int64()), pa.repeat(alone, n)],
                    ["window", "key", "first", "start", "alone"],
                )

    crowded = bodies.filter("crowded").select("key", "first", "alone", "body")
    windows = crowded.mapInArrow(run, "window binary, key binary, first long, start long, alone boolean")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = windows.filter("alone").join(repeated, "window", "left_semi").groupBy("key", "first")
    return found.agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("first")


def find_repeats(texts: DataFrame, length: int, sorted_bytes: int = SORTED) -> DataFrame:
    """Spans of (key, text) rows, equal texts having equal keys, that lie in a window of ``length`` bytes found at another place too."""
    found = saved(_stretches(texts, length), "repeats-stretches")
    place = F.min(F.struct("key", "first", "last"))
    contents = saved(found.groupBy("gram", "digest").agg(F.count(F.lit(1)).alias("n"), place.alias("at")), "repeats-contents")
    # a stretch whose bytes occur twice is repeated whole
    whole = found.join(contents.filter("n > 1"), ["gram", "digest"], "left_semi").select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # others may still share windows with different stretches of the same gram
    grams = contents.groupBy("gram").agg(F.count(F.lit(1)).alias("contents"), F.min("n").alias("least")).filter("contents > 1 and least = 1")
    crowded = F.col("contents") > sorted_bytes // (2 * length)
    asked = contents.join(grams, "gram").select("gram", "at.*", (F.col("n") == 1).alias("alone"), crowded.alias("crowded"))
    bodies = saved(_bodies(texts, asked, length), "repeats-bodies")
    return whole.unionByName(_sorted_suffixes(bodies, length)).unionByName(_counted_windows(bodies, length))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400, sorted_bytes: int = SORTED) -> DataFrame:
    """Add ``repeats`` and ``kept`` to every document: removed byte spans and the bytes that are left.

    A byte of a text, in UTF-8, is removed if it lies in a run of ``length`` bytes
    that also starts anywhere else in the corpus, in the same document or another.
    Runs are judged on the texts as given, so all copies of a passage go. Spans are
    as long as can be, with the end exclusive. As a cut may fall inside a character, what
    is left is binary. NULL texts are empty; repeated rows are copies of each other; an
    empty table stays empty. Columns of these two names are replaced.

    Equal runs contain the same lowest gram. So runs are filed under it, and only
    those that share a gram are compared: suffixes of their surroundings are sorted by
    the difference-cover method, and neighbours in that order are compared. Where a
    gram has more surroundings than a task can sort, runs are counted by digest.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.unhex(F.md5(body.cast("binary")))
    texts = docs.select(key.alias("key"), body.alias("text")).filter(F.octet_length("text") >= length)
    spans = find_repeats(texts, length, sorted_bytes).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    rest = docs.drop("repeats", "kept")
    joined = rest.withColumn("_key", key).join(spans.withColumnRenamed("key", "_of"), F.col("_key") == F.col("_of"), "left").drop("_key", "_of")
    return cut_out(joined, text, "_spans")


def cut_out(docs: DataFrame, text: str, spans: str) -> DataFrame:
    """Merge each row's sorted spans into ``repeats`` and put what lies outside them in ``kept``."""
    at, of = docs.columns.index(text), docs.columns.index(spans)
    columns = [i for i, c in enumerate(docs.columns) if c != spans]
    schema = StructType([*docs.drop(spans).schema, *StructType.fromDDL("repeats array<struct<start: long, end: long>>, kept binary")])
    pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            repeats, kept = [], []
            for body, found in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(of).to_pylist(), strict=True):
                merged: list[dict] = []
                for s in found or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                edges = [0, *(e for s in merged for e in (s["start"], s["end"])), None]
                repeats.append(merged)
                kept.append(b"".join((body or b"")[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in columns), pa.array(repeats, pair), pa.array(kept, pa.binary())], schema.names)

    return docs.mapInArrow(run, schema)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    found = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
