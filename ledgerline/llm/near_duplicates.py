"""Join documents by the Jaccard similarity of their word runs, with a MinHash LSH forest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import chunks, groups, saved, table

RUN = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 12
RECALL = 0.995
#: Texts of a family that one task compares with as many others.
BLOCK = 512
CHUNK = 400_000


def runs(texts: list[str], size: int = RUN) -> list[np.ndarray]:
    """Distinct 64-bit hashes of the runs of ``size`` lower-cased words of each text; a shorter text is one run."""
    import xxhash

    digest, known, out = xxhash.xxh3_64_intdigest, {}, []
    for text in texts:
        words = text.lower().encode().split()
        ids = np.array([known[w] if w in known else known.setdefault(w, digest(w)) for w in words], np.uint64)
        n = min(size, len(ids))
        h = np.zeros(len(ids) - n + 1 if n else 0, np.uint64)
        for i in range(n):
            h = (h ^ ids[i : i + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
        out.append(np.unique(h))
    return out


def prefix_depth(trees: int = TREES, most: int = DEPTH, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Matched prefixes are shortened from ``most`` until pairs at ``similarity`` share one in some tree with chance ``recall``."""
    depth = most
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _signatures(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """For each set and tree, the hash of the first ``depth`` MinHash values on the path from the tree's root."""
    rng = np.random.default_rng(11)
    factors, shifts = rng.integers(0, 2**32, (trees, depth), np.uint64) | np.uint64(1), rng.integers(0, 2**32, (trees, depth), np.uint64)
    joined = np.concatenate(sets)
    values = (joined ^ joined >> np.uint64(29)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.zeros((len(sets), trees), np.uint64)
    for tree in range(trees):
        path = np.full(len(sets), tree, np.uint64)
        for level in range(depth):
            low = np.minimum.reduceat(values * np.uint32(factors[tree, level]) + np.uint32(shifts[tree, level]), starts)
            path = (path ^ low) * np.uint64(0x9E3779B97F4A7C15)
            path ^= path >> np.uint64(31)
        out[:, tree] = path
    return out


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is joined to) for the ends of ``a``-``b`` links.

    Each round links every node to the smallest of its neighbours, first among
    the larger and then among the smaller ones, until nothing changes. Links are
    reduced by aggregation, so a node with very many neighbours is no hot spot.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links")
    total = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.filter("b > a").join(low, "a").select(F.col("m").alias("a"), "b").filter("a < b").distinct()
        low = large.groupBy(F.col("b").alias("n")).agg(F.min("a").alias("m"))
        small = large.join(low, large["b"] == low["n"]).select(F.col("m").alias("m"), F.explode(F.array("a", "b")).alias("b"))
        links = saved(small.filter("m < b").select(F.col("m").alias("a"), "b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == total:
            break
        total = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _compare(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, by exact counts of common values."""
    if len(left) * len(right) <= 4:
        return np.array([[_jaccard(a, b) >= similarity for b in right] for a in left])
    sizes = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), [*sizes[0], *sizes[1]])
    inner = rows < len(left)
    shared = np.isin(np.arange(len(values)), column[inner]) & np.isin(np.arange(len(values)), column[~inner])
    place = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column, inner = rows[keep], place[column[keep]], inner[keep]
    common = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column, inner = rows[order], column[order], inner[order]
    for begin in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [begin, begin + 2048])
        r, c, i = rows[a:b], column[a:b] - begin, inner[a:b]
        x, y = np.zeros((len(left), 2048), np.float32), np.zeros((len(right), 2048), np.float32)
        x[r[i], c[i]] = 1
        y[r[~i] - len(left), c[~i]] = 1
        common += x @ y.T
    return common >= similarity * (sizes[0][:, None] + sizes[1] - common) - 1e-4


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def _forest(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Those links that first connect two groups of places; the others add nothing to what is connected."""
    parent: dict[int, int] = {}

    def top(i):
        while parent.setdefault(i, i) != i:
            parent[i] = i = parent[parent[i]]
        return i

    out = []
    for a, b in zip(left, right, strict=True):
        x, y = top(a), top(b)
        if x != y:
            parent[x] = y
            out.append((a, b))
    return out


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``class_id`` of the documents it is linked to, directly or through others, and its number of links.

    Two documents are linked if their sets of five-word runs are similar enough.
    Documents with equal sets form one text. Texts whose signatures share a
    prefix in some tree of the forest form a family; within a family all texts are
    compared exactly, block against block, so no task holds a large family and
    pairs are counted where they are found, never written out. ``class_id`` is
    the smallest key of the class. A document without words, or with a NULL text,
    has no links and is a class of its own. A document with a NULL key is linked
    to equal texts only. Rows that share a key are separate documents.
    ``text_hash`` is Spark's 64-bit hash of the text.
    """
    depth = prefix_depth(similarity=similarity, recall=recall)
    kind = docs.schema[key].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts, CHUNK):
                sets = runs(texts[a:b])
                full = [i for i, found in enumerate(sets) if len(found)]
                paths: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, _signatures([sets[i] for i in full], TREES, depth).view(np.int64).tolist(), strict=True):
                        paths[i] = row
                rows = batch.slice(a, b - a)
                content = pa.array([_content(s) if len(s) else None for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), content, pa.array(paths, pa.list_(pa.int64()))], ["key", "text_hash", "content", "paths"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = saved(source.mapInArrow(sign, f"key {kind}, text_hash long, content long, paths array<long>"), "signatures")
    texts = signed.dropna(subset=["content"]).groupBy("content").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"), F.first("paths").alias("paths"))
    texts = saved(texts, "texts")

    nodes = texts.select("content", F.explode("paths").alias("path"))
    heads = nodes.groupBy("path").agg(F.min("content").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    families = saved(components(nodes.join(heads, "path").select("a", F.col("content").alias("b"))), "families")
    sizes = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "root").join(texts.select(F.col("content").alias("node"), "copies", "first"), "node")

    def read_sets(batches):
        for batch in batches:
            nodes, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(4).to_pylist()]
            for a, b in chunks(texts, CHUNK):
                sets = [s.tobytes() if len(s) and _content(s) == n else None for n, s in zip(nodes[a:b], runs(texts[a:b]), strict=True)]
                rows = batch.slice(a, b - a)
                out = pa.RecordBatch.from_arrays([*(rows.column(i) for i in range(4)), pa.array(sets, pa.binary())], ["node", "root", "blocks", "copies", "runs"])
                yield out.filter(out.column(4).is_valid())

    sets = members.join(source.select("key", "text"), F.col("key") == F.col("first")).select("node", "root", "blocks", "copies", "text")
    sets = sets.mapInArrow(read_sets, "node long, root long, blocks int, copies long, runs binary").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = sets.select("root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "node", "copies", "runs")
    found = pairs.repartition("root", "x", "y").sortWithinPartitions("root", "x", "y").mapInArrow(_matcher(similarity), "node long, links long, peer long")
    found = saved(found, "matches")

    classes = components(found.filter("peer IS NOT NULL").select(F.col("node").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = texts.select("content", "copies", "first").join(classes.withColumnRenamed("node", "content"), "content", "left").join(links.withColumnRenamed("node", "content"), "content", "left")
    known = known.withColumn("root", F.coalesce("root", "content"))
    smallest = known.groupBy("root").agg(F.min("first").alias("class_id"))
    known = known.join(smallest, "root").select("content", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.drop("paths").join(known, "content", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_hash"
    )


def _content(values: np.ndarray) -> int:
    """One signed number for a whole set of sorted hashes."""
    mixed = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return int(np.bitwise_xor.reduce(mixed ^ mixed >> np.uint64(27)).view(np.int64))


def _matcher(similarity: float):
    """Compare the texts of one pair of blocks: yields each text's number of links, and links enough to connect what is connected."""

    def match(batches):
        rows: list[tuple] = []
        for group in groups(batches, 3):
            names = group.column_names
            x, y = group.column(1)[0].as_py(), group.column(2)[0].as_py()
            block, node, copies, sets = (group.column(names.index(c)).to_pylist() for c in ("block", "node", "copies", "runs"))
            places = {}
            for i, n in enumerate(node):
                places.setdefault(n, i)
            sets = {i: np.frombuffer(sets[i], np.uint64) for i in places.values()}
            left, right = [i for i in places.values() if block[i] == x], [i for i in places.values() if block[i] == y]
            if not left or not right:
                continue
            similar = _compare([sets[i] for i in left], [sets[i] for i in right], similarity)
            weight = np.array([copies[i] for i in left]), np.array([copies[i] for i in right])
            if x == y:
                np.fill_diagonal(similar, False)
            counts = [*zip(left, similar @ weight[1], strict=True)] + ([*zip(right, weight[0] @ similar, strict=True)] if x != y else [])
            rows += [(node[i], int(n), None) for i, n in counts if n]
            a, b = np.nonzero(similar)
            rows += [(node[i], 0, node[j]) for i, j in _forest([left[i] for i in a.tolist()], [right[i] for i in b.tolist()])]
            if len(rows) > 10_000:
                yield _match_batch(rows)
                rows = []
        yield _match_batch(rows)

    return match


def _match_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "peer"])


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return join_similar(table(spark, data_dir, "documents").select("doc_id", "text"))


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Of each class of similar documents, the one with the smallest key; repeated rows are reduced to one."""
    found = join_similar(docs, key, text)
    extra = found.filter(F.col(key) != F.col("class_id")).select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.withColumn("_own", F.xxhash64(text))
    rows = rows.join(extra, (F.col(key) == F.col("_key")) & (F.col("_own") == F.col("_hash")), "left_anti")
    return rows.dropDuplicates([key, "_own"]).select(*docs.columns)
