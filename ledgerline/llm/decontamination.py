"""Find benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import add_columns, keeping_columns, saved, table

#: Maps bytes of UTF-8 text: A to Z to lower case; digits, a to z and bytes outside ASCII to themselves; others to spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of benchmark text that one pass over the documents holds in each worker.
BLOCK_CHARS = 8_000_000


def words(text: str) -> list[bytes]:
    """Runs of digits, letters a to z (A to Z lower-cased) and characters outside ASCII, in UTF-8."""
    return text.encode().translate(WORD_BYTES).split()


def _hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` successive word numbers."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ ids[i : i + len(out)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Benchmark:
    """Fingerprints and windows of a block of benchmark items, to be matched against documents.

    Winnowing: of every ``span - k + 1`` successive k-grams, the one with the
    smallest hash is a fingerprint. Two texts that share ``span`` words share a
    fingerprint inside them. Where a document's fingerprint equals a benchmark
    fingerprint, the hit is extended to the windows of ``span`` words around it,
    and these are compared word by word. An item shorter than ``span`` is a
    window of its own length, too short for that guarantee, so every run of
    that length in a document is looked up.
    """

    def __init__(self, items: list[tuple], span: int = 10, k: int = 5):
        self.span, self.k = span, k
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple, set]] = {}
        prints: set[int] = set()
        for item, text in items:
            found = words(text or "")
            if not found:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found], np.int32)
            n = min(span, len(ids))
            for i in range(len(ids) - n + 1):
                self.windows.setdefault(n, {}).setdefault(tuple(ids[i : i + n].tolist()), set()).add(item)
            if n == span:
                grams = _hashes(ids, k)
                prints.update(grams[self._selected(grams)].tolist())
        self.prints = np.array(sorted(prints), np.uint64)
        self.tables = {}
        for n, found in self.windows.items():
            keys = np.array(list(found), np.int32).reshape(-1, n)
            hashes = np.array([_hashes(row, n)[0] for row in keys], np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.tables[n] = hashes[order], keys[order], [found[tuple(keys[i].tolist())] for i in order]

    def _selected(self, grams: np.ndarray) -> np.ndarray:
        """Places of the k-grams that are smallest in some window of ``span - k + 1``; ties are all kept."""
        width = self.span - self.k + 1
        if len(grams) < width:
            return np.zeros(0, np.int64)
        low = grams[: len(grams) - width + 1].copy()
        for i in range(1, width):
            np.minimum(low, grams[i : i + len(low)], out=low)
        chosen = np.zeros(len(grams), bool)
        for i in range(width):
            chosen[i : i + len(low)] |= grams[i : i + len(low)] == low
        return np.flatnonzero(chosen)

    def _matches(self, ids: np.ndarray, starts: np.ndarray, n: int):
        """Those ``starts`` at which a window of ``n`` words begins, and the number of the window."""
        hashes, keys, _ = self.tables[n]
        rows = ids[starts[:, None] + np.arange(n)]
        wanted = _hashes(rows.T, n)[0] if len(starts) else np.zeros(0, np.uint64)
        at, left = np.searchsorted(hashes, wanted), np.ones(len(starts), bool)
        out_s, out_w = [], []
        while len(at) and left.any():  # more than one step only where different windows share a hash
            left &= at < len(hashes)
            left[left] = hashes[at[left]] == wanted[left]
            hit = left.copy()
            hit[left] = (keys[at[left]] == rows[left]).all(axis=1)
            out_s.append(starts[hit])
            out_w.append(at[hit])
            left &= ~hit
            at = at + 1
        return (np.concatenate(out_s), np.concatenate(out_w)) if out_s else (starts[:0], starts[:0])

    def find(self, texts: list[str]) -> tuple[list[int], list[list[tuple[int, int]]], list[set]]:
        """Word counts, hit stretches (word numbers, end exclusive) and items of each text."""
        found = [words(t) for t in texts]
        counts = [len(f) for f in found]
        # texts are laid end to end with zeros between them; zero stands for words of no benchmark
        gap = self.span
        starts = np.cumsum([0] + [c + gap for c in counts])
        ids = np.zeros(starts[-1] + gap, np.int32)
        get = self.vocabulary.get
        for start, f in zip(starts, found):
            ids[start : start + len(f)] = [get(w, 0) for w in f]
        hits = np.zeros(len(ids) + 1, np.int32)
        items: list[set] = [set() for _ in texts]
        for n in self.tables:
            if n == self.span:
                grams = _hashes(ids, self.k)
                chosen = self._selected(grams)
                chosen = chosen[np.isin(grams[chosen], self.prints)]
                tries = np.unique((chosen[:, None] - np.arange(n - self.k + 1)).ravel())
                tries = tries[(tries >= 0) & (tries <= len(ids) - n)]
            else:
                tries = np.flatnonzero(np.isin(_hashes(ids, n), self.tables[n][0]))
            at, window = self._matches(ids, tries, n)
            np.add.at(hits, at, 1)
            np.add.at(hits, at + n, -1)
            for text, w in {*zip((np.searchsorted(starts, at, "right") - 1).tolist(), window.tolist())}:
                items[text] |= self.tables[n][2][w]
        covered = np.concatenate([[0], (np.cumsum(hits[:-1]) > 0).astype(np.int8), [0]])
        edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
        spans: list[list] = [[] for _ in texts]
        for text, (a, b) in zip((np.searchsorted(starts, edges[:, 0], "right") - 1).tolist(), edges.tolist()):
            spans[text].append((a - int(starts[text]), b - int(starts[text])))
        return counts, spans, items


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> list[DataFrame]:
    """The benchmark in parts of about ``limit`` characters."""
    size = benchmark.agg(F.sum(F.char_length(text))).first()[0] or 0
    n = -(-size // limit) or 1
    part = F.pmod(F.xxhash64(item, text), F.lit(n))
    return [benchmark.filter(part == i) for i in range(n)]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    span: int = 10, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to every document.

    ``hit_spans`` are stretches of word numbers (end exclusive) that lie in a run
    of ``span`` words that the benchmark also has; ``hit_items`` names the items.
    An item with fewer words must occur whole. NULL texts and texts without
    words have no hits; items without words match nothing. Repeated items and
    documents are matched like any other. Columns with these names are replaced.

    Documents are never shuffled. The benchmark is sent to them in blocks of
    bounded size, one pass over the documents for each block.
    """
    fields = "n_words long, hit_spans array<struct<start: int, end: int>>, hit_items array<string>"
    pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    parts = _blocks(benchmark.select(item, item_text).dropna(), item, item_text, block_chars)
    for number, part in enumerate(parts):
        rows = docs.sparkSession.sparkContext.broadcast([(str(r[0]), r[1]) for r in part.collect()])

        def start(rows=rows):
            index = Benchmark(rows.value, span)

            def work(texts):
                counts, spans, items = index.find(texts)
                spans = [[{"start": a, "end": b} for a, b in s] for s in spans]
                return pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pair)), pa.array([sorted(i) for i in items], pa.list_(pa.string()))

            return work

        if number:
            docs = saved(docs.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"}), "decontamination")
        docs = add_columns(docs, text, start, fields)
        if number:
            docs = docs.withColumns({"hit_spans": F.concat("_spans", "hit_spans"), "hit_items": F.array_union("_items", "hit_items")}).drop("_spans", "_items")
    if len(parts) == 1:
        return docs
    merge = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(s)))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return docs.withColumns({"hit_spans": F.aggregate(F.array_sort("hit_spans"), none, merge), "hit_items": F.array_sort("hit_items")})


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside a benchmark passage of ten words, and the benchmark items found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, table(spark, data_dir, "benchmark")).drop("text")
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit_items")).cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "hit_spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, with their columns as they were."""
    return keeping_columns(docs, "text", lambda d: find_benchmark(d, benchmark).filter(F.size("hit_spans") == 0))
