"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import chunks, saved, table

ROWS_PER_GROUP = 50_000
#: More than the sequences of any group.
GROUP_IDS = 1 << 24
#: What groups exchange: first by their certificates, then whatever leaves room.
UNPROVEN, WITH_ROOM = "room > 0 AND (emptiest OR NOT proven)", "room > 0"
#: Entries of a worker's word cache; a full cache is emptied.
CACHE_SIZE = 700_000
PIECES = re.compile(rb"[a-z\x80-\xff]+|[^a-z\x80-\xff]+")
PACKERS = [struct.Struct(f"<{n}I").pack for n in range(64)]


class Words(dict):
    """Ids of lower-case words, worked out when first asked for.

    Words are encoded apart, which gives the tokenizer's own ids because it
    splits the texts meant for this class between letters and other characters.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        parts = PIECES.findall(word)
        if len(parts) > 1:
            found = b"".join([self[p] for p in parts])
        else:
            if word[0] > 127 or 96 < word[0] < 123:
                ids = [t.id for t in self.merge(word.decode("latin-1").translate(self.letters))]
            else:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = PACKERS[len(ids)](*ids) if len(ids) < 64 else np.array(ids, "<u4").tobytes()
        self[word] = found
        return found


class Chunks(dict):
    """Ids of any text between two spaces, worked out when first asked for; the tokenizer never joins text across a space."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = found = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return found


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of words."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.words, self.chunks = Words(self.tokenizer), Chunks(self.tokenizer)
        self.letters = {chr(c) for c in range(128)}

    def _is_plain(self, text: str) -> bool:
        """No contraction or special token, and nothing outside ASCII but simple Latin letters."""
        if "'" in text or "<|" in text:
            return False
        if text.isascii():
            return True
        new = set(text) - self.letters
        self.letters |= {
            c for c in new if "\xc0" <= c <= "\u024f" and unicodedata.category(c) in ("Ll", "Lu") and len(c.lower()) == 1 and unicodedata.is_normalized("NFC", c + c.lower())
        }
        return new <= self.letters

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) + len(self.chunks) > CACHE_SIZE:
            self.words.clear()
            self.chunks.clear()
        get = self.words.__getitem__
        out = []
        for text in texts:
            if self._is_plain(text):
                out.append(b"".join(map(get, text.lower().encode().split())))
            else:
                out.append(b"".join(map(self.chunks.__getitem__, text.split(" "))))
        return out


@functools.lru_cache(1)
def encoder_for(content: str) -> Encoder:
    """One encoder per worker process, so that its words outlast a task."""
    return Encoder(content)


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids, closed by ``end``, into pieces of ``capacity`` ids: ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer`` is the path of a tokenizer file on the driver. A NULL text is
    empty and gives one piece with the closing id alone.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    kind = docs.schema[key].dataType.simpleString()
    tail = np.array([end], "<u4").tobytes()

    def run(batches):
        encoder = encoder_for(content.value)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts):
                rows = []
                for doc, ids in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                    ids += tail
                    for i in range(0, len(ids), 4 * capacity):
                        part = ids[i : i + 4 * capacity]
                        rows.append((doc, i // (4 * capacity), i // 4, len(part) // 4, zlib.crc32(part)))
                cols = list(zip(*rows, strict=True))
                types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types, strict=True)], [key, "piece", "start", "length", "ids_crc32"])

    return docs.select(key, text).mapInArrow(run, f"{key} {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each length and its offset there. The longest go first, each into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some bin has r free places
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        above = rooms >> length
        if above:
            room = length + (above & -above).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            free[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, from dual feasible functions; ``counts[n]`` is the number of pieces of length n.

    For each k up to half the capacity, lengths over ``capacity - k`` count as a
    whole bin, those under k as nothing, the rest as they are. The bound is the
    largest of these sums, in bins.
    """
    n = np.arange(len(counts))
    number, volume = np.cumsum(counts), np.cumsum(counts * n)
    k = np.arange(capacity // 2 + 1)
    low = np.where(k > 0, volume[np.maximum(k - 1, 0)], 0)
    middle = volume[capacity - k] - low
    large = number[-1] - number[capacity - k]
    return int((large + -(-np.maximum(middle, 0) // capacity)).max())


def _pack(rows: DataFrame, groups: int, seed: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` random groups of pieces.

    ``room`` is what a piece's bin leaves free, ``proven`` says that the group can't
    do with fewer bins, ``emptiest`` that no other bin of the group has more room.
    """
    fields = [f for f in rows.schema.names if f not in ("bin", "offset", "room", "proven", "emptiest", "part")]
    rows = rows.select(*fields, F.pmod(F.xxhash64(F.lit(seed), *fields), F.lit(groups)).alias("part"))
    at = fields.index("length")

    def pack(group: pa.Table) -> pa.Table:
        lengths = group.column(at).to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths).astype(np.int64)
        proven = len(filled) == lower_bound(np.bincount(lengths, minlength=capacity + 1), capacity)
        added = {"bin": bins, "offset": offsets, "room": capacity - filled[bins], "proven": np.full(len(bins), proven), "emptiest": bins == filled.argmin()}
        for name, values in added.items():
            group = group.append_column(name, pa.array(values))
        return group

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.groupBy("part").applyInArrow(pack, f"{schema}, bin long, offset long, room long, proven boolean, emptiest boolean")


def pack(pieces: DataFrame, capacity: int = 4096, rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Put pieces into sequences of at most ``capacity``: adds ``sequence_id`` and ``offset``.

    Random groups of pieces are packed apart by best-fit decreasing, and a lower
    bound certifies those that can't be packed better. While the whole needs more
    sequences than the bound of all lengths, groups exchange pieces: those without
    a certificate put the pieces of all sequences with room into a common pool,
    certified ones only those of their emptiest sequence. The pool is dealt and
    packed anew. Once that saves nothing, gaps of certified groups are opened too,
    until that saves nothing either. Pieces must be from 1 to ``capacity`` long.
    Equal rows are separate pieces.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per possible length
        counts[length] = n
    bound, names = lower_bound(counts, capacity), pieces.columns
    groups = max(1, -(-int(counts.sum()) // rows_per_group))
    number = lambda before: (F.lit(before).cast("long") + F.col("part")) * GROUP_IDS + F.col("bin")
    now = saved(_pack(pieces, groups, 0, capacity).withColumn("_bin", number(0)), "packing")
    numbered, turn, exchanged = groups, 0, UNPROVEN
    used = now.filter("offset = 0").count() if groups > 1 else 0
    while used > bound:
        turn += 1
        pool = now.filter(exchanged)
        old, rows = pool.agg(F.count_if(F.col("offset") == 0), F.count(F.lit(1))).first()
        groups = max(1, -(-rows // rows_per_group))
        new = saved(_pack(pool.select(*names), groups, turn, capacity).withColumn("_bin", number(numbered)), "packing")
        numbered += groups
        saving = old - new.filter("offset = 0").count()
        if saving > 0:
            now, used = now.filter(f"NOT ({exchanged})").unionByName(new), used - saving
        elif exchanged == WITH_ROOM:
            break
        else:
            exchanged = WITH_ROOM
    return now.select(*names, F.col("_bin").alias("sequence_id"), "offset")


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    return pack_texts(table(spark, data_dir, "documents"), tokenizer)


def pack_texts(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Tokenize documents and pack them; see ``tokenize_pieces`` and ``pack``."""
    return pack(saved(tokenize_pieces(docs, tokenizer or default_tokenizer(), capacity), "tokens"), capacity)
