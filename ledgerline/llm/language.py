"""Name the language of whole texts from n-gram filters that answer for all languages at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .rows import add_columns, chunks, fold, table

GRAM = 4
HASHES = 3
SLOTS = 2**20
#: Labelled texts that a fit reads at most, about.
SAMPLE = 20_000
#: Most frequent n-grams that each language keeps.
GRAMS_PER_LANGUAGE = 40_000
#: An n-gram belongs to the languages in which it is at least this share as frequent as in the one where it is most frequent.
SHARE = 0.2
CHUNK = 400_000
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def grams(text: str) -> np.ndarray:
    """Every run of four bytes of the lower-cased text as a number; what isn't a letter counts as one space."""
    return _windows(_letters(text))


def _letters(text: str) -> bytes:
    # in UTF-8, bytes from 128 on belong to characters outside ASCII
    return b" " + b" ".join(text.lower().encode().translate(LETTER_BYTES).split()) + b" "


LETTER_BYTES = bytes(b if b > 127 or 96 < b < 123 else 32 for b in range(256))


def _windows(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24 if len(b) >= GRAM else np.zeros(0, np.uint32)


def _slots(g: np.ndarray, i: int) -> np.ndarray:
    h = (g ^ (g >> np.uint32(15))) * MIX[i]
    return (h ^ (h >> np.uint32(13))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - SLOTS.bit_length() + 1)


@dataclass
class LanguageFilter:
    """Bloom filters of all languages in one table: bit l of a slot belongs to language l.

    The AND of an n-gram's slots is the set of languages that have it, some of
    them by chance. The chance is known from how full each language's filter is,
    and is taken out of the counts of a text before languages are compared.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, found: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(found)
        masks = np.zeros(SLOTS, np.min_scalar_type(2 ** max(1, len(languages)) - 1))
        for bit, name in enumerate(languages):
            for i in range(HASHES):
                masks[_slots(found[name], i)] |= masks.dtype.type(1 << bit)
        filled = [np.count_nonzero(masks >> masks.dtype.type(bit) & masks.dtype.type(1)) / SLOTS for bit in range(len(languages))]
        return cls(languages, masks, np.array(filled) ** HASHES)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and its share of the corrected counts; ``und`` and 0 for texts without a letter."""
        names, scores = [], []
        for a, b in chunks(texts, CHUNK):
            data = [_letters(t) for t in texts[a:b]]
            ends = np.cumsum([len(d) for d in data])
            starts = ends - [len(d) for d in data]
            g = _windows(b"".join(data) + b"   ")
            held = self.masks[_slots(g, 0)]
            for i in range(1, HASHES):
                held &= self.masks[_slots(g, i)]
            # runs that reach into the next text begin with the last three bytes of a text
            for back in range(1, GRAM):
                held[np.maximum(ends - back, starts)] = 0
            total = np.maximum(ends - starts - GRAM + 1, 1)
            one = held.dtype.type(1)
            counts = np.stack([np.add.reduceat((held >> held.dtype.type(bit) & one).astype(np.int64), starts) for bit in range(len(self.languages))], 1) if self.languages else np.zeros((len(data), 0))
            counts = np.maximum((counts - total[:, None] * self.chance) / (1 - self.chance), 0)
            whole = counts.sum(1)
            for text, row, s in zip(texts[a:b], counts, whole, strict=True):
                known = len(row) and any(c.isalpha() for c in text)
                names.append(self.languages[int(row.argmax())] if known else "und")
                scores.append(float(row.max() / s) if known and s > 0 else 0.0)
        return names, scores


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageFilter:
    """Learn the filter from about ``sample`` texts with a language, chosen by a hash of the text.

    NULL texts and languages teach nothing. Without labelled texts, the filter
    knows no language and predicts ``und``.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    total = rows.count()
    if total > sample:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * sample / total))

    def count(batches):
        for batch in batches:
            by: dict[str, list[np.ndarray]] = {}
            for name, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by.setdefault(name, []).append(grams(t))
            for name, found in by.items():
                g, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(g)), pa.array(g.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    counts = counts.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter((F.col("n") > 1) & (F.col("rate") >= SHARE * F.col("most")))
    top = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = counts.withColumn("at", top).filter(F.col("at") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()
    return LanguageFilter.build({name: part["gram"].to_numpy().astype(np.uint32) for name, part in kept.groupby("lang")})


def detect(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; a text without letters, or NULL, is ``und`` with score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(texts):
            names, scores = sent.value.predict(texts)
            return pa.array(names, pa.string()), pa.array(scores, pa.float64())

        return work

    return add_columns(docs, text, start, "lang_pred string, score double")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the four fifths whose key isn't held out."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = fit(docs.filter(~F.col("held_out")))
    return detect(docs.select("doc_id", "held_out", "text"), model).drop("text")
