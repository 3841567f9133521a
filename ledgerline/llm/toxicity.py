"""Score texts for toxicity after undoing disguised spellings."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import add_columns, fold, keeping_columns, saved, table

#: Word forms that the classifier weighs at most.
FEATURES = 3_000
MIN_TEXTS = 4
#: Tokens of one form that count in a text, so that length alone makes no text toxic.
MOST = 3
#: Letters that a sign may stand for in disguised spelling.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "*": "aeiou",
}
SIGNS = re.escape("".join(LEET))
#: A sign among letters, or a letter three times in a row.
DISGUISED = re.compile(rf"[^\W\d_][{SIGNS}]+[^\W\d_]|^[{SIGNS}]+[^\W\d_]|([^\W\d_])\1\1")
#: Single letters or signs in a row, with spaces or marks between them; the first is a quick test for the second.
MAYBE_SPACED = re.compile(r"[ ._-][^\s._-][ ._-][^\s._-][ ._-]")
SPACED = re.compile(rf"(?<![^\s._-])[^\W_](?:[ ._-][^\W\d_{SIGNS}]|[ ._-][{SIGNS}]){{3,}}(?![^\s.,;:?!_-])")
REPEATED = re.compile(r"(.)\1+")
EDGES = ".,;:?!\"'()[]{}<>#%&*-_=~^/\\"
LETTER_BYTES = bytes(b if b > 127 or 96 < b < 123 else 32 for b in range(256))
LONGEST = 30
#: Frequent words that the decoder knows, and what any other word costs besides its letters, in nats.
KNOWN = 50_000
RARE = 4.0
CACHE_SIZE = 300_000


def plain_words(text: str) -> list[bytes]:
    """Runs of letters of a lower-cased text, in UTF-8."""
    return text.encode().translate(LETTER_BYTES).split()


@dataclass
class Letters:
    """Letter trigrams and frequent words of ordinary texts: the language model of the decoder."""

    trigrams: dict[str, float]
    pairs: dict[str, float]
    words: dict[str, int]

    @cached_property
    def known(self) -> dict[str, float]:
        """The cost of each frequent word; beginnings of such words cost infinitely much."""
        total = sum(self.words.values()) + 1
        beginnings = {w[:n]: math.inf for w in self.words for n in range(1, len(w))}
        return beginnings | {w: -math.log(n / total) for w, n in self.words.items()}

    def cost(self, before: str, letter: str) -> float:
        return -math.log((self.trigrams.get(before + letter, 0) + 0.1) / (self.pairs.get(before, 0) + 5))

    def restore(self, token: str) -> str:
        """The likeliest word behind a disguised token.

        Signs may stand for letters or for nothing, and a repeated letter for
        itself once or twice. Viterbi search over these choices keeps, for each pair of last
        letters, the best spelling so far.
        """
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", re.sub(r"[._-]", "", token.lower()))]
        best = {"  ": (0.0, "")}
        for sign, times in runs:
            choices = [(c, 1.0) for c in LEET[sign]] + [("", 4.0)] if sign in LEET else [(sign, 0.0)]
            choices += [(c * 2, p + 0.5) for c, p in choices if c] if times > 1 else []
            after: dict[str, tuple[float, str]] = {}
            for state, (cost, word) in best.items():
                for letters, price in choices:
                    at, total = state, cost + price
                    for letter in letters:
                        total += self.cost(at, letter)
                        at = at[1] + letter
                    if at not in after or total < after[at][0]:
                        after[at] = total, word + letters
            best = after
        return min((cost + self.cost(state, " "), word) for state, (cost, word) in best.items())[1]

    def split(self, run: str) -> list[str]:
        """The likeliest words behind a run of single letters with spaces or marks between them.

        Choices for signs and repeated letters are those of ``restore``, and a word
        may end after any letter. The search keeps the best way to each beginning
        of a frequent word, to each pair of last letters of another word, and to
        an end of a word. A way is its cost, the words before and the letters since.
        """
        ways: dict[str, tuple[float, tuple, str]] = {"": (0.0, (), "")}
        for m in re.finditer(r"(.)\1*", re.sub(r"[\s._-]", "", run)):
            sign, after = m[0][0], {}
            for letter, price in [(c, 1.0) for c in LEET[sign]] if sign in LEET else [(sign, 0.0)]:
                once = self._put(ways, letter, price)
                _keep_best(after, once)
                if len(m[0]) > 1:
                    _keep_best(after, self._put(once, letter, 0.5))
            if sign in LEET:
                _keep_best(after, {k: (cost + 4.0, before, word) for k, (cost, before, word) in ways.items()})
            ways = after
        before, words = ways[""][1], []
        while before:
            before, word = before
            words.append(word)
        return words[::-1]

    def _put(self, ways: dict, letter: str, price: float) -> dict:
        """All ways with one more letter, and the ends of words after it."""
        after: dict[str, tuple[float, tuple, str]] = {}
        for state, (cost, before, word) in ways.items():
            if not state or state[0] != " ":
                if word + letter in self.known:
                    _keep_best(after, {word + letter: (cost + price, before, word + letter)})
            if not state or state[0] == " ":
                last = state[1:] or "  "
                total = cost + price + self.cost(last, letter) + (0 if state else RARE)
                _keep_best(after, {f" {last[1]}{letter}": (total, before, word + letter)})
        for state, (cost, before, word) in list(after.items()):
            end = self.cost(state[1:], " ") if state[0] == " " else self.known[word]
            if end < math.inf:
                _keep_best(after, {"": (cost + end, (before, word), "")})
        return after


def _keep_best(ways: dict, more: dict) -> None:
    for state, way in more.items():
        if state not in ways or way[0] < ways[state][0]:
            ways[state] = way


class Forms(dict):
    """The weighed forms of the words in a token, worked out when first asked for.

    A word's form is the word itself or its longest known beginning of four to
    ten letters. A disguised token also has the form of the word behind it.
    """

    def __init__(self, weights: dict[str, float], letters: Letters):
        self.weights, self.letters = weights, letters

    def __missing__(self, token: str) -> tuple[str, ...]:
        words = {w.decode() for w in plain_words(token)}
        core = token.rstrip(EDGES).lstrip(EDGES)
        if DISGUISED.search(core) and len(REPEATED.sub(r"\1", core)) <= LONGEST:  # longer tokens are no words
            words.add(self.letters.restore(core))
        self[token] = found = tuple(filter(None, map(self.form, sorted(words))))
        return found

    def form(self, word: str) -> str | None:
        return next((f for f in (word + "$", *(word[:n] for n in range(min(len(word), 10), 3, -1))) if f in self.weights), None)


@dataclass
class ToxicityModel:
    letters: Letters
    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.forms = Forms(self.weights, self.letters)

    def found(self, text: str) -> Counter:
        """How many distinct tokens of the text have each weighed form, up to ``MOST``."""
        if len(self.forms) > CACHE_SIZE:
            self.forms.clear()
        text = text.lower()
        counts: Counter = Counter()
        for forms in filter(None, map(self.forms.__getitem__, set(text.split()))):
            counts.update(forms)
        if MAYBE_SPACED.search(text):
            words = {w for m in SPACED.finditer(text) for w in self.letters.split(m[0])}
            counts.update(filter(None, map(self.forms.form, words)))
        return Counter({f: min(n, MOST) for f, n in counts.items()})

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[f] * n for f, n in self.found(text).items())
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def _regression(found: DataFrame, forms: list[str], penalty: float = 0.5) -> tuple[list[float], float]:
    """Logistic regression with non-negative weights of ``forms``, from rows of ``found`` (forms of a text), ``label`` and ``n``."""
    rows = CountVectorizerModel.from_vocabulary(forms, "found", "features").transform(found)
    texts = found.agg(F.sum("n")).first()[0]
    fitted = LogisticRegression(
        labelCol="label", weightCol="n", family="binomial", regParam=penalty / texts, standardization=False,
        lowerBoundsOnCoefficients=DenseMatrix(1, len(forms), [0.0] * len(forms)),
    ).fit(rows)
    return fitted.coefficients.toArray().tolist(), fitted.intercept


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn letter trigrams and weighed word forms from all labelled texts.

    NULL texts and labels teach nothing. Without toxic examples, every score is low.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    return _learn(saved(rows.filter("label IN (0, 1)"), "toxicity-texts"))


def _cells(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.string() if name == "form" else pa.int64()) for name, c in columns.items()], list(columns))


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(4, min(len(word), 10) + 1)]


def _count_words(batches):
    """In how many clean and toxic texts each word occurs (marked by ``$``), and in how many toxic ones each beginning."""

    def flush():
        words = [*{**counts[0], **counts[1]}]
        yield _cells(form=(w.decode() + "$" for w in words), clean=(counts[0][w] for w in words), toxic=(counts[1][w] for w in words))
        yield _cells(form=starts, clean=[0] * len(starts), toxic=starts.values())

    counts, starts = (Counter(), Counter()), Counter()
    for batch in batches:
        for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(plain_words(t.lower()))
            counts[y].update(words)
            if y:
                starts.update({f for w in words for f in _beginnings(w.decode())})
            if len(counts[0]) + len(counts[1]) + len(starts) > CACHE_SIZE:
                yield from flush()
                for c in (*counts, starts):
                    c.clear()
    yield from flush()


def _count_letters(batches):
    """Letter trigrams of words, each word as often as texts have it."""
    for batch in batches:
        letters: Counter = Counter()
        for form, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            w = f"  {form[:-1]} "
            for i in range(len(w) - 2):
                letters[w[i : i + 3]] += n
        yield _cells(form=letters, n=letters.values())


def _learn(rows: DataFrame) -> ToxicityModel:
    """Learn from all of ``rows``, stored ``text`` and ``label`` (0 or 1) without NULLs.

    Texts stay with the workers. Words and letters are counted over all of them,
    beginnings of words first in toxic texts and then, if they may tell these
    apart, in clean ones. Texts in which the same forms are found are one row of the regression.
    """
    context = rows.sparkSession.sparkContext
    texts = dict(rows.groupBy("label").count().collect())
    clean, toxic = texts.get(0, 0), texts.get(1, 0)
    counts = saved(rows.mapInArrow(_count_words, "form string, clean long, toxic long").groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-words")
    words = counts.filter("form LIKE '%$'").select("form", (F.col("clean") + F.col("toxic")).alias("n"))
    grams = words.mapInArrow(_count_letters, "form string, n long").groupBy("form").agg(F.sum("n").alias("n"))
    trigrams = {r.form: r.n for r in grams.orderBy(F.desc("n"), "form").limit(200_000).collect()}
    pairs = Counter()
    for g, n in trigrams.items():
        pairs[g[:2]] += n
    letters = Letters(trigrams, dict(pairs), {r.form[:-1]: r.n for r in words.filter("n >= 3").orderBy(F.desc("n"), "form").limit(KNOWN).collect()})
    if not toxic or not clean:
        return ToxicityModel(letters, {}, -5.0 if not toxic else 5.0)
    # how far a form's texts are from the usual share of toxic ones, in nats
    rate = toxic / (toxic + clean)
    gain = F.expr(f"toxic * ln(toxic / (toxic + clean) / {rate}) + IF(clean > 0, clean * ln(clean / (toxic + clean) / {1 - rate}), 0)")
    telling = counts.filter(f"toxic >= {MIN_TEXTS} AND toxic > {2 * rate} * (toxic + clean)").withColumn("gain", gain).filter("gain > 6")
    maybe = context.broadcast(frozenset(telling.filter("form NOT LIKE '%$'").select("form").toArrow()["form"].to_pylist()))

    def count_beginnings(batches):
        known, found = {}, Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                seen = set()
                for w in set(plain_words(t.lower())):
                    if (forms := known.get(w)) is None:
                        if len(known) > CACHE_SIZE:
                            known.clear()
                        known[w] = forms = [f for f in _beginnings(w.decode()) if f in maybe.value]
                    seen.update(forms)
                found.update(seen)
        yield _cells(form=found, clean=found.values(), toxic=[0] * len(found))

    starts = rows.filter("label = 0").mapInArrow(count_beginnings, "form string, clean long, toxic long")
    telling = telling.select("form", "clean", "toxic").unionByName(starts).groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    chosen = telling.filter(f"toxic > {2 * rate} * (toxic + clean)").withColumn("gain", gain).filter("gain > 6")
    forms = [r.form for r in chosen.orderBy(F.desc("gain"), "form").limit(FEATURES).collect()]
    if not forms:
        return ToxicityModel(letters, {}, math.log(toxic / clean))
    model = context.broadcast(ToxicityModel(letters, dict.fromkeys(forms, 1.0), 0.0))

    def look(batches):
        for batch in batches:
            found = [sorted(model.value.found(t).elements()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], ["found", "label"])

    found = rows.mapInArrow(look, "found array<string>, label int").groupBy("found", "label").agg(F.count(F.lit(1)).alias("n"))
    weights, bias = _regression(saved(found, "toxicity-found"), forms)
    return ToxicityModel(letters, {f: w for f, w in zip(forms, weights, strict=True) if w > 0.01}, bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1; a NULL text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text, lambda: lambda texts: [pa.array([sent.value.score(t) for t in texts], pa.float64())], f"{column} double")


def fit_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Learn from every labelled document whose key isn't held out.

    Labels grow with the documents, so both are dealt by key and neither is sent whole to every worker.
    """
    labels = labels.select(key, F.col("toxic").cast("int").alias("label")).filter(f"label IN (0, 1) AND `{key}` IS NOT NULL").filter(fold(key, 5) != 0).dropDuplicates([key])
    texts = docs.select(key, "text").filter("text IS NOT NULL").filter(fold(key, 5) != 0)
    return _learn(saved(texts.join(labels.hint("merge"), key).select("text", "label"), "toxicity-texts"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled four fifths whose key isn't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, table(spark, data_dir, "labels"))
    return score(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents whose score is below ``threshold``, with their columns as they were."""
    model = fit_on_labels(docs, labels)
    return keeping_columns(docs, "text", lambda d: score(d, model).filter(F.col("score") < threshold))
