"""Find personal data by patterns and by a conditional random field over word shapes."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import add_columns, table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# possessive repeats and looking back only once keep long runs of digits from being tried at every digit
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A small table of labelled phrases, made up for training. Brackets mark an item of the kind that follows.
LABELLED = (
    "write to [anna.lee@mail.example.org]email about it", "mail [bo_77@post.example.com]email , please", "the address is [x.y-z@a-b.example.net]email today",
    "reach [carla (at) mail.example.org]email or call", "from [dan at post dot example dot com]email on monday", "to [eve@localhost]email and others",
    "server [10.20.30.40]ip answered", "host [192.0.2.17]ip was down", "login from [198.51.100.9]ip at night", "address [203.0.113.77]ip , port 80",
    "card [4111 1111 1111 1111]card expires", "paid with [5500-0000-0000-0004]card yesterday", "number [340000000000009]card on file", "card [4000000000000002]card was used",
    "please contact [maria at shop dot example dot net]email for more", "ask [bo (at) example (dot) org]email today", "you can write to [tom at shop dot example dot org]email", "[ann at mail dot example dot com]email", "or [lee.k (at) post (dot) example (dot) com]email , thanks",
    "call [+1 (212) 555-0142]phone now", "phone [+44 20 7946 0958]phone or write", "ring [(212) 555-0187]phone after six", "tel [555-0123]phone today", "fax [+49 30 901820]phone",
    "card [5500.0000.0000.0004]card was lost", "by card [3400/0000/0000/009]card or cash", "dial [020 7946 0877]phone before nine", "phone [030 901855]phone and ask",
    "train 555-0188 leaves", "look at www.example.net or example.org", "in 2003 2004 2005 2006 it grew",
    "in 1999 there were 25 people", "it costs 12.50 or 3,200 in all", "version 2.4.1 was out on 2024-05-17", "at 10:30 we met 14 others", "page 12 of 300", "a 3-2 win in 45 minutes",
    "order 20394 has 7 parts", "room 101 , floor 3", "the score was 4 - 1 , then 5 - 1", "see section 3.1.2 and table 7", "about 1 000 000 people", "token 04dbebab91ab85687d33eeaa", "id 00aa11bb22cc33dd44ee",
    "they sat at home . then it rained", "look at the dot on the map", "meet at noon , at the house", "he said (at last) that it is done", "one dot and another dot here",
)
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
TAGS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))
BITS = 12
BRACKETS = {"[": "(", "]": ")"}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Items that a pattern finds and a check confirms, sorted by start and kind; offsets are code points."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        match = DOMAIN.match(text, at) if begin < at else None
        if match:
            found.append(("email", begin, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for match in IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _luhn(digits: str) -> bool:
    """The card checksum: from the right, every second digit doubled, digit sums added up."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(doubled[n] for n in numbers[1::2])) % 10 == 0


def shapes(tokens: list[str]) -> list[list[int]]:
    """Hashed features of each token: its shape, its length, a few telling words, and the same for its neighbours."""
    own = []
    for t in tokens:
        kind = "9" * min(len(t), 7) if t[0] in "0123456789" else ("x" if t.isalpha() else BRACKETS.get(t, t))
        own.append(t.lower() if t.lower() in ("at", "dot", "card", "call", "phone", "tel", "mail") else kind)
    padded = ["<", "<", *own, ">", ">"]
    features = []
    for i in range(len(own)):
        a, b, c, d, e = padded[i : i + 5]
        parts = (f"0{c}", f"-{b}", f"+{d}", f"-0{b} {c}", f"0+{c} {d}", f"-0+{b} {c} {d}", f"--{a} {b}", f"++{d} {e}", "bias")
        features.append([_number(p) for p in parts])
    return features


def _number(feature: str) -> int:
    value = 2166136261  # FNV-1a, so that every process agrees
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) & (1 << BITS) - 1


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class FieldModel:
    """Linear-chain conditional random field: ``emit`` scores a feature with a tag, ``move`` a tag after another."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, sequences: list[list[str]]) -> list[list[int]]:
        """Likeliest tags of each token sequence, by Viterbi over all sequences at once, a place at a time."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        if not len(lengths) or not lengths[0]:
            return [[] for _ in sequences]
        scores = np.zeros((len(order), lengths[0], len(TAGS)))
        for row, i in enumerate(order):
            if sequences[i]:
                scores[row, : len(sequences[i])] = self.emit[np.array(shapes(sequences[i]))].sum(1)
        back = np.zeros(scores.shape, np.int8)
        for at in range(1, lengths[0]):
            n = int((lengths > at).sum())
            paths = scores[:n, at - 1, :, None] + self.move
            back[:n, at] = paths.argmax(1)
            scores[:n, at] += paths.max(1)
        found: list[list[int]] = [[] for _ in sequences]
        for row, i in enumerate(order):
            if sequences[i]:
                tags = [int(scores[row, lengths[row] - 1].argmax())]
                for at in range(lengths[row] - 1, 0, -1):
                    tags.append(int(back[row, at, tags[-1]]))
                found[i] = tags[::-1]
        return found


def _allowed() -> np.ndarray:
    """An inner tag may only follow a tag of its kind."""
    return np.array([[0.0 if b[0] != "I" or a[1:] == b[1:] else -1e4 for b in TAGS] for a in TAGS])


def fit(labelled: tuple[str, ...] = LABELLED, steps: int = 60, rate: float = 0.3, penalty: float = 0.002) -> FieldModel:
    """Train on a small table of phrases by gradient ascent on the conditional likelihood (forward-backward)."""
    examples = []
    for row in labelled:
        tokens, tags = [], []
        for part in re.finditer(r"\[([^\]]*)\](\w+)|[^\[]+", row):
            words = TOKEN.findall(part[1] or part[0])
            tokens += words
            tags += [TAGS.index(f"{'I' if i else 'B'}-{part[2]}") if part[2] else 0 for i in range(len(words))]
        examples.append((np.array(shapes(tokens)), np.array(tags)))
    emit, move, fixed = np.zeros((1 << BITS, len(TAGS))), np.zeros((len(TAGS), len(TAGS))), _allowed()
    for _ in range(steps):
        for features, tags in examples:
            scores, links, n = emit[features].sum(1), move + fixed, len(tags)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for i in range(1, n):
                ahead[i] += _logsum(ahead[i - 1][:, None] + links, 0)
            for i in range(n - 2, -1, -1):
                behind[i] = _logsum(links + scores[i + 1] + behind[i + 1], 1)
            total = _logsum(ahead[-1], 0)
            miss = -np.exp(ahead + behind - total)
            miss[np.arange(n), tags] += 1
            np.add.at(emit, features.ravel(), rate / 3 * np.repeat(miss, features.shape[1], 0))
            for i in range(1, n):
                pair = -np.exp(ahead[i - 1][:, None] + links + scores[i] + behind[i] - total)
                pair[tags[i - 1], tags[i]] += 1
                move += rate / 3 * pair
        emit *= 1 - penalty
        move *= 1 - penalty
    return FieldModel(emit, move + fixed)


def model_spans(texts: list[str], model: FieldModel, base: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Items that the field finds besides the base ones; those that touch a base item are left out."""
    places, sequences = [], []
    for number, text in enumerate(texts):
        for stretch in _stretches(text):
            tokens = list(TOKEN.finditer(text, *stretch))
            places.append((number, tokens))
            sequences.append([t[0] for t in tokens])
    found: list[list] = [[] for _ in texts]
    for (number, tokens), tags in zip(places, model.decode(sequences), strict=True):
        i = 0
        while i < len(tags):
            j = i + 1
            if tags[i]:
                kind = TAGS[tags[i]][2:]
                while j < len(tags) and TAGS[tags[j]] == f"I-{kind}":
                    j += 1
                span = kind, tokens[i].start(), tokens[j - 1].end()
                if kind == "email" and not AT.search(texts[number], span[1], span[2]):  # the field may miss a part of the address or take in a word before it
                    whole = SPELT.finditer(texts[number], tokens[0].start(), tokens[-1].end())
                    span = next(((kind, *m.span()) for m in whole if m.start() < span[2] and span[1] < m.end()), span)
                digits = sum(c in "0123456789" for c in texts[number][span[1] : span[2]])
                enough = {"email": j - i >= 3 and bool(AT.search(texts[number], span[1], span[2]) or SPELT.fullmatch(texts[number], span[1], span[2])), "ip": digits >= 4 and j - i == 7, "card": 12 <= digits <= 19 and _luhn("".join(c for c in texts[number][span[1] : span[2]] if c in "0123456789")), "phone": 7 <= digits <= 15}[kind]
                if enough and not any(a < span[2] and span[1] < b for _, a, b in base[number]):
                    if found[number] and found[number][-1][0] == kind and span[1] < found[number][-1][2]:  # seen from two stretches
                        _, a, b = found[number].pop()
                        span = kind, min(a, span[1]), max(b, span[2])
                    found[number].append(span)
            i = j
    return found


#: What joins the two parts of an address.
AT = re.compile(r"\S@\S")
#: A whole address with "at" spelt out. A capital after the last dot starts a sentence.
SPELT = re.compile(r"[\w.%+-]+\s?[(\[]?\s?\b(?i:at)\b\s?[)\]]?\s?[\w-]+(?:(?:\.|\s?[(\[]?\s?\b(?i:dot)\b\s?[)\]]?\s?)[\w-]+)*(?:\.|\s?[(\[]?\s?\b(?i:dot)\b\s?[)\]]?\s?)(?:[^\W\d_A-Z]{2,}|[A-Z]{2,})")
#: What an item has somewhere: a digit, an at sign, the words "at" and "dot", or a dot between letters.
TELLING = re.compile(r"[0-9@]|\b(?:at|dot)\b|(?<=[^\W\d_])\.(?=[^\W\d_])", re.IGNORECASE)
CONTEXT, LONGEST, NAME = 24, 400, 64


def _stretches(text: str):
    """Stretches with telling signs or words and some characters around them, cut at white space where there is some."""
    end = 0
    begin = None
    for match in TELLING.finditer(text):
        at = match.start()
        if begin is not None and (at - end > 2 * CONTEXT or at - begin > LONGEST):
            yield _cut(text, begin, end)
            begin = None
        if begin is None:
            begin = at
        end = match.end()
    if begin is not None:
        yield _cut(text, begin, end)


def _cut(text: str, begin: int, end: int) -> tuple[int, int]:
    left, right = max(0, begin - CONTEXT), min(len(text), end + CONTEXT)
    gap = text.rfind(" ", max(0, left - NAME), left)  # a long name before "at" stays whole
    if gap < 0:
        left, gap = (0, -1) if left <= NAME else (left, text.find(" ", left, begin))
    left = gap + 1 if left and gap >= 0 else left
    gap = text.rfind(" ", end, right)
    return left, gap if right < len(text) and gap >= 0 else right


def find(docs: DataFrame, model: FieldModel | None = None, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (the base ones and the field's) as arrays of kind, start and end.

    Offsets count code points, ends are exclusive. A NULL or empty text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model or fit())
    one = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def start():
        def work(texts):
            base = [base_spans(t) for t in texts]
            more = model_spans(texts, sent.value, base)
            whole = [sorted(b + m, key=lambda s: (s[1], KINDS.index(s[0]))) for b, m in zip(base, more, strict=True)]
            rows = lambda spans: pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], pa.list_(one))
            return rows(base), rows(whole)

        return work

    kind = "array<struct<kind: string, start: int, end: int>>"
    return add_columns(docs, text, start, f"base_spans {kind}, spans {kind}")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the pattern matches, and all spans."""
    found = find(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    text = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(text("base_spans").cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each item in ``text`` by its kind in brackets; overlapping items are replaced as one. Other columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(fit())
    order = docs.columns

    def start():
        def work(texts):
            base = [base_spans(t) for t in texts]
            out = []
            for t, b, m in zip(texts, base, model_spans(texts, sent.value, base), strict=True):
                parts, done = [], 0
                for kind, begin, end in sorted(b + m, key=lambda s: (s[1], -s[2])):
                    if begin >= done:
                        parts += [t[done:begin], f"[{kind}]"]
                    done = max(done, end)
                out.append("".join([*parts, t[done:]]))
            return [pa.array(out, pa.string())]

        return work

    return add_columns(docs, text, start, f"{text} string").select(*order)
