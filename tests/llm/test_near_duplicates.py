import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import near_duplicates
from ledgerline.llm.near_duplicates import join_similar, keep_one_per_class


def brute(docs):
    """Classes and link counts from all pairs."""
    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [runs(t) for _, t in docs]
    linked = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    out = []
    for i in range(len(docs)):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((docs[i][0], min(docs[j][0] for j in seen), len(linked[i])))
    return sorted(out)


def corpus(rng, families, size):
    docs = []
    for _ in range(families):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.choice([3, 30, 120]))]
        for _ in range(rng.randint(1, size)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = str(rng.random())
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    return [*enumerate(docs), (9001, None), (9002, ""), (9003, " \n"), (9004, "one"), (9005, "ONE"), (9006, "x " * 50_000)]


@pytest.mark.parametrize("block", [512, 7])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = corpus(random.Random(block), 12, 25)
    found = join_similar(spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, content int, root int")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == brute(docs)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "a"), (2, text + " end", "b"), (7, "other words here", "c"), (7, "other words here", "c"), (None, text, "d"), (8, None, "e"), (9, None, "f")]
    kept = keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(r.source for r in kept.collect()) == ["b", "c", "d", "e", "f"]


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).agg(F.count(F.lit(1))).first()[0] == 0
