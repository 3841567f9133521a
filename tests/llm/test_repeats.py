import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.repeats import remove_repeats, suffix_ranks


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffixes_are_sorted(text):
    want = sorted(range(len(text)), key=lambda i: text[i:])
    assert np.argsort(suffix_ranks(np.array(text, np.int64))).tolist() == want


def by_hand(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(b) + 1) if (i > 0 and gone[i - 1]) != (i < len(b) and gone[i])]
        out.append((bytes(c for c, g in zip(b, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def made_up():
    """Random prose with passages that other texts quote, cut at any byte and edited here and there."""
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    passages = [prose(300) for _ in range(3)]
    texts = [None, "", "short", "é" * 400, "ab" * 300, prose(64), passages[0], passages[0], prose(50) + passages[0][:63]]
    for _ in range(60):
        a, b = sorted(rng.sample(range(300), 2))
        quoted = list(rng.choice(passages)[a:b])
        for i in range(rng.randint(0, 3) if quoted else 0):
            quoted[rng.randrange(len(quoted))] = "X"
        texts.append(prose(rng.randint(0, 80)) + "".join(quoted) + prose(rng.randint(0, 80)))
    return texts


def check(spark, **options):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, kept string").repartition(3)
    got = {r.id: (bytes(r.kept), [tuple(s) for s in r.repeats]) for r in remove_repeats(docs, length=64, **options).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts, 64)


def test_repeats_match_a_search_of_all_windows(spark):
    check(spark)


def test_crowded_grams_give_the_same(spark):
    check(spark, sorted_bytes=300)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "text string")).count() == 0
