import random
import re

from ledgerline.llm.decontamination import find_benchmark


def brute(text, items, span=10):
    """Hit word numbers and items, by comparing every window with every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = split(text), set(), set()
    for item, t in items:
        w = split(t)
        n = min(span, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(doc), sorted(hit), sorted(found)


def test_equals_brute_force_in_one_or_several_blocks(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "Über", "c9", "d", "the", "E"])
    text = lambda n: rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 11, 25]))) for i in range(30)] + [(30, None), (31, text(12)), (31, "!!")]
    items = [x for x in items if x[1] is None or len(x[1].split()) not in (1,)]
    docs = [(i, text(rng.choice([0, 2, 9, 10, 60])) + " zz " + (items[i % len(items)][1] or "")) for i in range(60)] + [(60, None), (61, ""), (61, "")]
    d = spark.createDataFrame([(i, t, "kept", 7) for i, t in docs], "doc_id long, text string, hit_items string, N_Words int")
    b = spark.createDataFrame(items, "item_id int, text string")
    for block in (10**6, 150):
        got = find_benchmark(d, b, block_chars=block).collect()
        assert len(got) == len(docs)
        for r in got:
            n, hit, found = brute(dict(docs)[r.doc_id], items)
            spans = [w for s in r.hit_spans for w in range(s.start, s.end)]
            assert (r.n_words, spans, r.hit_items) == (n, hit, found)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark(d, b).first().hit_items == []
    assert find_benchmark(d.limit(0), b).count() == 0
