import os
import random
import zlib
from collections import defaultdict

import numpy as np

from ledgerline.llm.packing import lower_bound, pack, pack_texts


def test_pieces_rebuild_the_documents(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["", None, "It's <|endoftext|> a “test”… don't É café", "é x²3 ΑΣ. x__y \x1c z", " Über alles!! 12,5\t", "日本語 text—ok.", "word " * 70, "word " * 70]
    docs = spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_texts(docs, path, capacity=16).collect()
    ids = {i: [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for j, t in enumerate(texts) if j % 7 == i] for i in range(7)}
    want = sorted((i, k // 16, k, len(d[k : k + 16]), zlib.crc32(d[k : k + 16].tobytes())) for i, ds in ids.items() for d in ds for k in range(0, len(d), 16))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    check_places(rows, 16)


def check_places(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_groups_exchange_pieces_until_the_bound_is_met(spark):
    rng = random.Random(3)
    lengths = [rng.choice([rng.randint(1, 30), rng.randint(20, 70), 100]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id int, length long")
    rows = pack(pieces, capacity=100, rows_per_group=400).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(lengths))
    assert check_places(rows, 100) <= lower_bound(np.bincount(lengths, minlength=101), 100) + 1


def test_gaps_of_certified_groups_are_filled_by_others(spark):
    pieces = spark.createDataFrame([(i, 60) for i in range(300)] + [(i, 8) for i in range(300, 1800)], "id int, length long")
    rows = pack(pieces, capacity=100, rows_per_group=50).collect()
    assert len({r.id for r in rows}) == len(rows) == 1800
    assert check_places(rows, 100) <= 1.02 * lower_bound(np.bincount([60] * 300 + [8] * 1500, minlength=101), 100)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "id int, length long")).count() == 0


def test_bound_counts_pieces_over_half():
    counts = np.zeros(101, np.int64)
    counts[51] = 7
    assert lower_bound(counts, 100) == 7
