import hashlib
from collections import Counter

from ledgerline.llm.fingerprints import fingerprint_documents
from ledgerline.llm.sharding import interleave


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}" if i % 2 else None, "old") for i in range(4003)] + [(7, "big", "old")] * 2
    found = interleave(spark.createDataFrame(rows, "doc_id long, source string, Slot string"), shards=8).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    sources = Counter(r[1] for r in rows)
    for source, n in sources.items():  # a cut may fall between the equal ranks of all sources
        held = Counter(r.shard for r in found if r.source == source)
        assert all(abs(held[s] - n / 8) <= len(sources) for s in range(8))
    assert interleave(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_edits_and_fingerprints(spark, tmp_path):
    long = " ".join(f"w{i * 7919 % 389}é" for i in range(400))
    docs = [(4, long), (9, " ".join(reversed(long.split()))), (12, ""), (20, None), (31, "ab c"), (40, long), (41, "x")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in fingerprint_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(docs)
    for at, (key, text) in enumerate(docs):
        text, following = text or "", docs[(at + 1) % len(docs)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[key].n_chars == len(text)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[4].fingerprint == found[40].fingerprint != found[9].fingerprint
    assert found[12].near_next == 1 and found[4].near_next < 0.2 < found[40].near_edited <= 1
