"""Order MinHash: document fingerprints that follow edit distance, in Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .rows import saved, table

WORDS = 3
TUPLES = 32
HEX = 8
IDS_PER_BLOCK = 1_000_000
#: Fingerprint of a text without words.
EMPTY = "0" * HEX * TUPLES


def order_minhash(texts: DataFrame, key: str, side: str, text: str) -> DataFrame:
    """One ``fingerprint`` for each text, named by ``key`` and the number ``side``; a text without words gives no row.

    Every run of three words is numbered by its occurrence in the text, so
    repeats stay distinct. Hashes deal the numbered runs into pairs of cells; the
    smallest hash of each cell is selected. The two selected runs of a pair keep
    their order in the text when they are hashed together, which makes the
    result sensitive to moved passages, as edit distance is. A fingerprint is the
    32 pair hashes in hexadecimal, eight digits each; an empty pair is zeros.

    If ``texts`` is partitioned by ``key``, no further shuffle takes place.
    """
    words = F.split(F.trim(F.regexp_replace(F.col(text), r"\s+", " ")), " ")
    later = [F.expr(f"slice(_w, {i + 1}, size(_w))").alias(f"w{i}") for i in range(1, WORDS)]
    runs = (
        texts.select(key, side, words.alias("_w"))
        .select(key, side, F.posexplode_outer(F.arrays_zip(F.col("_w").alias("w0"), *later)).alias("_at", "_run"))
        .filter((F.col("_run")[f"w{WORDS - 1}"].isNotNull() | (F.col("_at") == 0)) & (F.col("_run.w0") != ""))
        .select(key, side, "_at", F.xxhash64(*(F.col("_run")[f"w{i}"] for i in range(WORDS))).alias("_k"))
    )
    occurrence = F.row_number().over(Window.partitionBy("_k", key, side).orderBy("_at"))
    cells = runs.withColumn("_h", F.xxhash64("_k", occurrence)).select(
        key, side, F.expr(f"cast(_h & {TUPLES - 1} as int)").alias("_pair"), (F.expr(f"_h & {TUPLES}") == 0).alias("_first"),
        F.expr("(shiftrightunsigned(_h, 33) << 31) | _at").alias("_v"),
    )
    # a value holds 31 bits of the hash above 31 bits of the place in the text
    pairs = cells.groupBy(key, side, "_pair").agg(
        F.coalesce(F.min(F.when(F.col("_first"), F.col("_v"))), F.lit(-1)).alias("_a"), F.coalesce(F.min(F.when(~F.col("_first"), F.col("_v"))), F.lit(-1)).alias("_b")
    )
    ordered = F.expr("IF(_a & 2147483647 <= _b & 2147483647, xxhash64(1, shiftright(_a, 31), shiftright(_b, 31)), xxhash64(2, shiftright(_b, 31), shiftright(_a, 31)))")
    digits = F.lpad(F.lower(F.hex(F.pmod(ordered, F.lit(2**32 - 1)) + 1)), HEX, "0")
    found = pairs.select(key, side, "_pair", digits.alias("_digits")).groupBy(key, side).agg(F.map_from_entries(F.collect_list(F.struct("_pair", "_digits"))).alias("_pairs"))
    joined = f"concat_ws('', transform(sequence(0, {TUPLES - 1}), i -> coalesce(_pairs[i], '{'0' * HEX}')))"
    return found.select(key, side, F.expr(joined).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal pair hashes among the pairs that are filled in either fingerprint; 1 if both are empty."""
    part = f"substring({{}}, {HEX} * i + 1, {HEX})"
    pa, pb, zero = part.format(a), part.format(b), "0" * HEX
    filled = f"size(filter(sequence(0, {TUPLES - 1}), i -> {pa} != '{zero}' OR {pb} != '{zero}'))"
    same = f"size(filter(sequence(0, {TUPLES - 1}), i -> {pa} != '{zero}' AND {pa} = {pb}))"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D ELSE {same} / cast({filled} AS double) END")


#: Stands for a NULL document id, so that ids can be joined by plain equality.
NO_ID = -(2**63)


def successors(lengths: DataFrame) -> DataFrame:
    """For each distinct ``_id``: ``_next`` and ``_prev`` in ascending order, as a ring, and ``_half`` the length ``_n`` of ``_prev``.

    Ids are cut into ranges of about equal row counts. Each range is ordered by
    its own task, and a small table with the ends of the ranges joins them up.
    """
    ids = lengths.groupBy("_id").agg(F.max("_n").alias("_n"))
    ranges = max(1, -(-lengths.count() // IDS_PER_BLOCK))
    ids = saved(ids.repartitionByRange(ranges, "_id").withColumn("_block", F.spark_partition_id()), "document-order")
    every, ordered = Window.orderBy("_block"), Window.partitionBy("_block").orderBy("_id")
    ring = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct(F.col("_id").alias("id"), F.col("_n").alias("n"))
    ends = ids.groupBy("_block").agg(F.min(row).alias("_low"), F.max(row).alias("_high")).select(
        "_block", F.coalesce(F.lead("_low").over(every), F.first("_low").over(ring)).alias("_after"),
        F.coalesce(F.lag("_high").over(every), F.last("_high").over(ring)).alias("_before"),
    )
    near = ids.withColumn("_up", F.lead(row).over(ordered)).withColumn("_down", F.lag(row).over(ordered)).join(ends, "_block")
    up, down = F.coalesce("_up", "_after"), F.coalesce("_down", "_before")
    return near.select("_id", up["id"].alias("_next"), down["id"].alias("_prev"), F.floor(down["n"] / 2).cast("int").alias("_half"))


def with_edit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts and ``_edited``: the text with its last half replaced by as many first characters of the next document.

    The result is partitioned by ``_id``, the key with a value for NULL. If
    several rows share the next key, the smallest of their texts is taken.
    """
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    ring = successors(docs.select("_id", F.char_length("_text").alias("_n")))
    near = docs.repartition("_id").join(ring, "_id")
    heads = near.select(F.col("_prev").alias("_id"), F.expr("substring(_text, 1, _half)").alias("_head"))
    heads = heads.groupBy("_id").agg(F.min("_head").alias("_head"))
    n, half = F.char_length("_text"), F.floor(F.char_length("_text") / 2).cast("int")
    return near.join(heads, "_id").select(
        "_id", "_next", "_text", F.concat(F.substring("_text", F.lit(1), n - half), F.substring("_head", F.lit(1), half)).alias("_edited")
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, with their likeness to each other and to the next document's.

    NULL texts are empty. Rows that share a ``doc_id`` are fingerprinted one by one.
    """
    docs = with_edit(table(spark, data_dir, "documents").select("doc_id", "text"))
    docs = docs.withColumn("_own", F.expr("xxhash64(_text) & -2")).withColumn("_new", F.expr("_own | 1"))
    sides = F.array(F.struct(F.col("_own").alias("side"), F.col("_text").alias("text")), F.struct(F.col("_new").alias("side"), F.col("_edited").alias("text")))
    texts = docs.dropDuplicates(["_id", "_own"]).select("_id", F.explode(sides).alias("_s")).select("_id", "_s.*")
    prints = order_minhash(texts, "_id", "side", "text").withColumn("_own", F.expr("side & -2")).groupBy("_id", "_own").agg(
        F.max(F.when(F.expr("side & 1 = 0"), F.col("fingerprint"))).alias("_fp"), F.max(F.when(F.expr("side & 1 = 1"), F.col("fingerprint"))).alias("_efp")
    )
    facts = docs.select("_id", "_own", "_next", F.char_length("_text").cast("long").alias("n_chars"), F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"))
    rows = saved(facts.join(prints, ["_id", "_own"], "left").select(
        "_id", "_next", "n_chars", "edited_sha256",
        F.coalesce("_fp", F.lit(EMPTY)).alias("fingerprint"), F.coalesce("_efp", F.lit(EMPTY)).alias("edited_fingerprint"),
    ), "fingerprints")
    following = rows.groupBy(F.col("_id").alias("_next")).agg(F.min("fingerprint").alias("_next_fp"))
    return rows.join(following, "_next").select(
        F.when(F.col("_id") != NO_ID, F.col("_id")).alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "_next_fp").alias("near_next"),
    )
