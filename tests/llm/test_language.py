from pyspark.sql import functions as F

from ledgerline.llm.language import detect, fit
from ledgerline.llm.rows import fold, table


def test_held_out_accuracy(spark, mid_dir):
    docs = table(spark, mid_dir, "documents").withColumn("out", fold("doc_id", 5) == 0)
    found = detect(docs.filter("out"), fit(docs.filter("NOT out")))
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right / total > 0.97


def test_odd_rows(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    model = fit(docs)
    german = docs.filter("lang = 'de'").first().text
    rows = [(1, None, "x"), (1, "", "x"), (2, "12 !!", "x"), (3, german * 300, "x"), (4, german, "x"), (4, german, "x")]
    found = detect(spark.createDataFrame(rows, "id int, text string, LANG_PRED string"), model).collect()
    assert [r.lang_pred for r in found] == ["und"] * 3 + ["de"] * 3
    assert all(0 <= r.score <= 1 for r in found)
    assert fit(docs.limit(0)).predict(["text"]) == (["und"], [0.0])
