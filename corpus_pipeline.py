"""Clean a corpus and pack it for training: toxic texts, near duplicates and benchmark texts go, personal data is masked.

``run`` writes every stage's documents to the shared work folder and reads them
back for the next, so a lost executor never costs more than the stage at hand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from ledgerline.llm.rows import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, doesn't reject."""
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark table."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; ``n_chars`` is counted anew."""
    kind = docs.schema["n_chars"].dataType
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast(kind))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
