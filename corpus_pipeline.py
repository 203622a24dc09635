"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each near-duplicate group stays, passages
that stand in an earlier document are cut out, sources are mixed to their
target shares, and the result is packed into token sequences.  Each stage
reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgframe.llm import jobs, mixing, packing, simhash, substrings, toxicity
from orgframe.runtime import work_dir
from orgframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return scored.where(F.col("score") < jobs.TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which nothing is left go as well."""
    cleaned = substrings.remove_repeats(docs)
    left = cleaned.where((F.col("n_words") == 0) | (F.col("n_removed") < F.col("n_words")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document that is taken several times becomes as many rows."""
    mixed = mixing.mix_sources(docs)
    return mixed.where("copies > 0").select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
