"""Text-preparation jobs over the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgframe.llm import (
    binary_codes, chat, infill, language, lexical, maxent, mixing, packing, sharding, simhash, substrings, toxicity, vectors,
)
from orgframe.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOXIC_FROM = 0.3


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(column: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    return vectors.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors whose sign bits differ least from those of every hundredth vector."""
    usable = F.when(vectors.usable(F.col("embedding")), F.col("embedding"))
    return binary_codes.nearest_codes(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 20, "vec_id", binary_codes.sign_code(usable)
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text and its loss mask."""
    done = chat.format_conversations(rows).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("mask")).alias("learned"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, _fold("doc_id", 5) != 0)
    return found.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), labels, _fold("doc_id", 4) != 2)
    return scored.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans",
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = maxent.score_texts(docs, _fold("doc_id", 10) != 0)
    return scored.select(
        "doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of those it keeps."""
    cleaned = substrings.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix in which sources have their target shares."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there; 24 shards of near equal bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum.alias("text_crc32"))
    return sharding.shard_evenly(docs, 24).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents whose words fit each benchmark item best."""
    return lexical.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document with its middle moved to the back, and of the text rebuilt from that."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = infill.fill_in_middle(docs)
    return made.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
