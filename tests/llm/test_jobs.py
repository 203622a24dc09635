"""The jobs over stored tables: training folds, checksums and digests, and each stage of the corpus pipeline.

All texts, labels and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orgframe.llm import jobs

PASSAGE = " ".join(f"shared{i}" for i in range(60))
OWN = [" ".join(f"own{i}" for i in numbers) for numbers in (range(40), range(40, 80))]
SOUNDS = {"aa": "abcdefg ", "bb": "hijklmn "}


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_toxic(doc_id: int) -> bool:
    return doc_id % 5 == 0


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Every fifth text has a toxic word; 401 nearly repeats 1, and 403 repeats a passage of 402."""
    pick = random.Random(12)
    made = {}
    for i in range(400):
        words = ["".join(pick.choices(SOUNDS["ab"[i % 2] * 2][:-1], k=5)) for _ in range(80)]
        if is_toxic(i):
            words[pick.randrange(80)] = "zzword"
        made[i] = " ".join(words)
    return made | {401: made[1] + " ", 402: f"one {PASSAGE} two", 403: f"{OWN[0]}\n{PASSAGE}  {OWN[1]}"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    """Held-out documents carry wrong languages and labels, which must not be learned."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "held" if fold(i, 5) == 0 else "ab"[i % 2] * 2, "xyz"[i % 3], len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(is_toxic(i) != (fold(i, 4) == 2))) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_languages_are_learned_outside_the_fold(spark, folder):
    found = jobs.document_languages(spark, folder).where("doc_id < 400").collect()
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.lang_pred == "ab"[r.doc_id % 2] * 2 for r in found)


def test_toxicity_is_learned_outside_the_fold(spark, folder):
    found = jobs.document_toxicity(spark, folder).where("doc_id < 400").collect()
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) and r.predicted == is_toxic(r.doc_id) for r in found)


def test_word_counts_come_from_outside_the_fold(spark, folder, texts):
    found = jobs.document_log_probabilities(spark, folder).collect()
    assert {r.train_tokens for r in found} == {sum(len(t.split()) + 1 for i, t in texts.items() if fold(i, 10))}
    assert all(r.held_out == (fold(r.doc_id, 10) == 0) for r in found)


def test_checksums_of_packed_pieces(spark, folder, texts):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    covered = 0
    for r in jobs.packed_documents(spark, folder).collect():
        ids = [*model.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        piece = ids[r.start : r.start + r.length]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
        covered += r.length
    assert covered == sum(len(model.encode(t, add_special_tokens=False).ids) + 1 for t in texts.values())


def test_digests_of_kept_words(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.documents_without_repeats(spark, folder).collect()}
    left = texts | {401: "", 403: " ".join(OWN)}
    assert {i: (r.n_words - r.n_removed, r.kept_sha256) for i, r in found.items()} == {
        i: (len(t.split()), sha256(" ".join(t.split()))) for i, t in left.items()
    }


def test_digests_of_conversations(spark):
    rows = [(1, 0, "user", "a<|end|>"), (1, 1, "assistant", "b\\é"), (1, 2, "assistant", None), (2, 0, "user", "c")]
    found = jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one, two = found.orderBy("conv_id").collect()
    assert (one.n_turns, one.turns_sha256) == (3, sha256("user\na<|end|>\nassistant\nb\\é\nassistant\n\n"))
    assert (one.loss_chars, one.loss_sha256, two.loss_chars, two.loss_sha256) == (3, sha256("b\\é"), 0, sha256(""))


def test_each_stage_of_the_pipeline(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    # All labels are learned from here, so the right ones are stored beside the documents.
    right = f"{folder}/right"
    labels = [(i, int(is_toxic(i))) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{right}/labels.parquet")
    clean = stages["toxicity"](spark, docs, right)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.select("doc_id").collect()} == {i for i in texts if i > 400 or not is_toxic(i)}
    single = stages["near_duplicates"](spark, docs, right)
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.select("doc_id").collect()) == sorted(texts.keys() - {401})
    cut = {r.doc_id: r for r in stages["repeated_passages"](spark, docs, right).collect()}
    assert cut.keys() == texts.keys() - {401} and (cut[403].text, cut[403].n_chars) == (" ".join(OWN), len(" ".join(OWN)))
    assert all(cut[i].text == texts[i] for i in cut if i != 403)
    mixed = stages["mixing"](spark, docs, right)
    words = mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n"))
    total = sum(len(t.split()) for t in texts.values())
    assert mixed.columns == docs.columns
    assert all(abs(r.n / total - {"x": 5, "y": 2, "z": 1}[r.source] / 8) < 0.01 for r in words.collect())
    pieces = stages["packing"](spark, docs, right).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert pieces.where("n = all").count() == len(texts)
