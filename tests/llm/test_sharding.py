"""Sharding by histogram sort: even sizes, whole groups of equal texts, gapless places."""

from __future__ import annotations

import collections
import random
import zlib

from pyspark.sql import functions as F

from orgframe.llm import jobs, sharding


def _place(docs, shards, **settings):
    found = sharding.shard_evenly(docs, shards, **settings).select("row.doc_id", "row.text", "size", "shard", "slot").collect()
    bytes_in, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        assert r.size == len((r.text or "").encode()) + 8 and 0 <= r.shard < shards
        bytes_in[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found, bytes_in


def test_shards_are_even_and_copies_stay_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    pick = random.Random(2)
    texts = [("é" * pick.randint(0, 30)) + str(i) for i in range(3000)]
    texts += [t for t in texts[:40] for _ in range(3)] + [None, None, "", ""]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, shard int, slot int")
    found, bytes_in = _place(docs.repartition(4), 7)
    mean = sum(bytes_in.values()) / 7
    assert len(found) == len(texts) and len(bytes_in) == 7
    assert max(abs(b - mean) for b in bytes_in.values()) <= 2 * sharding.TOLERANCE * mean + 80
    homes = collections.defaultdict(set)
    for r in found:
        homes[r.text].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) == 0
    assert found and sorted(found) == sorted(_place(docs.repartition(2), 7)[0])


def test_a_text_that_fills_several_shards_is_divided(spark):
    texts = ["the same text again"] * 900 + [f"other {i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, bytes_in = _place(docs, 6)
    mean = sum(bytes_in.values()) / 6
    assert max(abs(b - mean) for b in bytes_in.values()) < 0.05 * mean


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert sharding.shard_evenly(spark.createDataFrame([], schema)).collect() == []
    repeated = [(1, "x" * 500)] * 5 + [(None, None), (2, "y"), (2, "y")]
    found, bytes_in = _place(spark.createDataFrame(repeated, schema).withColumn("a.b", F.lit(0)), 3)
    assert len(found) == len(repeated) and len({r.shard for r in found if r.doc_id == 1}) == 1
    assert len(_place(spark.createDataFrame(repeated, schema), 1)[1]) == 1


def test_stored_documents(spark, odd_dir):
    stored = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.sharded_documents(spark, odd_dir).collect()
    expected = sorted((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in stored)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
