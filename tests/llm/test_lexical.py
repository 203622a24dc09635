"""Ranked word search against scoring every document for every item."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from orgframe.llm import jobs, lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def _expected(docs, items, k):
    counts = [(i, collections.Counter(_words(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = collections.Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in _words(text) if w in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [lexical.ITEM_BYTES, 300])
def test_matches_scoring_everything(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical, "BUCKET", 16)
    monkeypatch.setattr(lexical, "FIRST_SHARE", 0.1)
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "中文", "İ", "x9"]
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [", ".join(pick.choices(vocabulary, often, k=pick.randint(1, 60))) for _ in range(300)]
    # Made-up oddities: nothing but separators, upper case, copies that tie, one very long text.
    texts += [None, "", " -_- ", "W3 w3-W3", "é É"] + [texts[0]] * 50 + [" ".join(pick.choices(vocabulary, k=20000))]
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    items = [(i, " ".join(pick.choices(vocabulary, k=12))) for i in range(12)] + [(50, None), (51, "unseen"), (52, "W1 w1 w1"), (53, texts[0])]
    found = lexical.rank_documents(
        spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"), 20,
    )
    assert sorted(tuple(r) for r in found.collect()) == _expected(docs, items, 20)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for d, i in ((docs, items), (some, items), (docs, some.withColumnRenamed("doc_id", "item_id"))):
        assert lexical.rank_documents(d, i).collect() == []


def test_stored_tables(spark, small_dir):
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(key, "text").collect()]
        for t, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted(tuple(r) for r in jobs.benchmark_matches(spark, small_dir).collect()) == _expected(docs, items, 20)
