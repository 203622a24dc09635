"""Exact ranked search by words, over norm buckets.

A document is a vector of impacts (one per word, larger for words it repeats
and for short documents) and an item a vector of word weights; the score is
their inner product.  Documents are compared longest vector first, in buckets.
By the Cauchy-Schwarz inequality no document of a bucket can score above the
product of the two lengths, so a bucket that stays below an item's k-th best
score so far is passed over.  Inside a bucket the item's heaviest coordinates
are summed first, and the same inequality bounds what the others can still
add.  What survives has its score summed up in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgframe.llm.arrow_text import Texts, hash_words, lower_ascii, split_words, text_runs
from orgframe.runtime import cut_lineage

ITEM_BYTES = 1 << 20  # text of the items that are searched together; it bounds what each task holds of them
BUCKET = 2048  # document vectors of similar length
FIRST_SHARE = 0.01  # of all vectors, the longest, which give each item its first least score
STEPS = 4  # parts in which an item's coordinates are summed, with a check after each

# Words are runs of ASCII letters and digits and of characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[128:] = False
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


class Item(NamedTuple):
    """An item's words, heaviest first, with their weights (repeats included)."""

    number: int
    words: np.ndarray
    weights: np.ndarray


def word_counts(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of each text; then text, word and count of each pair.

    With ``known`` (sorted hashes) only these words are paired, by their place in it.
    """
    texts = lower_ascii(texts)
    texts = texts._replace(data=np.where(_BETWEEN[texts.data], np.uint8(ord(" ")), texts.data))
    words = split_words(texts)
    hashes, totals = hash_words(texts.data, words), np.diff(words.first)
    text = np.repeat(np.arange(len(totals)), totals)
    if known is None:
        known, place = np.unique(hashes, return_inverse=True)
        word = known.view(np.int64)
    else:
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        there = known[place] == hashes
        place, text, word = place[there], text[there], np.arange(len(known))
    pairs, counts = np.unique(text * len(known) + place, return_counts=True)
    return totals, pairs // max(len(known), 1), word[pairs % max(len(known), 1)], counts


def _lists(row: np.ndarray, n: int, values: np.ndarray) -> pa.Array:
    """Values by row, as one list for each of ``n`` rows; ``row`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int64()))


def _count_known(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column("text")):
                totals, text, word, counts = word_counts(run, known)
                lists = [_lists(text, len(totals), values) for values in (word, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[run.rows], pa.array(totals, pa.int64()), *lists], ["id", "n", "words", "values"]
                )

    return count


def _weigh(documents: int, all_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces word counts by impacts and the number of words by the length of the vector."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, words, counts = _entries(batch)
            damping = 100 - 25 + (25 * batch.column("n").to_numpy() * documents) // all_words
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * damping[row])
            length = np.sqrt(np.bincount(row, impacts.astype(float) ** 2, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(length), *(_lists(row, batch.num_rows, x) for x in (words, impacts))],
                ["id", "length", "words", "values"],
            )

    return weigh


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and value of each entry."""
    sizes = np.diff(batch.column("words").offsets.to_numpy())
    return np.repeat(np.arange(len(sizes)), sizes), *(batch.column(c).flatten().to_numpy() for c in ("words", "values"))


def _bucket_scores(
    bucket: pa.RecordBatch, items: list[Item], least: np.ndarray
) -> Iterator[tuple[Item, np.ndarray, np.ndarray]]:
    """Rows and scores that reach an item's least score; rows stand by descending length."""
    row, words, impacts = _entries(bucket)
    order = np.argsort(words, kind="stable")
    row, impacts, words = row[order], impacts[order], words[order]
    lengths = bucket.column("length").to_numpy()
    for item in items:
        weights = item.weights.astype(float)
        left = np.sqrt(np.append((weights[::-1] ** 2).cumsum()[::-1], 0))  # length of the item from each coordinate on
        near = int(np.searchsorted(-lengths * left[0] * (1 + 1e-9), -least[item.number], "right"))
        if not near:
            continue
        scores, rest = np.zeros(len(lengths), np.int64), lengths**2
        begins, ends = (np.searchsorted(words, item.words, side) for side in ("left", "right"))
        steps = np.linspace(0, len(weights), STEPS + 1).astype(int)
        for start, stop in zip(steps[:-1], steps[1:], strict=True):
            for i in range(start, stop):
                rows, values = row[begins[i] : ends[i]], impacts[begins[i] : ends[i]]
                scores[rows] += item.weights[i] * values
                rest[rows] -= values.astype(float) ** 2
            bound = scores[:near] + left[stop] * np.sqrt(np.maximum(rest[:near], 0)) * (1 + 1e-6) + 1e-3 * left[stop]
            alive = np.flatnonzero(bound >= least[item.number])
            if not len(alive):
                break
        else:
            alive = alive[scores[alive] > 0]
            yield item, alive, scores[alive]


def _search(items: list[Item], least: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best documents of a partition for each item, if they reach its least score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar, best = least.copy(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                bucket = batch.slice(at, BUCKET)
                ids = bucket.column("id").to_numpy()
                for item, rows, scores in _bucket_scores(bucket, items, bar):
                    old_ids, old_scores = best.get(item.number, (ids[:0], scores[:0]))
                    found, scores = np.append(old_ids, ids[rows]), np.append(old_scores, scores)
                    first = np.lexsort([found, -scores])[:k]
                    best[item.number] = found[first], scores[first]
                    if len(first) == k:
                        bar[item.number] = max(bar[item.number], scores[first[-1]])
        for number, (found, scores) in best.items():
            numbers = np.full(len(found), number)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (numbers, found, scores)], ["item", "id", "score"])

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    counted = [word_counts(run) for run in text_runs(items.column("text").combine_chunks(), ITEM_BYTES * 2)]
    texts = np.concatenate([np.zeros(0, np.int64), *(c[0] for c in counted)])
    shift = np.cumsum([0, *(len(c[0]) for c in counted)])
    number = np.concatenate([np.zeros(0, np.int64), *(c[1] + s for c, s in zip(counted, shift, strict=False))])
    hashes = np.concatenate([np.zeros(0, np.uint64), *(c[2].view(np.uint64) for c in counted)])
    repeats = np.concatenate([np.zeros(0, np.int64), *(c[3] for c in counted)])
    known = np.unique(np.append(hashes, np.uint64(0)))

    vectors = cut_lineage(docs.mapInArrow(_count_known(known), "id long, n long, words array<long>, values array<long>"))
    documents, all_words = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for word, count in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    asked = []
    for i in range(len(texts)):
        own = number == i
        words = np.searchsorted(known, hashes[own])
        weight = weights[words] * repeats[own]
        order = np.argsort(-weight, kind="stable")
        asked.append(Item(i, words[order], weight[order]))

    weighed = vectors.where(F.col("id").isNotNull() & (F.size("words") > 0)).mapInArrow(
        _weigh(documents, max(all_words, 1)), "id long, length double, words array<long>, values array<long>"
    )
    found_schema, least = "item long, id long, score long", np.ones(len(asked), np.int64)
    long_from = weighed.agg(F.percentile_approx("length", 1 - FIRST_SHARE, F.lit(1000))).first()[0]
    first = _best(weighed.where(F.col("length") >= F.lit(long_from)).mapInArrow(_search(asked, least, k), found_schema), k)
    for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    ordered = weighed.sortWithinPartitions(F.desc("length"))
    names = docs.sparkSession.createDataFrame(
        list(enumerate(items.column("item_id").to_pylist())), "item long, item_id long"
    )
    found = _best(ordered.mapInArrow(_search(asked, least, k), found_schema), k)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Scores are above 0; equal ones stand by ascending ``doc_id``.  Words are
    maximal runs of letters, digits and characters beyond ASCII, with only A-Z
    lower-cased.  A word weighs floor(1000 ln((2N + 2) / (2 df + 1))), with N
    documents that have words and df that hold this one.  It adds its weight
    times 10**9 tf div (1000 tf + 12 m) for each time the item has it; m is 75
    plus 25 times the document's words against the average.

    Null and empty texts have no words and are never found.  Repeated document
    rows are found each; those without an id only count towards the weights.
    Repeated items are answered once.  Items are searched in blocks, each
    small enough for every task to hold.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    asked = items.select(
        F.col(f"`{item_column}`").cast("long").alias("item_id"), F.col(f"`{item_text_column}`").cast("binary").alias("text")
    ).distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        ranked = _rank_block(texts, own, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found
