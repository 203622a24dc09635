"""Mixing of sources to target weights by balanced sampling.

Every document of a source should be taken ``target / size`` times on average.
The whole part is taken outright.  The rest is an inclusion probability, and
the cube method turns the probabilities into yes or no: it moves three
documents at a time along the one direction that changes neither their
expected number of words nor their expected number of documents, until one of
them is settled.  Each group of documents ends with at most two undecided
ones; these meet those of other groups, until one group of a source is left.
A dozen of its documents, from the longest to the shortest, are kept out of
the moves for the landing, which tries every choice among what is undecided
and takes the one that misses the totals least.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.runtime import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order, repeating
MOST_COPIES = 3
GROUP = 2000  # documents settled together in one task
LANDING = 12  # documents of a source, spread over all lengths, for which every choice is tried
NUMBER_WEIGHT = 0.1  # of a miss in documents, against one in words
_NEAR = 1e-9


def share_out(sizes: dict, weights: dict, most: float) -> dict:
    """Splits the total size by weight; no share exceeds ``most`` times its size, and what is over goes to the others."""
    left, open_to, targets = float(sum(sizes.values())), set(sizes), {}
    while open_to:
        unit = left / sum(weights[s] for s in open_to)
        full = {s for s in open_to if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_to}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_to -= full
    return targets


def flight(sizes: list[float], chances: list[float], pick: random.Random) -> list[float]:
    """Settles all but two chances or fewer, keeping the expected total size and number."""
    chances = list(chances)
    waiting = iter([i for i, p in enumerate(chances) if _NEAR < p < 1 - _NEAR])
    held = list(itertools.islice(waiting, 3))
    while len(held) == 3:
        a, b, c = (sizes[i] for i in held)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - chances[i]) / m if m > 0 else -chances[i] / m for i, m in zip(held, move, strict=True) if m)
        down = min(chances[i] / m if m > 0 else (chances[i] - 1) / m for i, m in zip(held, move, strict=True) if m)
        step = up if pick.random() * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            moved = chances[i] + step * m
            chances[i] = 0.0 if moved <= _NEAR else 1.0 if moved >= 1 - _NEAR else moved
        held = [i for i in held if 0 < chances[i] < 1]
        held += itertools.islice(waiting, 3 - len(held))
    return chances


def land(sizes: list[float], chances: list[float]) -> list[float]:
    """Settles the last chances by the choice that misses the expected size and number least, relative to each."""
    left = [i for i, p in enumerate(chances) if 0 < p < 1]
    choices = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    size, chance = np.array(sizes)[left], np.array(chances)[left]
    miss = np.abs(choices @ size - size @ chance) / max(float(np.dot(sizes, chances)), 1.0)
    miss += NUMBER_WEIGHT * np.abs(choices.sum(1) - chance.sum()) / max(sum(chances), 1.0)
    settled = list(chances)
    for i, take in zip(left, choices[miss.argmin()].tolist(), strict=True):
        settled[i] = float(take)
    return settled


def _settle(table: pa.Table, last: bool) -> pa.Table:
    table = table.sort_by([("size", "descending"), ("key", "ascending")])  # leaves small documents undecided
    sizes, chances = table.column("size").to_pylist(), table.column("chance").to_pylist()
    kept = set(np.linspace(0, len(sizes) - 1, LANDING).astype(int).tolist()) if last else set()
    moved = [i for i in range(len(sizes)) if i not in kept]
    flown = flight([sizes[i] for i in moved], [chances[i] for i in moved], random.Random(table.column("key")[0].as_py()))
    for i, chance in zip(moved, flown, strict=True):
        chances[i] = chance
    if last:
        chances = land(sizes, chances)
    return table.select(["key", "source", "size"]).append_column("chance", pa.array(chances, pa.float64()))


def balanced_sample(chances: DataFrame) -> DataFrame:
    """Decides each row of ``key``, ``source``, ``size``, ``chance``; returns ``key`` and ``taken`` (0 or 1).

    Per source, sizes and numbers taken match their expectations up to the landing.
    """
    most = chances.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled, shape = [], "key long, source long, size double, chance double"
    while True:
        groups = 1 + most // GROUP
        dealt = chances.withColumn("group", F.pmod(F.xxhash64("key", F.lit(len(settled))), F.lit(groups)))
        last = groups == 1
        moved = cut_lineage(dealt.groupBy("source", "group").applyInArrow(lambda t: _settle(t, last), shape))
        settled.append(moved.where(F.col("chance").isin(0.0, 1.0)).select("key", F.col("chance").cast("int").alias("taken")))
        if last:
            break
        chances, most = moved.where(~F.col("chance").isin(0.0, 1.0)), 2 * groups
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result


def word_count(text) -> F.Column:
    """The number of words between ASCII white space; 0 for null."""
    gaps = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(gaps, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
) -> DataFrame:
    """How many times to take each document so that sources reach their shares of all words.

    Sources in code-point order, null last, get ``weights`` in turn.  Returns
    one row per input row: ``doc_id``, ``size`` (words), ``source_size`` and
    ``target`` (of its source), ``copies`` (0 to ``most_copies``) and ``row``,
    a struct of all input columns.  Null and empty texts have size 0 and change
    no total.  Rows with the same id, source and text share one decision.
    Every run on the same rows takes the same.
    """
    source, text = F.col(source_column).cast("string"), F.col(text_column)
    measured = docs.select(
        F.xxhash64(id_column, source, text).alias("key"), F.col(id_column).cast("long").alias("doc_id"),
        source.alias("source"), word_count(text).alias("size"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
    )
    units = cut_lineage(measured.groupBy("key", "source").agg(F.sum("size").alias("size")))
    totals = {s: n for s, n in units.groupBy("source").agg(F.sum("size")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_out(totals, {s: weights[i % len(weights)] for i, s in enumerate(order)}, most_copies)
    # As an Arrow table the few rows need no Python worker of their own on the executors.
    sources = docs.sparkSession.createDataFrame(pa.table({
        "number": pa.array(range(len(order)), pa.int64()), "name": pa.array(order, pa.string()),
        "source_size": pa.array([totals[s] for s in order], pa.int64()),
        "target": pa.array([targets[s] for s in order], pa.float64()),
        "rate": pa.array([targets[s] / totals[s] if totals[s] else 0.0 for s in order], pa.float64()),
    }))
    rated = units.join(sources, units["source"].eqNullSafe(sources["name"]))
    chances = rated.select(
        "key", F.col("number").alias("source"), F.col("size").cast("double").alias("size"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
    )
    decided = balanced_sample(chances)
    mixed = measured.join(decided, "key").join(sources, measured["source"].eqNullSafe(sources["name"]))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.floor("rate") + F.col("taken")).cast("int").alias("copies"), "row"
    )
