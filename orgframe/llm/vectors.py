"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed in its leaf.
A query walks the tree best bin first: a priority queue holds the branches not
yet taken, and the one whose centre fits the query best is opened next.  How
many leaves each query visits is calibrated: for some known queries the true
neighbours are found by comparing with all vectors, and visits are widened
until the neighbours' leaves are reached often enough.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgframe.runtime import cut_lineage

SAMPLE = 20_000  # vectors on which the tree is fitted
BRANCHES = 8
LEAF_SAMPLE = 100  # sample vectors below which a node is not divided further
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.94  # on calibration queries
PART_ROWS = 50_000  # vectors, of neighbouring leaves or of a large one, that are searched in one task
PART_QUERIES = 50_000  # queries for which a task searches them


class Tree:
    """Centres by node; a node's children are consecutive, and nodes without children are leaves."""

    def __init__(self, sample: np.ndarray) -> None:
        self.centres, self.children = [sample.mean(0)], [None]
        pick, open_nodes = np.random.default_rng(7), [(0, sample)]
        while open_nodes:
            node, points = open_nodes.pop()
            if len(points) < 2 * LEAF_SAMPLE:
                continue
            label = _k_means(points, pick)
            parts = [points[label == k] for k in range(BRANCHES) if (label == k).any()]
            if len(parts) > 1:
                self.children[node] = range(len(self.centres), len(self.centres) + len(parts))
                open_nodes += zip(self.children[node], parts, strict=True)
                self.centres += [p.mean(0) for p in parts]
                self.children += [None] * len(parts)
        self.centres = np.array(self.centres)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf in which each vector is filed: the nearest centre at every level."""
        node = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            parent = open_nodes.pop()
            if (below := self.children[parent]) is None:
                continue
            own = np.flatnonzero(node == parent)
            centres = self.centres[below.start : below.stop]
            node[own] = below.start + ((centres**2).sum(1) - 2 * vectors[own] @ centres.T).argmin(1)
            open_nodes += below
        return node

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a query, best bin first."""
        fit = self.centres @ query
        queue = [(-fit[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node] is None:
                yield node
            else:
                for child in self.children[node]:
                    heapq.heappush(queue, (-fit[child], child))


def _k_means(points: np.ndarray, pick: np.random.Generator, turns: int = 8) -> np.ndarray:
    centres = points[pick.choice(len(points), BRANCHES, replace=False)]
    for _ in range(turns):
        label = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        centres = np.array([points[label == k].mean(0) if (label == k).any() else centres[k] for k in range(BRANCHES)])
    return label


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _products(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of each query's ``k`` largest products, and of the first few equal to the last."""
    rough = queries @ vectors.T
    if rough.shape[1] > k:
        least = np.partition(rough, -k, axis=1)[:, -k:].min(1)
        query, vector = np.nonzero(rough >= least[:, None] - 1e-9)
        level = rough[query, vector] <= least[query] + 1e-9
        place = np.concatenate([[0], level.cumsum()])
        few = place[1:] - place[np.searchsorted(query, query)] <= 4 * k
        query, vector = query[~level | few], vector[~level | few]
    else:
        query, vector = (x.ravel() for x in np.indices(rough.shape))
    return query, vector, (queries[query] * vectors[vector]).sum(1)


def usable(vector: Column) -> Column:
    """Whether a vector has a length, no null or non-finite component, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each different vector once, with the ``k + 1`` smallest ids that have it: no answer needs more of them."""
    order = Window.partitionBy("vector").orderBy("id")
    few = vectors.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn(
        "key", F.xxhash64("vector")
    )


def _calibrate(tree: Tree, distinct: DataFrame, queries: np.ndarray, k: int) -> int:
    """The number of leaves to visit so that known queries find ``TARGET_RECALL`` of their true neighbours."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(0))
            if len(vectors):
                query, vector, score = _products(queries, vectors, k)
                leaf = tree.leaves(vectors)[vector]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, leaf, score)], ["query", "leaf", "score"])

    found = distinct.select("vector").mapInArrow(nearest, "query long, leaf long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    rows = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "leaf").collect()
    place = [{leaf: i for i, leaf in enumerate(tree.walk(q))} for q in queries]
    needed = np.sort([place[row["query"]][row["leaf"]] for row in rows])
    return int(needed[min(len(needed) - 1, int(np.ceil(TARGET_RECALL * len(needed))))]) + 1


def _group_leaves(sizes: dict[int, int]) -> tuple[dict[int, int], dict[int, int]]:
    """A group for each leaf, neighbours together up to ``PART_ROWS`` vectors, and the number of parts of each group."""
    group: dict[int, int] = {}
    rows: dict[int, int] = {}
    last = 0
    for leaf in sorted(sizes):
        if rows.get(last, 0) + sizes[leaf] > PART_ROWS:
            last += 1
        group[leaf] = last
        rows[last] = rows.get(last, 0) + sizes[leaf]
    return group, {g: 1 + n // PART_ROWS for g, n in rows.items()}


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``is_query`` holds, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double
    precision; equal scores go to the smaller id.  A query never finds rows
    with its own id.  Vectors that are null, zero, of another length than the
    most common one, or hold null or non-finite components take no part.
    Equal vectors are searched once, however many rows have them.
    """
    vector = F.col(vector_column)
    rows = table.where(usable(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == lengths["n"])
    distinct = cut_lineage(_distinct_vectors(rows.select("id", "vector"), k))
    count = distinct.count()
    place = F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = _matrix(distinct.where(place * count < SAMPLE).orderBy("key").select("vector").toArrow().column(0))
    tree = Tree(sample if len(sample) else np.zeros((1, lengths["n"])))
    visits = _calibrate(tree, distinct, sample[:CALIBRATION_QUERIES], k) if len(sample) else 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(_matrix(batch.column("vector")))))

    kind = distinct.schema["vector"].dataType.simpleString()
    filed = distinct.mapInArrow(file, f"vector {kind}, ids array<long>, key long, leaf long")
    group, parts = _group_leaves({r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()})

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every group of leaves in which it visits some."""
        for batch in batches:
            rows, groups, leaves = [], [], []
            for row, query in enumerate(_matrix(batch.column("vector"))):
                chosen: dict[int, list[int]] = {}
                for leaf, _ in zip(tree.walk(query), range(visits), strict=False):
                    if leaf in group:
                        chosen.setdefault(group[leaf], []).append(leaf)
                rows += [row] * len(chosen)
                groups += chosen
                leaves += chosen.values()
            asked = batch.take(pa.array(rows, pa.int64())).append_column("group", pa.array(groups, pa.int64()))
            yield asked.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    asking = rows.where("asks").select(F.xxhash64("vector").alias("key"), F.col("id").alias("query_id")).distinct()
    asked = distinct.join(asking.select("key").distinct(), "key", "left_semi").select("vector", "key")
    visiting = cut_lineage(asked.mapInArrow(visit, f"vector {kind}, key long, group long, leaves array<long>"))
    chunks = {r["group"]: 1 + r["count"] // PART_QUERIES for r in visiting.groupBy("group").count().collect()}

    def looked_up(table: dict[int, int], column: str) -> Column:
        if not table:
            return F.lit(1).cast("long")
        return F.coalesce(F.create_map(*(F.lit(x).cast("long") for pair in table.items() for x in pair))[F.col(column)], F.lit(1))

    def every(numbers: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), numbers - 1))

    # A part of the vectors and a chunk of the queries meet in one task.
    filed = filed.withColumn("group", looked_up(group, "leaf")).withColumn("part", F.pmod("key", looked_up(parts, "group")))
    filed = filed.withColumn("chunk", every(looked_up(chunks, "group")))
    visiting = visiting.withColumn("chunk", F.pmod("key", looked_up(chunks, "group"))).withColumn("part", every(looked_up(parts, "group")))

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        ids = members.column("ids").combine_chunks()
        first_id = pc.list_element(ids, 0).to_numpy(zero_copy_only=False) if len(ids) else np.zeros(0, np.int64)
        if members.num_rows and queries.num_rows:
            vectors, asking = _matrix(members.column("vector")), _matrix(queries.column("vector"))
            visited = queries.column("leaves").combine_chunks()
            visitor = np.repeat(np.arange(len(visited)), np.diff(visited.offsets.to_numpy()))
            visited, leaf = visited.flatten().to_numpy(), members.column("leaf").to_numpy()
            for own in np.unique(leaf):
                inside, here = np.flatnonzero(leaf == own), visitor[visited == own]
                inside = inside[first_id[inside].argsort()]
                for at in range(0, len(here), 256):
                    query, vector, score = _products(asking[here[at : at + 256]], vectors[inside], k + 1)
                    out.append((here[at + query], inside[vector], score))
        query, vector, score = (np.concatenate(x) for x in zip(*out, strict=True))
        best = np.lexsort([first_id[vector], -score, query])
        best = best[np.arange(len(best)) - np.searchsorted(query[best], query[best]) <= k]
        keys = queries.column("key").to_numpy()
        return pa.table({"key": keys[query[best]], "ids": ids.take(pa.array(vector[best])), "score": score[best]})

    found = visiting.groupBy("group", "part", "chunk").cogroup(filed.groupBy("group", "part", "chunk")).applyInArrow(
        search, "key long, ids array<long>, score double"
    )
    order = [F.desc("score"), F.asc("vec_id")]
    nearest = found.select("key", F.explode("ids").alias("vec_id"), "score").withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    ).where(F.col("place") <= k + 1)
    answers = asking.join(nearest, "key").where("query_id <> vec_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    )
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
