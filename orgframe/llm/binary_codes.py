"""Exact nearest 64-bit codes by incremental multi-index hashing.

Codes are cut into four segments of 16 bits, each with a table of its own.  A
query looks up, in every table, the values at distance 0 from its segment,
then 1, and so on, and verifies what it finds.  Two codes at most
``4 * (r + 1) - 1`` bits apart agree up to ``r`` bits in some segment, so the
search ends as soon as the k-th verified distance is within that bound.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgframe.runtime import cut_lineage

SEGMENTS = 4
SEGMENT_BITS = 16
PART_CODES = 500_000  # codes that are indexed in one task
BLOCK_QUERIES = 2_000  # queries that are searched in one task


@lru_cache(maxsize=1)
def _differences() -> list[np.ndarray]:
    """All differences between segment values, by number of bits."""
    values = np.arange(1 << SEGMENT_BITS)
    return [values[np.bitwise_count(values) == r] for r in range(SEGMENT_BITS + 1)]


def _segment(codes: np.ndarray, k: int) -> np.ndarray:
    return ((codes >> np.uint64(SEGMENT_BITS * k)) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)


class MultiIndex:
    """One table of code numbers by value for each segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.tables = codes, []
        for k in range(SEGMENTS):
            values = _segment(codes, k)
            counts = np.bincount(values, minlength=1 << SEGMENT_BITS)
            self.tables.append((np.argsort(values, kind="stable"), np.append(0, np.cumsum(counts))))

    def search(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the ``k`` nearest codes and all others as near as the last of them."""
        segments = [int(_segment(query, s)) for s in range(SEGMENTS)]
        found, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, differences in enumerate(_differences()):
            parts = [found]
            for (order, starts), segment in zip(self.tables, segments, strict=True):
                values = differences ^ segment
                begin, size = starts[values], starts[values + 1] - starts[values]
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                parts.append(order[np.repeat(begin, size) + step])
            found = np.unique(np.concatenate(parts))
            distance = np.bitwise_count(self.codes[found] ^ query).astype(np.int64)
            if len(found) >= k:
                last = np.partition(distance, k - 1)[k - 1]
                if last <= SEGMENTS * (radius + 1) - 1:
                    near = distance <= last
                    return found[near], distance[near]
        return found, distance


def sign_code(vector: Column) -> Column:
    """A 64-bit code with one bit for each of a vector's first 64 components: whether it is above zero."""
    bits = F.transform(F.slice(vector, 1, 64), lambda x: (x > 0).cast("long"))
    return F.aggregate(F.reverse(bits), F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))


def nearest_codes(table: DataFrame, is_query: Column, k: int, id_column: str, code: Column) -> DataFrame:
    """The ``k`` nearest codes of every row for which ``is_query`` holds, by Hamming distance; exact.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``distance``; equal
    distances go to the smaller id.  A query never finds rows with its own id.
    Rows with a null id or code take no part.  Equal codes are searched once.
    """
    rows = table.select(
        F.col(id_column).cast("long").alias("id"), code.alias("code"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where("id IS NOT NULL AND code IS NOT NULL")
    order = Window.partitionBy("code").orderBy("id")
    few = rows.select("id", "code").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = cut_lineage(few.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asking = rows.where("asks").select("code", F.col("id").alias("query_id")).distinct()
    queries = cut_lineage(asking.select("code").distinct())
    parts, blocks = 1 + distinct.count() // PART_CODES, 1 + queries.count() // BLOCK_QUERIES

    def dealt(codes: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("code"), F.lit(own_count).cast("long"))
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))
        return codes.withColumn(own, place).withColumn(other, everywhere)

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if queries.num_rows and members.num_rows:
            index = MultiIndex(members.column("code").to_numpy().view(np.uint64))
            smallest = np.array([ids[0] for ids in members.column("ids").to_pylist()])
            for query in queries.column("code").to_numpy():
                found, distance = index.search(np.int64(query).view(np.uint64), k + 1)
                best = np.lexsort((smallest[found], distance))[: k + 1]
                out.append((np.full(len(best), query), found[best], distance[best]))
        query, found, distance = (np.concatenate(x) for x in zip(*out, strict=True))
        ids = members.column("ids").combine_chunks().take(pa.array(found)).cast(pa.list_(pa.int64()))
        return pa.table({"code": query, "ids": ids, "distance": distance})

    by_query = dealt(queries, "block", blocks, "part", parts).groupBy("block", "part")
    by_member = dealt(distinct, "part", parts, "block", blocks).groupBy("block", "part")
    found = by_query.cogroup(by_member).applyInArrow(search, "code long, ids array<long>, distance long")
    best = [F.asc("distance"), F.asc("vec_id")]
    nearest = found.select("code", F.explode("ids").alias("vec_id"), "distance").withColumn(
        "place", F.row_number().over(Window.partitionBy("code").orderBy(*best))
    ).where(F.col("place") <= k + 1)
    answers = asking.join(nearest, "code").where("query_id <> vec_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    )
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
