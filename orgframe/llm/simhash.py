"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A document's fingerprint holds, for each of 64 bits, whether more than half
of its word shingles have that bit set in their hash.  Two documents are
linked when their fingerprints differ in at most ``max_distance`` bits.

To find every such pair without comparing all, each bit position gets a
non-zero code of ``max_distance + 1`` bits, and each non-zero vector of that
length gives one mask: the positions whose code has odd parity with it.  For
any ``max_distance`` differing positions some vector is orthogonal to all of
their codes, so that mask leaves all differing bits out and the pair agrees
on what remains: every link shows up as an equal masked value in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.llm.components import connected
from orgframe.runtime import cut_lineage

HASH_SEED = 42
BITS = 64
#: Fingerprints of a bucket that are compared directly; a larger bucket is divided first.
DIVIDE_ABOVE = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: A-Z lower-cased, split at ASCII white space.

    A text with fewer words than a shingle counts as one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """One row per document: ``doc_id``, a hash of its text, and its fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            bits = pa.array(values.view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], bits], ["doc_id", "text_hash", "bits"])

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def covering_masks(max_distance: int) -> list[int]:
    """Bit masks of which, for any two values within ``max_distance``, at least one leaves all differing bits out."""
    vectors = range(1, 1 << (max_distance + 1))
    codes = [i % len(vectors) + 1 for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _divisions(mask: int, max_distance: int) -> list[int]:
    """The bits outside ``mask`` in ``max_distance + 1`` parts: a linked pair agrees on one of them."""
    outside = [i for i in range(BITS) if not mask >> i & 1]
    return [sum(1 << i for i in outside[k :: max_distance + 1]) for k in range(max_distance + 1)]


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``bits``) that connect exactly those within the distance.

    Within a bucket only a spanning set of links is written, never all pairs.
    """
    masks = covering_masks(max_distance)
    tables = F.explode(F.array(*(
        F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for k, m in enumerate(masks)
    ))).alias("t")
    keyed = distinct.select("bits", tables).select("bits", "t.table", "t.key")
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")

    def parts(mask: int) -> Column:
        return F.array(*(
            F.struct(F.lit(k).alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("rest"))
            for k, m in enumerate(_divisions(mask, max_distance))
        ))

    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest")))
    divided = F.element_at(F.array(*(parts(m) for m in masks)), F.col("table") + 1)
    shared = keyed.join(sizes, ["table", "key"]).select(
        "bits", "table", "key", F.explode(F.when(F.col("size") > DIVIDE_ABOVE, divided).otherwise(whole)).alias("p")
    ).select("bits", "table", "key", "p.part", "p.rest")
    bucket = ["table", "key", "part", "rest"]
    ordered = shared.repartition(*bucket).sortWithinPartitions(*bucket)
    return ordered.mapInArrow(lambda batches: _link_buckets(batches, max_distance), "a long, b long").distinct()


def _link_buckets(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Reads buckets one after another (rows sorted by bucket) and links the fingerprints of each."""
    held, held_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        bits = batch.column(0).to_numpy().view(np.uint64)
        keys = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns[1:]], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        links = []
        for at, end in zip([0, *cuts], [*cuts, len(bits)], strict=True):
            if held and tuple(keys[at]) != held_key:
                links += _link_bucket(np.concatenate(held), max_distance)
                held = []
            held_key = tuple(keys[at])
            held.append(bits[at:end])
        if links:
            yield _as_batch(links)
    if held and (links := _link_bucket(np.concatenate(held), max_distance)):
        yield _as_batch(links)


def _as_batch(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _link_bucket(bits: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grows each connected set from a seed; every member but the seed gives one link to it."""
    links, left = [], bits
    while len(left) > 1:
        seed, left = left[0], left[1:]
        front = [seed]
        while front and len(left):
            near = np.bitwise_count(left ^ front.pop()) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                links.append((found, np.full(len(found), seed)))
                front.extend(found)
    return links


def _grouped(marked: DataFrame, max_distance: int) -> DataFrame:
    """``bits``, the ``root`` of its group and the group's ``component_id``, for each different fingerprint."""
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    roots = connected(link_fingerprints(distinct.select("bits"), max_distance))
    named = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "smallest", F.coalesce("root", "bits").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return named.select("bits", "root").join(groups, "root")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links.  A null text
    counts as empty; texts without words share fingerprint zero and are linked
    like any other.  Repeated rows stay.  Rows with a null id take part, but
    their component is null when no member has an id.  Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    return marked.join(_grouped(marked, max_distance), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The rows of ``docs`` that come first in their near-duplicate group: one per group, by smallest id.

    A row without an id stays only if no row of its group has one.
    """
    marked = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    first = marked.join(_grouped(marked, max_distance), "bits").groupBy("root").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    text_hash = "_" * (1 + max(map(len, docs.columns))) + "hash"  # longer than any column of the input
    hashed = docs.withColumn(text_hash, F.xxhash64(text_column))
    same = hashed[id_column].eqNullSafe(kept["_id"]) & (hashed[text_hash] == kept["_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_column, text_hash]).drop(text_hash)
