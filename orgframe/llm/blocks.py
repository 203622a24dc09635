"""Documents dealt into blocks, so that a block and the shards of a corpus-wide table can exchange answers.

A question about the whole corpus ("how often does this word occur?", "does
this phrase occur elsewhere?") is asked once per block for each distinct key
rather than once per occurrence.  Keys that a large part of all documents
share therefore reach their shard as one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20  # text of one block; it is worked on in one task's memory


def deal_blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int) -> tuple[DataFrame, int]:
    """``block``, ``doc_id``, ``text`` (bytes) and ``row`` (the input row without its text), and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    count = 1 + size // block_bytes
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    text = F.col(text_column)
    return docs.select(
        F.pmod(F.xxhash64(id_column, text), F.lit(count)).alias("block"),
        F.col(id_column).cast("long").alias("doc_id"),
        text.cast("binary").alias("text"),
        F.struct(*rest).alias("row"),
    ), count


def with_row(source: DataFrame, others: str) -> StructType:
    """A result schema that carries the ``row`` column of ``source`` on, followed by the columns of ``others``."""
    return StructType([source.schema["row"], *StructType.fromDDL(others)])
