"""Language identification by prediction by partial matching.

For each language a context tree records which bytes followed every context of
up to ``ORDER`` bytes in a training sample.  A byte is coded in the longest
context that has seen it; each context that has not costs an escape, whose
probability grows with the number of different bytes the context has seen.
The language in whose tree a text takes the fewest bits is predicted.

The statistics are frozen after training, so the code length of a byte depends
only on the bytes before it.  The trees are therefore flattened into a table
of code lengths by context and byte, and a text costs a few array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.llm.arrow_text import Texts, lower_ascii, text_runs
from orgframe.llm.samples import sample_by_label

ORDER = 3
SAMPLE_TEXTS = 1500  # training texts of each language, chosen by hash
UNKNOWN = "und"
_RUN_BYTES = 1 << 20


class Trees(NamedTuple):
    """Context trees of all languages as one table of code lengths in bits."""

    languages: list[str]
    symbols: np.ndarray  # symbol of each byte value; 0 stands for unseen bytes and the place before a text
    states: np.ndarray  # state by the last ORDER symbols
    bits: np.ndarray  # code length by state and symbol, one column per language


def _history(texts: Texts, symbols: np.ndarray) -> list[np.ndarray]:
    """The symbol at each byte, and the symbols one to ``ORDER`` places before it within its text."""
    here = symbols[lower_ascii(texts).data]
    shifted, starts = [here], texts.offsets[:-1]
    for back in range(1, ORDER + 1):
        before = np.zeros_like(here)
        before[back:] = here[:-back]
        for skip in range(back):
            outside = starts + skip
            before[outside[outside < texts.offsets[1:]]] = 0
        shifted.append(before)
    return shifted


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of ``ORDER + 1`` bytes occurs, by language."""
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for language in sorted(set(languages)):
            for texts in text_runs(batch.column(0).filter(pa.array(languages == language)), _RUN_BYTES):
                code = np.zeros(len(texts.data), np.int64)
                for k, symbol in enumerate(_history(texts, np.arange(256))):
                    code += symbol << (8 * k)
                grams, counts = np.unique(code, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    ["language", "gram", "n"],
                )


def train_trees(rows: DataFrame, per_language: int) -> Trees | None:
    """Fits the trees on about ``per_language`` rows of each ``language``; ``None`` without any."""
    sample = sample_by_label(rows, "language", per_language).select("text", "language")
    grams = sample.mapInArrow(_count_grams, "language string, gram long, n long")
    table = grams.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    names = np.array(table.column("language").to_pylist(), object)
    gram, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
    places = [(gram >> (8 * k)) & 255 for k in range(ORDER + 1)]  # the byte itself, then those before it
    known = np.unique(places[0])
    symbols = np.zeros(256, np.int64)
    symbols[known[known > 0]] = 1 + np.arange((known > 0).sum())
    size = int(symbols.max()) + 1
    places = [symbols[p] for p in places]
    context = sum(p * size**k for k, p in enumerate(places[1:]))  # the nearest byte is the lowest digit
    # Contexts of full length that occur get a state each; any other falls back to its last ORDER - 1 symbols.
    full = np.unique(context)
    shorter = size ** (ORDER - 1)
    states = np.arange(size**ORDER, dtype=np.int32) % shorter
    states[full] = shorter + np.arange(len(full), dtype=np.int32)
    languages = sorted(set(names))
    bits = np.empty((shorter + len(full), size, len(languages)), np.float32)
    for k, language in enumerate(languages):
        own = names == language
        share = np.full((1, size), 1 / 256)
        for order in range(ORDER):
            share = _refine(share, size, context[own] % size**order, places[0][own], n[own], size**order)
        bits[:shorter, :, k] = -np.log2(share)
        last = np.searchsorted(full, context[own])
        bits[shorter:, :, k] = -np.log2(_refine(share[full % shorter], size, last, places[0][own], n[own], len(full), deep=True))
    return Trees(languages, symbols, states, bits.reshape(-1, len(languages)))


def _refine(
    share: np.ndarray, size: int, context: np.ndarray, symbol: np.ndarray, n: np.ndarray, contexts: int, deep: bool = False
) -> np.ndarray:
    """Probabilities in contexts one symbol longer, given those in the shorter contexts."""
    counts = np.bincount(context * size + symbol, n, contexts * size).reshape(contexts, size)
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    below = share if deep else share[np.arange(contexts) % len(share)]
    whole = np.maximum(total + kinds, 1)
    return np.where(total == 0, below, np.where(counts > 0, counts / whole, kinds / whole * below))


def code_lengths(trees: Trees, texts: Texts) -> np.ndarray:
    """Bits that each text takes in each language."""
    history = _history(texts, trees.symbols)
    size = int(trees.symbols.max()) + 1
    context = sum(s * size**k for k, s in enumerate(history[1:]))
    bits = trees.bits[trees.states[context] * np.int64(size) + history[0]]
    filled = np.flatnonzero(np.diff(texts.offsets))
    totals = np.zeros((len(texts.offsets) - 1, bits.shape[1]))
    if len(filled):
        totals[filled] = np.add.reduceat(bits, texts.offsets[filled], axis=0, dtype=np.float64)
    return totals


def identify(
    docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
    language_column: str = "lang", per_language: int = SAMPLE_TEXTS,
) -> DataFrame:
    """Predicts the language of every whole text from its bytes alone.

    Learns from rows where ``train`` holds and the language is known, about
    ``per_language`` of each language.  Returns one row per input row:
    ``doc_id``, ``language`` (``und`` for a null text or one without a letter,
    or when there is nothing to learn from) and ``score``, the probability of
    that language among the learned ones given equal priors; 0 for ``und``.
    """
    text = F.col(text_column)
    known = docs.where(train & F.col(language_column).isNotNull() & text.isNotNull()).select(
        text.cast("binary").alias("text"), F.col(language_column).cast("string").alias("language"),
        F.xxhash64(id_column, text).alias("key"),
    )
    trees = train_trees(known, per_language)
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.when(text.rlike(r"\p{L}"), text).cast("binary").alias("text"),
    )
    if trees is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array(trees.languages, object)
        for batch in batches:
            bits = np.concatenate([code_lengths(trees, t) for t in text_runs(batch.column(1), _RUN_BYTES)] or [np.zeros((0, len(names)))])
            best = bits.argmin(1) if len(bits) else np.zeros(0, np.int64)
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)) if len(bits) else bits
            absent = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(np.where(absent, UNKNOWN, names[best]), pa.string()),
                pa.array(np.where(absent, 0.0, 1 / odds.sum(1))),
            ], ["doc_id", "language", "score"])

    return rows.mapInArrow(run, "doc_id long, language string, score double")
