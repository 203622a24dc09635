"""A hashed maximum-entropy language model over words.

Every word has a place in a tree of classes: its last letters choose one of
``CLASSES`` classes, and digits of its hash choose a smaller class within that,
``LEVELS`` steps in all.  ``P(word | before)`` is the product of the steps'
probabilities and the word's share of its smallest class.  Each step is a
softmax over the summed weights of hashed features: the class reached so far,
alone and with the last word, the last two words, and the second last word
(a skip).  The words before thus predict the word itself, up to the few that
share its smallest class.  There, words have their smoothed share of the
training tokens, with one entry for every word never seen.

Weights are learned in rounds.  In each round every task starts from the
common weights, runs gradient steps over its own documents, and the results
are averaged, each weight row by how often the task used it.  Word counts
cover all training documents: blocks of documents ask shards of the vocabulary
about their distinct words, so no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.llm.arrow_text import Texts, hash_words, lower_ascii, mix, split_words, text_runs
from orgframe.llm.blocks import BLOCK_BYTES, deal_blocks, with_row
from orgframe.runtime import cut_lineage

CLASSES = 32
LEVELS = 2
CELLS = CLASSES**LEVELS  # smallest classes
FEATURE_ROWS = 4096  # weight rows of each of the three kinds of feature, for each step
HEADS = CLASSES ** (LEVELS - 1)  # weight rows of the classes reached so far
ROWS = HEADS + 3 * FEATURE_ROWS
ROUNDS = 2
STEP_TOKENS = 4096
RATE = 0.3
SMOOTHING = 0.1
_PARTS = 16
_END = np.uint64(0x452821E638D01377)  # stands for the end of a text
_START = np.uint64(0xBE5466CF34E90C6C)  # stands for the places before a text


class Tokens(NamedTuple):
    """The words of a run of texts, each text closed by an end token.

    ``digits`` has a row for each step down the tree, the classes chosen there.
    ``kinds`` are the contexts of each token, one array for each kind of feature.
    """

    words: np.ndarray
    cells: np.ndarray
    digits: np.ndarray
    kinds: tuple[np.ndarray, ...]
    first: np.ndarray


def feature_rows(kinds: tuple[np.ndarray, ...], reached: np.ndarray) -> np.ndarray:
    """The weight rows that predict the next step from the class reached and each kind of context."""
    rows = np.empty((len(reached), 1 + len(kinds)), np.uint16)
    rows[:, 0] = reached
    for k, key in enumerate(kinds):
        rows[:, k + 1] = mix(key + reached.astype(np.uint64) * _END) % np.uint64(FEATURE_ROWS) + np.uint64(HEADS + k * FEATURE_ROWS)
    return rows


def read_tokens(texts: Texts) -> Tokens:
    texts = lower_ascii(texts)
    words = split_words(texts)
    hashes = hash_words(texts.data, words)
    counts = np.diff(words.first)
    first = words.first + np.arange(len(words.first))
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
    all_words = np.full(len(hashes) + len(counts), _END, np.uint64)
    all_words[place] = hashes
    digits = np.zeros((LEVELS, len(all_words)), np.int64)
    if len(hashes):
        last = texts.data[words.ends - 1].astype(np.uint64)
        before = np.where(words.ends - words.starts > 1, texts.data[words.ends - 2], 0).astype(np.uint64)
        digits[0, place] = 1 + (mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 1)).astype(np.int64)
        for level in range(1, LEVELS):
            digits[level, place] = (hashes // np.uint64(CLASSES ** (level - 1)) % np.uint64(CLASSES)).astype(np.int64)
    one = np.concatenate([[_START], all_words[:-1]])
    one[first[:-1]] = _START
    two = np.concatenate([[_START], one[:-1]])
    two[first[:-1]] = _START
    kinds = (one, one * np.uint64(3) + two * np.uint64(5), two * np.uint64(7))
    cells = np.zeros(len(all_words), np.int64)
    for level in range(LEVELS):
        cells = cells * CLASSES + digits[level]
    return Tokens(all_words, cells, digits, kinds, first)


def _steps(tokens: Tokens) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
    """Batches of tokens for each step down the tree: where they stand, the step, its weight rows and its classes."""
    for at in range(0, len(tokens.words), STEP_TOKENS):
        batch = slice(at, at + STEP_TOKENS)
        kinds = tuple(kind[batch] for kind in tokens.kinds)
        for level in range(LEVELS):
            reached = tokens.cells[batch] // CLASSES ** (LEVELS - level)
            yield batch, level, feature_rows(kinds, reached), tokens.digits[level, batch]


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Summed weights of the classes of one step, one column per token, the largest of each at zero."""
    scores = weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        scores += weights[features[:, k]]
    scores = np.ascontiguousarray(scores.T)
    scores -= scores.max(0)
    return scores


def log_probabilities(weights: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Natural log probability of each token's smallest class."""
    total = np.zeros(len(tokens.words))
    for batch, level, features, digits in _steps(tokens):
        scores = _scores(weights[level], features)
        chosen = scores[digits, np.arange(len(digits))]
        total[batch] += chosen - np.log(np.exp(scores, out=scores).sum(0))
    return total


def _learn(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, digits: np.ndarray) -> None:
    """One gradient step over a batch of tokens for one step down the tree, in place."""
    slope = _scores(weights, features)
    np.exp(slope, out=slope)
    slope /= slope.sum(0)
    slope[digits, np.arange(len(digits))] -= 1
    flat = features.ravel()
    order = np.argsort(flat, kind="stable")
    rows = flat[order]
    token = order // features.shape[1]
    leads = np.append(True, rows[1:] != rows[:-1])
    at = np.flatnonzero(leads)
    rows = rows[at]
    # Most rows occur once in a batch; only the others need sums.
    total = np.ascontiguousarray(slope.T).take(token[at], 0)
    often = np.diff(np.append(at, len(flat))) > 1
    if often.any():
        begins = (at - np.arange(len(at)))[often]
        total[often] += np.add.reduceat(slope.take(token[~leads], 1), begins, axis=1).T
    squares[rows] += (total * total).mean(1)
    weights[rows] -= RATE * total / np.sqrt(squares[rows] + 1)[:, None]


def train_weights(texts: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Class weights learned from all ``text`` values (bytes); each round reads its own share of the rows."""
    weights = np.zeros((LEVELS, ROWS, CLASSES), np.float32)
    for turn in range(rounds):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        parts = share.mapInArrow(_round(weights), "part long, used binary, rows binary")
        merged = parts.groupBy("part").applyInArrow(_average, "part long, used binary, rows binary").collect()
        weights = weights.copy()
        flat = weights.reshape(-1, CLASSES)
        for part in merged:
            used = np.frombuffer(part["used"], np.float64)
            rows = np.frombuffer(part["rows"], np.float32).reshape(-1, CLASSES)
            flat[part["part"] :: _PARTS][used > 0] = rows[used > 0]
    return weights


def learn_texts(weights: np.ndarray, squares: np.ndarray, used: np.ndarray, tokens: Tokens) -> None:
    """Gradient steps over a run of texts, in place; ``used`` counts how often each weight row took part."""
    for _, level, features, digits in _steps(tokens):
        _learn(weights[level], squares[level], features, digits)
        used[level] += np.bincount(features.ravel(), minlength=ROWS)


def _round(start: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, used = start.copy(), np.zeros((LEVELS, ROWS), np.float32), np.zeros((LEVELS, ROWS))
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                learn_texts(weights, squares, used, read_tokens(texts))
        if used.any():
            rows, used = weights.reshape(-1, CLASSES), used.ravel()
            yield pa.RecordBatch.from_arrays([
                pa.array(range(_PARTS), pa.int64()),
                pa.array([used[k::_PARTS].tobytes() for k in range(_PARTS)], pa.binary()),
                pa.array([rows[k::_PARTS].tobytes() for k in range(_PARTS)], pa.binary()),
            ], ["part", "used", "rows"])

    return run


def _average(table: pa.Table) -> pa.Table:
    used = total = 0
    for n, rows in zip(table.column("used"), table.column("rows"), strict=True):
        n = np.frombuffer(n.as_py(), np.float64)
        used = used + n
        total = total + n[:, None] * np.frombuffer(rows.as_py(), np.float32).reshape(-1, CLASSES)
    mean = (total / np.maximum(used, 1)[:, None]).astype(np.float32)
    part = table.column("part")[0].as_py()
    return pa.table({"part": [part], "used": pa.array([used.tobytes()]), "rows": pa.array([mean.tobytes()])})


def _block_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a block (ascending), how often its training texts have them, and their smallest classes."""
    words, cells, learned = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in table.combine_chunks().to_batches():
        train = np.asarray(batch.column("train").fill_null(False))
        for texts in text_runs(batch.column("text")):
            tokens = read_tokens(texts)
            words.append(tokens.words)
            cells.append(tokens.cells)
            learned.append(np.repeat(train[texts.rows], np.diff(tokens.first)))
    distinct, first, number = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    counts = np.bincount(number, np.concatenate(learned), len(distinct)).astype(np.int64)
    return distinct, counts, np.concatenate(cells)[first]


def _ask_counts(table: pa.Table, shards: int) -> pa.Table:
    words, counts, cells = _block_words(table)
    home = (words % np.uint64(shards)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.diff(home[order])) + 1
    parts = np.split(order, cuts)
    return pa.table({
        "shard": pa.array([int(home[p[0]]) for p in parts], pa.int64()),
        "block": pa.array([table.column("block")[0].as_py()] * len(parts), pa.int64()),
        "words": pa.array([words[p].tobytes() for p in parts], pa.binary()),
        "counts": pa.array([counts[p].tobytes() for p in parts], pa.binary()),
        "cells": pa.array([cells[p].astype(np.uint16).tobytes() for p in parts], pa.binary()),
    })


def _count_words(table: pa.Table) -> pa.Table:
    """Training counts over all blocks, sent back in each block's order, and the shard's totals by smallest class (block -1)."""
    words = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()])
    cells = np.concatenate([np.frombuffer(x, np.uint16) for x in table.column("cells").to_pylist()])
    distinct, first, number = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    total = np.bincount(number, counts, len(distinct)).astype(np.int64)
    answers = np.split(total[number], np.cumsum([len(w) for w in words])[:-1])
    seen = total > 0
    tokens = np.bincount(cells[first][seen], total[seen], CELLS).astype(np.int64)
    kinds = np.bincount(cells[first][seen], minlength=CELLS).astype(np.int64)
    return pa.table({
        "block": pa.array([*table.column("block").to_pylist(), -1], pa.int64()),
        "shard": pa.array([table.column("shard")[0].as_py()] * (len(words) + 1), pa.int64()),
        "counts": pa.array([*(a.tobytes() for a in answers), np.concatenate([tokens, kinds]).tobytes()], pa.binary()),
    })


def _score_block(
    table: pa.Table, answers: pa.Table, weights: np.ndarray, totals: np.ndarray, shards: int
) -> pa.Table:
    words, _, _ = _block_words(table)
    order = np.argsort((words % np.uint64(shards)).astype(np.int64), kind="stable")
    replies = sorted(zip(answers.column("shard").to_pylist(), answers.column("counts").to_pylist(), strict=True))
    counts = np.zeros(len(words), np.int64)
    counts[order] = np.frombuffer(b"".join(c for _, c in replies), np.int64)
    all_tokens, all_kinds = totals.sum(1)
    base_floor = np.log10(all_tokens + SMOOTHING * (all_kinds + 1))
    cell_floor = np.log10(totals[0] + SMOOTHING * (totals[1] + 1))
    columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
    table = table.combine_chunks()
    for batch in table.to_batches():
        for texts in text_runs(batch.column("text")):
            tokens = read_tokens(texts)
            seen = counts[np.searchsorted(words, tokens.words)]
            share = np.log10(seen + SMOOTHING)
            model = log_probabilities(weights, tokens) / np.log(10) + share - cell_floor[tokens.cells]
            for column, values in zip(columns, (np.ones(len(seen), np.int64), (seen > 0).astype(np.int64), share - base_floor, model), strict=True):
                column.append(np.add.reduceat(values, tokens.first[:-1]))
    n_tokens, n_known, base, score = (pa.array(np.concatenate(c)) for c in columns)
    return pa.table({
        "row": table.column("row"), "doc_id": table.column("doc_id"),
        "n_tokens": n_tokens, "n_known": n_known, "base_score": base, "score": score,
    })


def score_texts(
    docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows where ``train`` holds.

    Words are split at ASCII white space after lower-casing A-Z, and each text
    ends with an end token.  Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (independent words), ``score`` (the model) and ``row``, a
    struct of the input's other columns.  Null texts count as empty and rows
    whose ``train`` is null are not learned from.  Without training rows every
    word is unknown and all classes are equally likely.
    """
    chosen = docs.where(train).select(F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    weights = train_weights(chosen)
    flag = "_" * (1 + max(map(len, docs.columns))) + "train"  # longer than any column of the input
    blocks, shards = deal_blocks(docs.withColumn(flag, train), id_column, text_column, block_bytes)
    by_block = blocks.withColumn("train", F.col(f"row.{flag}")).groupBy("block")
    asked = by_block.applyInArrow(
        lambda t: _ask_counts(t, shards), "shard long, block long, words binary, counts binary, cells binary"
    )
    counted = cut_lineage(asked.groupBy("shard").applyInArrow(_count_words, "block long, shard long, counts binary"))
    totals = _cell_totals(counted)
    scored = by_block.cogroup(counted.where("block >= 0").groupBy("block")).applyInArrow(
        lambda t, a: _score_block(t, a, weights, totals, shards),
        with_row(blocks, "doc_id long, n_tokens long, n_known long, base_score double, score double"),
    )
    return scored.withColumn("row", F.col("row").dropFields(flag)).withColumn(
        "train_tokens", F.lit(int(totals[0].sum())).cast("long")
    )


def _cell_totals(counted: DataFrame) -> np.ndarray:
    """Training tokens (row 0) and distinct words (row 1) of each smallest class, added up over the shards."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CELLS, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total)], ["place", "n"])

    sums = counted.where("block < 0").select("counts").mapInArrow(add, "place long, n long").groupBy("place").sum("n")
    totals = np.zeros(2 * CELLS, np.int64)
    for place, n in sums.collect():
        totals[place] = n
    return totals.reshape(2, CELLS)
