"""Toxic spans by a linear-chain conditional random field.

Only whole documents are labelled, so the training tokens get their labels
first: words and stems that turn up in toxic documents in many different
places, and hardly ever in clean ones, mark a toxic document's words as toxic.  The field then learns, from these
tokens, weights for hashed words and stems and for moves between the two tags.

Scoring runs the forward-backward recursion over every word of a document.
The recursion is cut into short pieces whose 2x2 transfer matrices are
computed side by side, so long texts need few steps and stay exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgframe.llm.arrow_text import Texts, Words, hash_prefixes, hash_words, lower_ascii, split_words, text_runs
from orgframe.llm.blocks import with_row
from orgframe.llm.samples import sample_by_label

SAMPLE_TEXTS = 2000  # training documents of each label, chosen by hash
STEMS = (4, 5, 6)  # lengths in bytes
BUCKETS = 1 << 20
PIECE = 64  # words whose recursion is computed together
PASSES = 40
PURE = 30  # times likelier in toxic texts than in clean ones
SPAN_LEVEL = 0.5
_RUN_BYTES = 1 << 20
_STEP_WORDS = 1 << 16
_SHARES = 16
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class Field(NamedTuple):
    """Weights in favour of the toxic tag, and the log weights of moves between tags (clean, toxic)."""

    weights: np.ndarray  # by feature; the last one counts for every word
    moves: np.ndarray

    def favour(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(1) + self.weights[-1]


def read_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Runs of letters and digits with their hashed features: the word, and its stems of several lengths."""
    lower = lower_ascii(texts)
    lower = lower._replace(data=np.where(_LETTERS[lower.data], lower.data, np.uint8(32)))
    words = split_words(lower)
    keys = [hash_words(lower.data, words), *(hash_prefixes(lower.data, words, n) for n in STEMS)]
    salted = [(k + np.uint64(i * 0x9E3779B97F4A7C15 & (2**64 - 1))) >> np.uint64(20) for i, k in enumerate(keys)]
    return words, np.stack([k % np.uint64(BUCKETS) for k in salted], 1).astype(np.int64)


def toxic_stems(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that stand in toxic texts far more often than chance allows, and hardly ever in clean ones.

    ``features`` holds one row per kind and one column per word, ``toxic`` the label of each word's text.
    A feature counts once for each different word before it: the words of a text that was copied many times
    always follow the same words, while real signs of toxicity turn up all over.
    """
    before = np.append(np.int32(0), features[0, :-1])
    good, bad = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    # Some buckets at a time, which bounds the memory of telling pairs apart.
    for share in range(_SHARES):
        keys = []
        for kind in features:
            own = np.flatnonzero(kind % _SHARES == share)
            keys.append((kind[own].astype(np.int64) * BUCKETS + before[own]) * 2 + toxic[own])
        pairs = np.unique(np.concatenate(keys))
        for side, count in enumerate((good, bad)):
            count += np.bincount(pairs[pairs % 2 == side] // 2 // BUCKETS, minlength=BUCKETS)
    chance = bad.sum() / max(1, bad.sum() + good.sum())
    if not 0 < chance < 1:
        return np.zeros(0, np.int64)
    share = np.clip(bad / np.maximum(bad + good, 1), 1e-9, 1 - 1e-9)
    surprise = (bad + good) * (share * np.log(share / chance) + (1 - share) * np.log((1 - share) / (1 - chance)))
    odds = share / (1 - share) / (chance / (1 - chance))
    return np.flatnonzero((surprise > np.log(BUCKETS) + 2) & (odds > PURE))


def _pieces(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts into pieces of ``PIECE`` words: word of each place (-1: none), text of each piece, its number there."""
    counts = np.diff(first)
    per_text = -(-counts // PIECE)
    text = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    word = (first[text] + number * PIECE)[:, None] + np.arange(PIECE)
    return np.where(word < first[text + 1][:, None], word, -1), text, number


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each word is toxic, and that both it and the word before are in each pair of tags."""
    word, text, number = _pieces(first)
    # Places come first and pieces last, so that each step reads and writes whole rows of memory.
    word = np.ascontiguousarray(word.T)
    inside = word >= 0
    emit = np.ones((PIECE, 2, len(text)))
    emit[:, 1][inside] = np.exp(np.clip(scores, -30, 30))[word[inside]]
    step = np.exp(moves)

    def sweep(start: np.ndarray, back: bool, keep: np.ndarray | None = None) -> np.ndarray:
        """Carries row vectors ``start`` (rows, 2, pieces) through the pieces."""
        state, new = start.copy(), np.empty(start.shape)
        for t in reversed(range(PIECE)) if back else range(PIECE):
            if back:
                if keep is not None:
                    keep[t] = state[0]
                seen = state * emit[t]
                for tag in range(2):
                    new[:, tag] = seen[:, 0] * step[tag, 0] + seen[:, 1] * step[tag, 1]
            else:
                for tag in range(2):
                    new[:, tag] = state[:, 0] * step[0, tag] + state[:, 1] * step[1, tag]
                new *= emit[t]
            new /= new.sum((0, 1))
            np.copyto(state, new, where=inside[t])
            if not back and keep is not None:
                keep[t] = state[0]
        return state

    eye = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, len(text)))
    entry = {}
    for back in (False, True):
        whole = np.moveaxis(sweep(eye, back), 2, 0)
        last = np.bincount(text, minlength=len(first) - 1)[text] - 1
        order = last - number if back else number
        vectors = np.full((len(first) - 1, 2), 0.5)
        start = np.empty((1, 2, len(text)))
        ranked = np.argsort(order, kind="stable")
        for part in np.split(ranked, np.cumsum(np.bincount(order))[:-1]) if len(ranked) else ():
            start[0, :, part] = vectors[text[part]]
            moved = np.einsum("ni,nij->nj", vectors[text[part]], whole[part])
            vectors[text[part]] = moved / moved.sum(1, keepdims=True)
        entry[back] = start
    ahead, behind = np.empty(emit.shape), np.empty(emit.shape)
    sweep(entry[False], False, ahead)
    sweep(entry[True], True, behind)
    both = ahead * behind
    toxic = np.zeros(len(scores))
    toxic[word[inside]] = (both[:, 1] / both.sum(1))[inside]
    before = np.concatenate([entry[False], ahead[:-1]])
    pairs = before[:, :, None] * step[:, :, None] * (emit * behind)[:, None]
    pairs /= pairs.sum((1, 2), keepdims=True)
    joint = np.zeros((len(scores), 2, 2))
    joint[word[inside]] = np.moveaxis(pairs, 3, 1)[inside]
    return toxic, joint


def fit(texts: pa.Array, toxic: np.ndarray, stands_for: np.ndarray) -> Field:
    """Labels the words of a sample of documents and fits the field to them by gradient ascent.

    ``stands_for`` is the number of labelled documents for which each text of the sample stands.
    """
    found, first, done = [np.zeros((1 + len(STEMS), 0), np.int32)], [np.zeros(1, np.int64)], 0
    for run in text_runs(texts, _RUN_BYTES):
        words, keys = read_words(run)
        found.append(keys.T.astype(np.int32))
        first.append(words.first[1:] + done)
        done += len(keys)
    features, first = np.concatenate(found, 1), np.concatenate(first)
    del found
    in_toxic = np.repeat(toxic, np.diff(first))
    marks = np.zeros(BUCKETS, bool)
    marks[toxic_stems(features, in_toxic)] = True
    labels = np.zeros(done, bool)
    for kind in features:
        labels |= marks[kind]
    labels = (labels & in_toxic).astype(np.int8)
    before = np.append(np.int8(-1), labels[:-1])
    before[first[:-1][first[:-1] < len(labels)]] = -1
    weights, moves = np.zeros(BUCKETS + 1), np.zeros((2, 2))
    squares, move_squares = np.full(BUCKETS + 1, 1e-3), np.full((2, 2), 1e-3)
    # Texts go through the recursion some at a time, which bounds its memory.
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, first[-1], _STEP_WORDS)), len(toxic)))
    parts = [(slice(a, b), slice(first[a], first[b])) for a, b in itertools.pairwise(cuts)]
    weight = np.repeat(stands_for, np.diff(first))
    seen = np.zeros((2, 2))
    for _, part in parts:
        inner = before[part] >= 0
        np.add.at(seen, (before[part][inner], labels[part][inner]), weight[part][inner])
    gap = np.empty(len(labels))
    for _ in range(PASSES if len(labels) else 0):
        field, expected = Field(weights, moves), np.zeros((2, 2))
        for rows, part in parts:
            guess, joint = marginals(field.favour(features[:, part].T), moves, first[rows.start : rows.stop + 1] - part.start)
            gap[part] = weight[part] * (labels[part] - guess)
            expected += np.tensordot(weight[part] * (before[part] >= 0), joint, 1)
        slope = np.zeros(BUCKETS + 1)
        for kind in features:
            slope += np.bincount(kind, gap, BUCKETS + 1)
        slope[-1] = gap.sum()
        slope -= 1e-2 * weights
        squares += slope * slope
        weights += slope / np.sqrt(squares)
        pull = (seen - expected) - 1e-2 * moves
        move_squares += pull * pull
        moves += 0.3 * pull / np.sqrt(move_squares)
    return Field(weights.astype(np.float32), moves)


def _train(sample: DataFrame) -> Field:
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("text")
        toxic = np.asarray(table.column("toxic"))
        stands_for = np.asarray(table.column("size")) / np.where(toxic, toxic.sum(), (~toxic).sum())
        field = fit(table.column("text").combine_chunks(), toxic, stands_for)
        return pa.table({"weights": pa.array([field.weights.tobytes()]), "moves": pa.array([field.moves.tobytes()])})

    found = sample.select("text", "toxic", "size", F.lit(0).alias("all")).groupBy("all").applyInArrow(run, "weights binary, moves binary").first()
    if found is None:
        return Field(np.zeros(BUCKETS + 1, np.float32), np.zeros((2, 2)))
    return Field(np.frombuffer(found["weights"], np.float32), np.frombuffer(found["moves"]).reshape(2, 2))


def _spans(text: bytes, words: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets of toxic words, neighbours joined."""
    joined: list[list[int]] = []
    for begin, end in words:
        if joined and text[joined[-1][1] : begin].isspace():
            joined[-1][1] = end
        else:
            joined.append([begin, end])
    return [{"start": len(text[:a].decode()), "length": len(text[a:b].decode())} for a, b in joined]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", per_label: int = SAMPLE_TEXTS,
) -> DataFrame:
    """Scores every whole text for toxicity.

    Learns from documents that have a 0/1 label in ``labels`` (joined by id)
    and where ``train`` holds, about ``per_label`` of each label.  Returns one
    row per input row: ``doc_id``, ``score`` (the largest probability of any
    word to be toxic; 0 for a text without words or a null text), ``spans``
    (character offsets of words more likely toxic than not) and ``row``, a
    struct of all input columns.  An id with both labels counts as toxic.
    Without labelled rows of both kinds, all texts score alike.
    """
    marks = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("_id")).agg(
        (F.max(label_column) == 1).alias("toxic")
    )
    key = F.xxhash64(id_column, text_column).alias("key")
    known = docs.where(train & F.col(text_column).isNotNull()).select(F.col(id_column).alias("_id"), key).join(marks, "_id")
    chosen = sample_by_label(known.select("key", "toxic"), "toxic", per_label).dropDuplicates(["key"])
    # The sample is bounded by per_label, so it goes to the texts rather than the texts to it.
    sample = docs.select(key, F.col(text_column).cast("binary").alias("text")).join(F.broadcast(chosen), "key")
    shared = docs.sparkSession.sparkContext.broadcast(_train(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for texts in text_runs(batch.column(0), _RUN_BYTES):
                words, features = read_words(texts)
                toxic, _ = marginals(field.favour(features), field.moves, words.first)
                best = np.zeros(len(words.first) - 1)
                filled = np.flatnonzero(np.diff(words.first))
                if len(filled):
                    best[filled] = np.maximum.reduceat(toxic, words.first[filled])
                scores.append(best)
                marked = np.flatnonzero(toxic >= SPAN_LEVEL)
                owner = np.searchsorted(words.first, marked, "right") - 1
                found: list[list] = [[] for _ in best]
                for i in np.unique(owner):
                    own, base = marked[owner == i], texts.offsets[i]
                    text = texts.data[base : texts.offsets[i + 1]].tobytes()
                    found[i] = _spans(text, list(zip(words.starts[own] - base, words.ends[own] - base, strict=True)))
                spans += found
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array(np.concatenate(scores)),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            ], ["row", "score", "spans"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(F.col(text_column).cast("binary").alias("text"), row.alias("row"))
    scored = rows.mapInArrow(
        run, with_row(rows, "score double, spans array<struct<start:long,length:long>>")
    )
    return scored.select(F.col("row")[id_column].cast("long").alias("doc_id"), "score", "spans", "row")
