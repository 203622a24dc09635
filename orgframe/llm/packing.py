"""Packing of documents into token sequences of one length, in document order.

Where to cut is chosen by dynamic programming over possible cuts: the ends of
documents and sentences, and places inside long sentences.  A path costs its
padding plus a penalty for each cut that tears a document or a sentence.  The
cheapest way to end a sequence at a cut continues from the best cut at most
one sequence length before it; since padding grows evenly with distance, that
best cut is the head of a monotone queue, and every cut enters and leaves the
queue once.
"""

from __future__ import annotations

import itertools
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from orgframe.llm.arrow_text import Texts, text_runs

SEQUENCE = 1024
SEPARATOR = 0  # id that closes each document
SENTENCE_CUT = 1.0  # padding tokens that an unbroken document is worth
INNER_CUT = 4.0  # and an unbroken sentence
INNER_EVERY = 48  # tokens between possible cuts within a sentence
REMEMBERED_WORDS = 300_000  # ids kept by word in each task
_RUN_BYTES = 4 << 20


# How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes whole texts word by word, looking up words it has met before.

    Byte-level BPE never merges across a single space that stands before a
    word, so the ids of a text are those of its words, each with its space.
    Texts with two spaces in a row, or one at the end, are encoded whole.  New
    words go through a faster encoder over the same vocabulary, in which ids
    rank the merges; texts with a special token go through the model itself.
    """

    def __init__(self, path: str) -> None:
        self.model = Tokenizer.from_file(path)
        special = {t.content for t in self.model.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        byte_of = {c: b for b, c in enumerate(_byte_letters())}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in self.model.get_vocab().items() if t not in special}
        self.fast = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.model.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.fast.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if "  " in text or text.endswith(" ") or "\0" in text:
            return self._encode(text)
        words = text.replace(" ", "\0 ").split("\0")
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._encode(word)
        return b"".join([known[w] for w in words])

    @property
    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its text closes a sentence or a line."""
        size = self.model.get_vocab_size()
        return np.array([(self.model.id_to_token(i) or "").endswith((".", "!", "?", "Ċ")) for i in range(size)])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[WordTokenizer, np.ndarray]:
    tokenizer = WordTokenizer(path)
    return tokenizer, tokenizer.sentence_ends


def possible_cuts(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a sequence may end, and the penalty of each; ``ends`` are those of documents."""
    cost = np.full(len(ids) + 1, np.inf)
    cost[1:][closing[ids]] = SENTENCE_CUT
    cost[ends] = 0
    cost[0] = 0
    cuts = np.flatnonzero(cost < np.inf)
    gaps = np.diff(cuts)
    every = min(INNER_EVERY, length)
    extra = (gaps - 1) // every
    inner = np.repeat(cuts[:-1], extra) + every * (1 + np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra))
    cost[inner] = INNER_CUT
    cuts = np.flatnonzero(cost < np.inf)
    return cuts, cost[cuts]


def best_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """The cheapest sequence ends; neighbouring ``cuts`` are at most ``length`` apart and the last one must be used.

    A sequence as long as ``length`` / 2 or / 4 needs no padding either, if that is a power of two.
    """
    halves = [h for h in (length // 2, length // 4) if h and h & (h - 1) == 0]
    exact: dict[int, list[int]] = {}
    for half in halves:
        start = np.minimum(np.searchsorted(cuts, cuts - half), len(cuts) - 1)
        for i in np.flatnonzero(cuts[start] == cuts - half):
            exact.setdefault(int(i), []).append(int(start[i]))
    at, penalty = cuts.tolist(), penalties.tolist()
    total, back = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # cost so far plus position: the smallest leaves least to pad
    for i in range(1, len(at)):
        place = at[i]
        while at[queue[0][1]] < place - length:
            queue.popleft()
        value, start = queue[0]
        cost = value + length - place
        for j in exact.get(i, ()):
            if total[j] < cost:
                cost, start = total[j], j
        cost += penalty[i]
        total[i], back[i] = cost, start
        value = cost + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    path, i = [], len(at) - 1
    while i:
        path.append(at[i])
        i = back[i]
    return np.array(path[::-1], np.int64)


def _pack_run(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, start, sequence number and offset of each piece, with the piece's place in ``ids``."""
    cuts, penalties = possible_cuts(ids, ends, closing, length)
    sequence_ends = best_cuts(cuts, penalties, length)
    edges = np.union1d(ends, sequence_ends)
    begins = np.append(0, edges[:-1])
    doc = np.searchsorted(ends, begins, "right")
    sequence = np.searchsorted(sequence_ends, begins, "right")
    return doc, begins - np.append(0, ends)[doc], sequence, begins - np.append(0, sequence_ends)[sequence], begins, edges


def _pack_texts(
    texts: Texts, doc_ids: pa.Array, tokenizer: WordTokenizer, closing: np.ndarray, length: int, number: int
) -> tuple[pa.RecordBatch, int]:
    """The pieces of a run of texts, in sequences numbered from ``number``, and how many sequences these are."""
    end, spots = np.array([SEPARATOR], "<u4").tobytes(), texts.offsets.tolist()
    coded = [tokenizer.encode(texts.data[a:b].tobytes().decode()) + end for a, b in itertools.pairwise(spots)]
    sizes = np.array([len(c) // 4 for c in coded])
    stream = b"".join(coded)
    del coded
    doc, start, sequence, offset, begins, edges = _pack_run(np.frombuffer(stream, "<u4"), np.cumsum(sizes), closing, length)
    return pa.RecordBatch.from_arrays([
        doc_ids.slice(texts.rows.start).take(pa.array(doc)),
        *(pa.array(x.astype(np.int64)) for x in (start, edges - begins, sizes[doc], number + sequence, offset)),
        pa.array([stream[4 * a : 4 * b] for a, b in zip(begins.tolist(), edges.tolist(), strict=True)], pa.binary()),
    ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), int(sequence[-1]) + 1


def pack(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE
) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens.

    A document's tokens are its text's ids and one separator; a null text
    counts as empty.  Returns one row per piece: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``ids`` (little-endian 32-bit
    numbers).  Every token is in exactly one piece and sequences have no gaps.
    A sequence holds documents that were read one after another.  Repeated
    rows and rows without an id are packed like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, closing = _tokenizer(tokenizer_path)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_runs(batch.column(1), _RUN_BYTES):
                packed, sequences = _pack_texts(texts, batch.column(0), tokenizer, closing, length, number)
                yield packed
                number += sequences
        tokenizer.known.clear()  # the worker keeps the vocabulary for its next task, but not the words of this one

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
