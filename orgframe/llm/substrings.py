"""Removal of passages that already stand in an earlier document.

Every ``window`` consecutive words form a phrase.  A word is removed when a
phrase that covers it also occurs in a document with a smaller id.

1. Anchors.  Of the short word runs inside a phrase, the one with the smallest
   hash is its anchor.  Equal phrases have equal anchors, and neighbouring
   phrases mostly share theirs, so there are about four words to an anchor.
   Only anchors that occur in two documents or more are followed up.
2. Passages.  The words around such an anchor are sent to the anchor's shard.
   An anchor that stands in very many different passages, such as a stock line,
   is crowded: its phrases are counted by their own hashes, and only those of
   two documents or more are sent, each to a shard of its own choice.
3. Automata.  Each shard compiles an Aho-Corasick automaton of its phrases,
   each with the smallest document id that holds it, and streams all of its
   passages through the automaton to locate every occurrence.
4. The first owner of each located phrase goes back to the documents.

Hashes only route text; whether phrases are equal is decided by the automata.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgframe.llm.arrow_text import Texts, Words, hash_runs, hash_words, mix, split_words, text_runs
from orgframe.llm.blocks import BLOCK_BYTES, deal_blocks, with_row

WINDOW = 13
ANCHOR_WORDS = 6
CROWD = 10_000  # different passages, added up over the blocks, from which an anchor is crowded
_AUTOMATON_BYTES = 1 << 20  # passages compiled together; keeps their words far below the number of letters
_NO_DOCUMENT = np.iinfo(np.int64).max


class Stretches(NamedTuple):
    """Neighbouring phrases with one anchor: phrases ``begin`` to ``end``, by their first word.

    ``phrases`` has the hashes of all phrases, and ``crowd`` the crowded anchor that a single phrase had, or else 0.
    """

    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    text: np.ndarray
    phrases: np.ndarray
    crowd: np.ndarray


def stretches(texts: Texts, words: Words, window: int) -> Stretches:
    """Groups the phrases of a run of texts by anchor; ``key`` identifies a stretch's word sequence."""
    hashes = hash_words(texts.data, words)
    phrases = hash_runs(hashes, window)
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.view(np.uint64), none.view(np.uint64), none, phrases, none.view(np.uint64))
    anchor_words = min(ANCHOR_WORDS, window)
    short = hash_runs(hashes, anchor_words)
    best = short[: len(phrases)].copy()
    place = np.arange(len(phrases))
    for j in range(1, window - anchor_words + 1):
        other = short[j : j + len(phrases)]
        lower = other < best
        best[lower] = other[lower]
        place[lower] = np.flatnonzero(lower) + j
    inside = np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(len(text))
    best, place = best[inside], place[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(inside)) - 1
    begin, end = inside[at], inside[last]
    key = mix(phrases[begin] * np.uint64(3) + phrases[end] * np.uint64(5) + (end - begin).astype(np.uint64))
    return Stretches(begin, end, best[at], key, text[at], phrases, np.zeros(len(at), np.uint64))


def single_phrases(s: Stretches, crowded: np.ndarray) -> Stretches:
    """Divides the stretches of crowded anchors into single phrases, each with its own hash as anchor and key."""
    found = _among(s.anchor, crowded)[0]
    lengths = np.where(found, s.end - s.begin + 1, 1)
    of = np.repeat(np.arange(len(lengths)), lengths)
    begin = s.begin[of] + np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    single, own = found[of], s.phrases[begin]
    return Stretches(
        begin, np.where(single, begin, s.end[of]), np.where(single, own, s.anchor[of]), np.where(single, own, s.key[of]),
        s.text[of], s.phrases, np.where(single, s.anchor[of], np.uint64(0)),
    )


def _find_anchors(table: pa.Table, window: int, shards: int) -> pa.Table:
    found = []
    for chunk, ids in _chunks(table):
        for texts in text_runs(chunk):
            s = stretches(texts, split_words(texts), window)
            found.append((s.anchor, s.key, ids[texts.rows][s.text]))
    return _ask(table, found, shards)


def _find_phrases(table: pa.Table, answers: pa.Table, window: int, shards: int) -> pa.Table:
    """Asks about the single phrases of a block's crowded anchors."""
    crowded, found = _keys(answers, "crowded"), []
    for chunk, ids in _chunks(table) if len(crowded) else ():
        for texts in text_runs(chunk):
            s = single_phrases(stretches(texts, split_words(texts), window), crowded)
            hits = np.flatnonzero(s.crowd)
            found.append((s.anchor[hits], s.key[hits], ids[texts.rows][s.text[hits]]))
    return _ask(table, found, shards)


def _ask(table: pa.Table, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], shards: int) -> pa.Table:
    """The distinct anchors of a block by shard, those of several documents apart from the rest.

    ``found`` has anchors, the keys of their passages and their documents;
    ``passages`` tells how many different passages each anchor has.
    """
    none = np.zeros(0, np.uint64)
    anchors, passages, owners = (np.concatenate(x) for x in zip((none, none, none.view(np.int64)), *found, strict=True))
    order = np.lexsort((passages, anchors))
    anchors, passages, owners = anchors[order], passages[order], owners[order]
    new = np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]
    other = new | np.append(True, passages[1:] != passages[:-1])[: len(anchors)]
    first = np.flatnonzero(new)
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
    counts = np.add.reduceat(other.astype(np.int32), first, dtype=np.int32)
    anchors = anchors[first]
    home = (anchors % np.uint64(shards)).astype(np.int64)
    rows = []
    for flag in (False, True):
        chosen = np.flatnonzero(several == flag)
        chosen = chosen[np.argsort(home[chosen], kind="stable")]
        cuts = np.flatnonzero(np.diff(home[chosen])) + 1
        rows += [(int(home[p[0]]), flag, anchors[p].tobytes(), counts[p].tobytes()) for p in np.split(chosen, cuts) if len(p)]
    block = table.column("block")[0].as_py() if table.num_rows else 0
    shard, flag, keys, sizes = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.table({
        "shard": pa.array(shard, pa.int64()), "block": pa.array([block] * len(rows), pa.int64()),
        "several": pa.array(flag, pa.bool_()), "anchors": pa.array(keys, pa.binary()), "passages": pa.array(sizes, pa.binary()),
    })


def _keep_recurring(table: pa.Table, crowd: float) -> pa.Table:
    """Tells each block which of its anchors occur in more than one document, those with over ``crowd`` passages apart."""
    keys = [np.frombuffer(k, np.uint64) for k in table.column("anchors").to_pylist()]
    passages = np.concatenate([np.frombuffer(n, np.int32) for n in table.column("passages").to_pylist()])
    lengths = [len(k) for k in keys]
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    documents = np.bincount(number, np.repeat(1 + np.asarray(table.column("several")).astype(np.int64), lengths), len(distinct))
    crowded = np.bincount(number, passages, len(distinct)) > crowd
    cuts = np.cumsum(lengths)[:-1]
    parts = [
        [k[chosen].tobytes() for k, chosen in zip(keys, np.split(((documents > 1) & (crowded == flag))[number], cuts), strict=True)]
        for flag in (False, True)
    ]
    return pa.table({
        "block": table.column("block"), "anchors": pa.array(parts[0], pa.binary()), "crowded": pa.array(parts[1], pa.binary()),
    })


def _keys(answers: pa.Table, column: str) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(answers.column(column).to_pylist()), np.uint64))


def _cut_passages(table: pa.Table, answers: pa.Table, window: int, shards: int) -> pa.Table:
    """The distinct word sequences around recurring anchors of a block, with the smallest document that holds each."""
    recurring, crowded = _keys(answers, "anchors"), _keys(answers, "crowded")
    seen: dict[int, list] = {}
    for chunk, ids in _chunks(table) if len(recurring) else ():
        for texts in text_runs(chunk):
            words = split_words(texts)
            s = single_phrases(stretches(texts, words, window), crowded)
            hits = np.flatnonzero(_among(s.anchor, recurring)[0])
            owners = ids[texts.rows][s.text[hits]]
            order = np.lexsort((owners, s.key[hits]))
            keys = s.key[hits][order]
            first = order[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
            raw = texts.data.tobytes()
            for i, owner in zip(hits[first], owners[first], strict=True):
                if (known := seen.get(key := int(s.key[i]))) is None:
                    text = raw[words.starts[s.begin[i]] : words.ends[s.end[i] + window - 1]]
                    seen[key] = [int(s.anchor[i]), owner, b" ".join(text.split()), int(s.crowd[i])]
                elif owner < known[1]:
                    known[1] = owner
    block = table.column("block")[0].as_py() if table.num_rows else 0
    anchor, owner, passage, crowd = zip(*seen.values(), strict=True) if seen else ((), (), (), ())
    anchor = np.array(anchor, np.uint64)
    return pa.table({
        "shard": pa.array((anchor % np.uint64(shards)).astype(np.int64)), "block": pa.array([block] * len(seen), pa.int64()),
        "anchor": pa.array(anchor.view(np.int64)),
        "key": pa.array(np.fromiter(seen, np.uint64, len(seen)).view(np.int64)),
        "owner": pa.array(owner, pa.int64()), "passage": pa.array(passage, pa.binary()),
        "crowd": pa.array(np.array(crowd, np.uint64).view(np.int64)),
    })


def _letter(number: int) -> str:
    """A letter of its own for each number, leaving out the code points reserved for surrogates."""
    return chr(number if number < 0xD800 else number + 0x800)


def _locate_phrases(table: pa.Table, window: int) -> pa.Table:
    """Reports, for each passage of a shard, the first owner of its phrases."""
    table = table.sort_by("anchor").combine_chunks()
    anchors = table.column("anchor").to_numpy()
    # Equal phrases have equal anchors, so each automaton takes all passages of some anchors.
    begins = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    size = np.cumsum(pc.binary_length(table.column("passage")).to_numpy().astype(np.int64))
    group = size[begins] // _AUTOMATON_BYTES
    cuts = [*begins[np.append(True, group[1:] != group[:-1])], len(anchors)]
    located = [x for a, b in itertools.pairwise(cuts) for x in _first_owners(table.slice(a, b - a), window)]
    return pa.table({
        "block": table.column("block"), "key": table.column("key"), "crowd": table.column("crowd"),
        "owners": pa.array(located, pa.list_(pa.int64())),
    })


def _first_owners(table: pa.Table, window: int) -> list[list[int]]:
    """Compiles the phrases of some anchors into an automaton and streams their passages through it."""
    owners = table.column("owner").to_numpy()
    passages, anchors = table.column("passage").to_pylist(), table.column("anchor").to_pylist()
    first: dict[bytes, int] = {}
    anchor_of: dict[bytes, int] = {}
    for i in np.argsort(-owners, kind="stable"):  # so that the smallest owner stays
        first[passages[i]] = int(owners[i])
        anchor_of[passages[i]] = anchors[i]
    variants = Counter(anchor_of.values())
    letters: dict[bytes, str] = {}  # words as single letters: the automaton then works on short strings
    coded = {p: "".join([letters.setdefault(w, _letter(len(letters))) for w in p.split(b" ")]) for p in first}
    automaton = ahocorasick.Automaton()
    for passage, code in sorted(coded.items(), key=lambda item: -first[item[0]]):
        # Equal phrases have equal anchors.  Where an anchor has one passage, that passage is the phrase.
        span = len(code) if variants[anchor_of[passage]] == 1 else window
        for at in range(len(code) - span + 1):
            automaton.add_word(code[at : at + span], first[passage])
    automaton.make_automaton()
    located = {}
    for passage, code in coded.items():
        hits = [owner for _, owner in automaton.iter(code)]
        located[passage] = hits * (len(code) - window + 1) if variants[anchor_of[passage]] == 1 else hits
    return [located[p] for p in passages]


def _remove_words(table: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    """Cuts the words of phrases owned by an earlier document out of a block's texts."""
    keys = answers.column("key").to_numpy().view(np.uint64)
    crowded = np.unique(answers.column("crowd").to_numpy().view(np.uint64))
    lists = answers.column("owners").combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.asarray(lists.offsets)[:-1][order] if len(keys) else np.zeros(0, np.int64)
    owners = np.asarray(lists.values) if len(keys) else np.zeros(0, np.int64)
    n_words, n_removed, kept = [], [], []
    for chunk, ids in _chunks(table):
        for texts in text_runs(chunk):
            words = split_words(texts)
            s = single_phrases(stretches(texts, words, window), crowded)
            found, where = _among(s.key, keys)
            hits = np.flatnonzero(found)
            lengths = (s.end - s.begin + 1)[hits]
            step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            phrase = np.repeat(s.begin[hits], lengths) + step
            owner = owners[np.repeat(starts[where[hits]], lengths) + step] if len(hits) else phrase
            phrase = phrase[owner < np.repeat(ids[texts.rows][s.text[hits]], lengths)]
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, phrase, 1)
            np.add.at(change, phrase + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            n_words.append(np.diff(words.first))
            n_removed.append(removed)
            for i, text in enumerate(chunk[texts.rows]):
                if removed[i]:
                    stay = np.flatnonzero(~gone[words.first[i] : words.first[i + 1]])
                    parts = text.as_py().split()
                    kept.append(b" ".join([parts[j] for j in stay]))
                else:
                    kept.append(text.as_py())
    return pa.table({
        "row": table.column("row"), "doc_id": table.column("doc_id"),
        "text": pa.array(kept, pa.binary()),
        "n_words": pa.array(np.concatenate([*n_words, np.zeros(0, np.int64)])),
        "n_removed": pa.array(np.concatenate([*n_removed, np.zeros(0, np.int64)])),
    })


def _chunks(table: pa.Table):
    """Text chunks with their document ids; a document without an id comes after all others."""
    table = table.combine_chunks() if table.num_rows else table
    for batch in table.to_batches():
        ids = batch.column("doc_id")
        yield batch.column("text"), np.asarray(ids.fill_null(_NO_DOCUMENT))


def _among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in ``ordered`` (ascending), and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    where = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[where] == values, where


def recurring_passages(blocks: DataFrame, window: int, shards: int) -> DataFrame:
    """The passages of all blocks that may hold phrases of several documents, each with the shard that compares it."""
    by_block, crowd = blocks.groupBy("block"), CROWD
    asked, answered = "shard long, block long, several boolean, anchors binary, passages binary", "block long, anchors binary, crowded binary"
    anchors = by_block.applyInArrow(lambda t: _find_anchors(t, window, shards), asked)
    recurring = anchors.groupBy("shard").applyInArrow(lambda t: _keep_recurring(t, crowd), answered)
    phrases = by_block.cogroup(recurring.groupBy("block")).applyInArrow(lambda t, a: _find_phrases(t, a, window, shards), asked)
    both = recurring.union(phrases.groupBy("shard").applyInArrow(lambda t: _keep_recurring(t, math.inf), answered))
    return by_block.cogroup(both.groupBy("block")).applyInArrow(
        lambda t, a: _cut_passages(t, a, window, shards),
        "shard long, block long, anchor long, key long, owner long, passage binary, crowd long",
    )


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Removes each word covered by ``window`` words in a row that also stand in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text``, ``n_words``,
    ``n_removed`` and ``row``, a struct of the input's other columns.  A text
    that loses nothing stays as it is; otherwise its remaining words are joined
    by single spaces.  A null text stays null and has no words.  Documents
    without an id come after all others: they lose what any other document
    has, and take nothing.  Repeated rows (same id and text) keep their words.
    All decisions refer to the input, not to what other removals leave.
    """
    blocks, shards = deal_blocks(docs, id_column, text_column, block_bytes)
    by_block = blocks.groupBy("block")
    passages = recurring_passages(blocks, window, shards)
    located = passages.groupBy("shard").applyInArrow(
        lambda t: _locate_phrases(t, window), "block long, key long, crowd long, owners array<long>"
    )
    cleaned = by_block.cogroup(located.groupBy("block")).applyInArrow(
        lambda t, a: _remove_words(t, a, window),
        with_row(blocks, "doc_id long, text binary, n_words long, n_removed long"),
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))
