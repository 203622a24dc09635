"""Each text-preparation operator against a brute-force version on small, odd tables made up for the test."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orgframe.llm import binary_codes, chat, language, maxent, mixing, packing, simhash, substrings, toxicity, vectors
from orgframe.llm.arrow_text import text_runs
from orgframe.llm.blocks import deal_blocks

DOCS = "doc_id long, text string, lang string, source string, row string, key string"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages, with nulls, repeats, near copies and one long text; ``row`` and ``key`` only clash."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(1, 7))) for _ in range(300)]
    shared = " ".join(pick.choices(vocabulary, k=40))
    texts: list[str | None] = [" ".join(pick.choices(vocabulary, k=pick.randint(5, 120))) for _ in range(40)]
    texts += [t + "\n" + shared + "\t end" for t in texts[:10]]
    texts += [texts[0], texts[0], texts[3].replace(" ", "  ", 3), texts[5] + " one", None, "", " \t\n", "one", "ÀÉ ñ\x0b|<|end|>\\p"]
    texts += [" ".join(pick.choices(vocabulary, k=9000)), "same " * 60, "same " * 45]
    made = [(i, t, "xy"[i % 2], [None, "a", "b", "c"][i % 4], "r", "k") for i, t in enumerate(texts)]
    return [*made, made[7], made[7], (None, texts[1], None, "a", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("crowd", [substrings.CROWD, 3])
def test_repeated_passages_match_brute_force(docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    last = 1 << 62
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - 12):
            phrase = tuple(w[k : k + 13])
            first[phrase] = min(first.get(phrase, last), last if i is None else i)
    expected = collections.Counter()
    for i, text, *_ in rows:
        w = words_of(text)
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < (last if i is None else i):
                gone[k : k + 13] = [True] * 13
        kept = b" ".join(x for x, g in zip(w, gone, strict=True) if not g)
        expected[i, len(w), sum(gone), kept] += 1
    found = substrings.remove_repeats(docs, block_bytes=5000).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(words_of(r.text))) for r in found) == expected
    assert sum(r.n_removed for r in found) > 300
    untouched = {i: t for i, t, *_ in rows if i is not None}
    assert all(r.text == untouched[r.doc_id] for r in found if r.doc_id is not None and not r.n_removed)


def test_a_stock_line_sends_only_recurring_phrases(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", 20)
    line, said_twice = "all rights of this work reserved", " ".join(f"again{i}" for i in range(10))
    texts = [" ".join([*(f"a{i}x{j}" for j in range(12)), line, *(f"b{i}x{j}" for j in range(12))]) for i in range(200)]
    texts += [f"{line} {said_twice} {i}" for i in "xy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blocks, shards = deal_blocks(docs, "doc_id", "text", 5000)
    sent = {r.passage.decode() for r in substrings.recurring_passages(blocks, 13, shards).collect()}
    assert sent and all("again" in p for p in sent)


def test_a_shard_may_hold_more_words_than_there_are_letters():
    n = 90_000
    passages = [" ".join(f"{i * 13 + j:x}" for j in range(13)).encode() for i in range(n)]
    number = pa.array(range(n), pa.int64())
    table = pa.table({"block": number, "anchor": number, "key": number, "owner": number, "passage": passages, "crowd": number})
    found = substrings._locate_phrases(table, 13)
    assert found.column("owners").to_pylist() == [[i] for i in found.column("key").to_pylist()]


def _simhash(text: str | None) -> int:
    w = [x.lower() for x in words_of(text)]
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_brute_force(docs, rows):
    prints = [_simhash(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {}
    for g, (i, *_) in zip(group, rows, strict=True):
        smallest[g] = min((x for x in (smallest.get(g), i) if x is not None), default=None)
    expected = collections.Counter((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    found = simhash.near_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert simhash.keep_one_of_each(docs).count() == len(set(group))


def test_covering_masks_catch_every_small_difference():
    masks = simhash.covering_masks(3)
    assert all(
        any(not mask >> a & 1 and not mask >> b & 1 and not mask >> c & 1 for mask in masks)
        for a, b, c in itertools.combinations(range(64), 3)
    )


def test_large_buckets_are_divided_without_losing_links(spark, monkeypatch):
    pick = random.Random(5)
    centre = pick.getrandbits(62)
    bits = sorted({centre ^ sum(1 << b for b in pick.sample(range(62), pick.randint(0, 4))) for _ in range(150)})
    table = spark.createDataFrame([(b,) for b in bits], "bits long")

    def groups() -> int:
        links = simhash.link_fingerprints(table, 3).collect()
        group = {b: b for b in bits}
        for a, b in links:
            old, new = group[a], group[b]
            group = {k: new if g == old else g for k, g in group.items()}
        return len(set(group.values()))

    whole = groups()
    monkeypatch.setattr(simhash, "DIVIDE_ABOVE", 3)
    assert groups() == whole


def test_packing_keeps_every_token_once(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(docs, path, length=64).collect()
    model = Tokenizer.from_file(path)
    expected = collections.Counter((i, *model.encode(t or "", add_special_tokens=False).ids, 0) for i, t, *_ in rows)
    whole, open_doc = collections.Counter(), []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.start == len(open_doc) and p.length == len(p.ids) // 4
        open_doc += np.frombuffer(p.ids, "<u4").tolist()
        if len(open_doc) == p.doc_tokens:
            whole[(p.doc_id, *open_doc)] += 1
            open_doc = []
    assert whole == expected and not open_doc
    sizes = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes[p.sequence_id]
        sizes[p.sequence_id] += p.length
    assert max(sizes.values()) <= 64


def test_cuts_are_the_cheapest():
    cuts = np.array([0, 3, 5, 9, 12, 17, 20, 26])
    penalties = np.array([0, 1, 0, 4, 1, 0, 4, 0.0])

    def cost(path) -> float:
        total = 0.0
        for a, b in itertools.pairwise((0, *path)):
            i, j = cuts.tolist().index(a), cuts.tolist().index(b)
            assert i < j
            if b - a > 8:
                return math.inf
            total += penalties[j] + (0 if b - a in (2, 4) else 8 - (b - a))
        return total

    every = [(*c, 26) for n in range(7) for c in itertools.combinations(cuts[1:-1].tolist(), n)]
    assert cost(packing.best_cuts(cuts, penalties, 8).tolist()) == min(map(cost, every))


def test_language_model_counts_and_beats_single_words(docs, rows):
    train = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))

    def tokens(text: str | None) -> list:
        return [w.lower() for w in words_of(text)] + [None]

    counts = collections.Counter(w for i, t, *_ in rows if i is not None and i % 5 for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    share = {w: math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for _, t, *_ in rows for w in tokens(t)}
    expected = sorted((len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(share[w] for w in tokens(t)), 6)) for _, t, *_ in rows)
    found = maxent.score_texts(docs, train, block_bytes=20_000).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total}
    assert all(r.score < 0 for r in found)


def test_word_probabilities_add_up_to_one():
    pick = np.random.default_rng(1)
    weights = pick.normal(size=(maxent.LEVELS, maxent.ROWS, maxent.CLASSES)).astype(np.float32)
    cells = np.arange(maxent.CELLS)
    kinds = tuple(np.full(len(cells), key, np.uint64) for key in pick.integers(0, 1 << 62, 3))
    steps = [cells // maxent.CLASSES ** (maxent.LEVELS - level) for level in range(maxent.LEVELS + 1)]
    digits = np.stack([step % maxent.CLASSES for step in steps[1:]])
    tokens = maxent.Tokens(cells.astype(np.uint64), cells, digits, kinds, np.array([0, len(cells)]))
    assert np.exp(maxent.log_probabilities(weights, tokens)).sum() == pytest.approx(1, abs=1e-4)


def test_word_order_is_learned(spark):
    # Made-up words that all end alike, so that only the step within their class can tell them apart.
    pick = random.Random(5)
    names = [f"w{n}ing" for n in range(40)]

    def text() -> str:
        at = pick.randrange(40)
        return " ".join(names[(at + k) % 40] for k in range(60))

    docs = spark.createDataFrame([(n, text(), "kept") for n in range(600)], "doc_id long, text string, _train string")
    found = maxent.score_texts(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").select("*", "row._train").collect()
    assert len(found) == 120 and all(r._train == "kept" for r in found)
    assert all(r.score > 0.7 * r.base_score for r in found)


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "ver"]}
    rows = [(i, " ".join("".join(pick.choices(sounds[k], k=3)) for _ in range(8)), k) for i, k in enumerate([*sounds] * 60)]
    odd = [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None), (None, "kalo mitu", None)]
    table = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    found = language.identify(table, F.coalesce(F.col("doc_id") < 80, F.lit(False))).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].language == k for i, _, k in rows)
    assert [by_id[i].language for i in (900, 901, 902, None)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found)


def test_code_lengths_match_plain_context_trees(spark):
    pick = random.Random(9)
    texts = {k: ["".join(pick.choices(letters, k=pick.randint(1, 30))) for _ in range(40)] for k, letters in (("aa", "abcd "), ("bb", "bcde "))}
    rows = [(t.encode(), k, n) for k in texts for n, t in enumerate(texts[k])]
    trees = language.train_trees(spark.createDataFrame(rows, "text binary, language string, key long"), 1000)
    new = ["abcabe d", "e", "ddddd", "", "cab bed"]
    found = language.code_lengths(trees, next(text_runs(pa.array([t.encode() for t in new], pa.binary()))))
    for column, k in enumerate(trees.languages):
        followers = collections.defaultdict(collections.Counter)
        for text in texts[k]:
            for at, letter in enumerate(text):
                before = ("\0" * language.ORDER + text[:at])[-language.ORDER :]
                for order in range(language.ORDER + 1):
                    followers[before[language.ORDER - order :]][letter] += 1

        def bits(text: str, followers=followers) -> float:
            total = 0.0
            for at, letter in enumerate(text):
                before, share = ("\0" * language.ORDER + text[:at])[-language.ORDER :], 1 / 256
                for order in range(language.ORDER + 1):
                    if seen := followers.get(before[language.ORDER - order :]):
                        whole = seen.total() + len(seen)
                        share = seen[letter] / whole if letter in seen else len(seen) / whole * share
                total -= math.log2(share)
            return total

        assert np.allclose(found[:, column], [bits(t) for t in new], rtol=1e-4)


def test_columns_with_odd_names_are_kept(spark):
    names = ["a.b", "_id", "_train", "_text_hash", "turns", "key", "row", "block", "size"]
    table = spark.createDataFrame([(i, f"word{i} " * 5, "s", *names) for i in range(4)], ["doc_id", "text", "source", *names])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert simhash.keep_one_of_each(table).columns == table.columns
    for result in (
        substrings.remove_repeats(table), toxicity.score_toxicity(table, labels, F.lit(True)),
        maxent.score_texts(table, F.lit(True)), mixing.mix_sources(table),
    ):
        kept = result.select("row").collect()
        assert len(kept) == 4 and all(r.row[n] == n for r in kept for n in names)


def test_marginals_match_enumeration(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE", 3)
    pick = np.random.default_rng(2)
    scores, moves, first = pick.normal(size=9) * 2, pick.normal(size=(2, 2)), np.array([0, 2, 2, 9])
    found, _ = toxicity.marginals(scores, moves, first)
    for a, b in itertools.pairwise(first):
        total, toxic = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=int(b - a)) if b > a else ():
            weight = np.exp(moves[:, tags[0]]).sum() * math.exp(
                sum(s * t for s, t in zip(scores[a:b], tags, strict=True)) + sum(moves[x, y] for x, y in itertools.pairwise(tags))
            )
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert b == a or np.allclose(toxic / total, found[a:b])


def test_toxic_words_are_learned_and_located(spark):
    pick = random.Random(4)
    plain = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(400):
        text = pick.choices(plain, k=30)
        if bad := i % 5 == 0:
            text.insert(pick.randrange(30), "zzword" + pick.choice(["", "en", "es"]))  # made up for the test
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    rows += [(1000, None), (1001, ""), (1002, "é Zzword!"), (None, "abc")]
    found = toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"),
        F.col("doc_id") < 300,
    ).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert all((by_id[i].score >= 0.3) == bool(bad) for i, bad in labels[300:])
    assert by_id[1000].score == by_id[1001].score == 0
    assert [tuple(s) for s in by_id[1002].spans] == [(2, 6)]


def test_all_words_of_clean_texts_count_as_clean():
    pick = random.Random(7)
    plain = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(200)]
    texts = [pick.choices(plain, k=64) for _ in range(200)]
    for i in range(0, 200, 5):
        texts[i][pick.randrange(64)] = "zzword"  # made up for the test
    clean = [f"clean{i}" for i in range(200)]
    for i, text in enumerate(texts):
        text[20] = clean[i]  # a word that only this text has
    toxic = np.arange(200) % 5 == 0
    field = toxicity.fit(pa.array([" ".join(t).encode() for t in texts], pa.binary()), toxic, np.ones(200))
    _, features = toxicity.read_words(next(text_runs(pa.array([" ".join(clean).encode()], pa.binary()))))
    assert (field.weights[features[:, 0]] < 0).all()


def test_fitting_takes_little_memory_for_each_word(monkeypatch):
    monkeypatch.setattr(toxicity, "BUCKETS", 1 << 12)
    monkeypatch.setattr(toxicity, "PASSES", 1)
    rng = np.random.default_rng(5)
    texts = pa.array([" ".join(f"w{i}" for i in rng.integers(0, 5000, 1000)).encode() for _ in range(1000)], pa.binary())
    tracemalloc.start()
    toxicity.fit(texts, np.arange(1000) % 2 == 0, np.ones(1000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 110 * 1_000_000  # bytes, for a million words


def test_mix_reaches_its_targets(spark):
    pick = random.Random(6)
    rows = [(i, pick.choice("abc") if i % 50 else None, " ".join(["w"] * int(pick.expovariate(0.02)))) for i in range(5000)]
    rows += [(9000, "a", None), (None, "a", "x y"), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and {r.copies for r in found} <= {0, 1, 2, 3}
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        assert r.size == len(words_of(r.row.text))
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * r.copies
        target[r.row.source] = r.target
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 5 + 0.01 * target[s] for s in target)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert collections.Counter((r.doc_id, r.copies) for r in again) == collections.Counter((r.doc_id, r.copies) for r in found)


def test_small_sources_reach_their_targets_too(spark):
    pick = random.Random(8)
    rows = [(i, f"s{i % 12:02}", " ".join(["w"] * int(20 + pick.expovariate(0.005)))) for i in range(12 * 15)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for source in {r.row.source for r in found}:
        own = [r for r in found if r.row.source == source]
        assert abs(sum(r.size * r.copies for r in own) / own[0].target - 1) < 0.03
        rate = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1} and abs(sum(r.copies for r in own) - rate * len(own)) < 3


def test_shares_stop_at_the_cap():
    shares = mixing.share_out({"a": 10, "b": 1000, "c": 0}, {"a": 5, "b": 2, "c": 1}, 3)
    assert shares == {"a": 30, "b": 980, "c": 0}


def test_nearest_vectors_recall(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, 16))
    data = (centres[pick.integers(0, 20, 3000)] + 0.3 * pick.normal(size=(3000, 16))).astype(np.float32)
    data[100:400] = data[100]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [math.nan] * 16), (5060, [None] * 16), (5080, [1.0]), rows[20]]
    found = vectors.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    by_query = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        by_query[r.query_id].append((r.vec_id, r.score))
    exact = data.astype(float)
    assert set(by_query) == set(range(0, 3000, 20))
    hits = 0
    for q, answers in by_query.items():
        products = exact @ exact[q]
        products[q] = -math.inf
        best = np.lexsort((np.arange(3000), -np.round(products, 9)))[:20]
        hits += len({v for v, _ in answers} & set(best.tolist()))
        assert len(answers) == 20 and all(abs(s - products[v]) < 1e-9 for v, s in answers)
        assert answers == sorted(answers, key=lambda a: (-a[1], a[0]))
    assert hits / (20 * len(by_query)) >= 0.9


def test_nearest_codes_are_exact(spark, monkeypatch):
    pick = random.Random(8)
    centres = [pick.getrandbits(64) for _ in range(5)]
    codes = [pick.choice(centres) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 12))) for _ in range(400)]
    codes += [pick.getrandbits(64) for _ in range(200)] + [codes[0]] * 60
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[10], (None, 5), (2000, None)], "vec_id long, code long")
    monkeypatch.setattr(binary_codes, "PART_CODES", 150)
    monkeypatch.setattr(binary_codes, "BLOCK_QUERIES", 7)
    found = binary_codes.nearest_codes(table, F.col("vec_id") % 20 == 0, 9, "vec_id", F.col("code"))
    answers = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        answers[r.query_id].append((r.distance, r.vec_id))
    assert answers == {
        q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:9] for q in range(0, len(codes), 20)
    }


def test_sign_code(spark):
    vector = [1.0 if i in (0, 5, 63) else -1.0 for i in range(64)]
    table = spark.createDataFrame([(vector,), (None,)], "v array<float>")
    assert [r[0] for r in table.select(binary_codes.sign_code(F.col("v"))).collect()] == [1 + 32 - (1 << 63), None]


def test_chat_layouts_and_round_trip(spark):
    # Made-up records, one for each layout, with texts that imitate marks.
    records = [
        '{"messages": [{"role": "user", "content": "<|end|>\\\\p"}, {"role": "assistant", "content": null}]}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"prompt": "a", "completion": "b"}', '{"prompt": "a", "response": "b"}', '{"instruction": "a", "output": "b"}',
        '{"instruction": "a", "input": "", "output": "b"}', '{"other": 1}', None,
    ]
    table = spark.createDataFrame([(r,) for r in records], "json string").select(F.parse_json("json").alias("record"))
    done = chat.canonical_turns(table).withColumn("text", chat.format_turns(F.col("turns")))
    found = [r for r in done.select("turns", chat.read_turns(F.col("text")).alias("back")).collect()]
    assert all(r.turns == r.back for r in found)
    turns = [r.turns and [tuple(t) for t in r.turns] for r in found]
    assert turns[0] == [("user", "<|end|>\\p"), ("assistant", "")]
    assert turns[1:] == [[("user", "a"), ("assistant", "b")]] * 5 + [None, None]


def test_further_fields_do_not_hide_a_layout(spark):
    # Made-up records.
    records = [
        '{"id": 7, "messages": [{"role": "user", "content": "a", "name": "x"}, {"role": "assistant", "content": "b"}]}',
        '{"source": "s", "prompt": "a", "completion": "b"}', '{"messages": []}',
    ]
    table = spark.createDataFrame([(r,) for r in records], "json string").select(F.parse_json("json").alias("record"))
    turns = [r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(table).collect()]
    assert turns == [[("user", "a"), ("assistant", "b")]] * 2 + [[]]


def test_every_layout_has_its_own_fingerprints():
    known = chat.known_fingerprints()
    sets = sum(
        any(set(paths) <= set(found) for paths in chat.LAYOUTS)
        for n in range(len(chat.PATHS) + 1) for found in itertools.combinations(chat.PATHS, n)
    )
    assert len(known) == sets and set(known.values()) == set(range(len(chat.LAYOUTS)))


def test_long_conversations_are_read_back(spark):
    # Made-up turns.
    rows = [(1, n, "assistant" if n % 2 else "user", f"é|{n}") for n in range(3001)]
    table = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert table.select(chat.read_learned(F.col("formatted"), F.col("mask"))).first()[0] == "".join(t for *_, r, t in rows if r == "assistant")


def test_conversations_keep_texts_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "x|y\\"), (1, 0, "user", "é<|end|>"), (1, 2, None, None), (2, 0, "assistant", ""), (1, 1, "assistant", "x|y\\")]
    table = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    one, two = table.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("mask")).alias("learned")
    ).orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns] == [("user", "é<|end|>"), ("assistant", "x|y\\"), ("assistant", "x|y\\"), ("", "")]
    assert (one.learned, two.learned) == ("x|y\\x|y\\", "")
    assert sum(m.length for m in one.mask) == len(one.formatted)


def test_learned_text_is_cut_by_the_masks_lengths(spark):
    # A made-up text whose mask covers only the first two letters of the answer.
    mask = "array(struct(13 AS length, false AS learned), struct(2 AS length, true AS learned), struct(8 AS length, false AS learned))"
    table = spark.range(1).select(F.lit("<|assistant|>abc<|end|>").alias("formatted"), F.expr(mask).alias("mask"))
    assert table.select(chat.read_learned(F.col("formatted"), F.col("mask"))).first()[0] == "ab"


def test_empty_tables_give_empty_results(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    every = F.lit(True)
    for result in (
        substrings.remove_repeats(no_docs), simhash.near_duplicates(no_docs), packing.pack(no_docs, path),
        language.identify(no_docs, every), toxicity.score_toxicity(no_docs, labels, every),
        maxent.score_texts(no_docs, every), mixing.mix_sources(no_docs),
        vectors.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), every),
    ):
        assert result.collect() == []
