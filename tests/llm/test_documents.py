"""Mixing, packing, licences, duplicates, quality and scores of documents, against brute force and round trips."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from quotelake.llm import licenses, markov, mixing, near_duplicates, packing, quality, queries

SCHEMA = "doc_id long, text string, source string, lang string, size string"


def made_up(n=400, seed=2):
    """Made-up texts of random words, with odd rows: nulls, empty and very long texts, repeats."""
    draw = np.random.default_rng(seed)
    words = np.array([a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe", "é")])
    rows = [(i, " ".join(draw.choice(words, draw.integers(1, 200))), f"s{i % 7 if i % 3 else 0}", "en", "clash") for i in range(n)]
    rows += [(None, "ka lo", None, None, None), (n, None, "s1", "en", None), (n + 1, "", "empty", None, None), (n + 2, " \n\t ", None, "fr", None)]
    rows += [rows[3], rows[3], (n + 3, rows[3][1], "s1", "en", None), (n + 4, " ".join(draw.choice(words, 30_000)), "s2", "en", None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def targets(sizes, weights=(1, 2, 3), cap=3):
    """Shares by weight; what exceeds the cap is dealt out again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if shares[s] > cap * sizes[s]]
        if not over:
            return full | shares
        for s in over:
            full[s] = cap * sizes[s]
            left -= full[s]


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert Counter((r.row.doc_id, r.row.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")) and 0 <= r.copies <= 3
        sizes[r.row.source] += r["size"]
        taken[r.row.source] += r["size"] * r.copies
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.row.source] and math.isclose(r.target, expected[r.row.source], rel_tol=1e-9, abs_tol=1e-6)
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 0.02 * expected[source] + 5
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, rows))


def test_sources_that_grow_keep_all_documents(spark):
    """Neither groups of mixed sizes nor a few very long documents cost others their copy."""
    draw = np.random.default_rng(12)
    # Made-up sizes: one document in 500 is very long.
    sizes = [(i, f"s{i % 3}", int(draw.integers(20_000, 30_000) if i // 3 % 500 == 7 else draw.lognormal(4, 1) + 1)) for i in range(6000)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, words long")
    rows = mixing.mix(docs, weights=(20, 21, 30), words_in=docs["words"]).collect()
    assert len(rows) == len(sizes)
    taken = defaultdict(int)
    for r in rows:
        taken[r.row.source, r.source_size, r.target] += r["size"] * r.copies
        assert r.copies >= 1 or r.target < r.source_size
    assert sum(target > size for _, size, target in taken) in (1, 2)
    assert all(abs(words - target) < 0.01 * target for (_, _, target), words in taken.items())


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    extra = [(1000, "two  blanks \n and\n\n lines ", "s", "en", None), (1001, "it's 12 o'clock  !\u00a0ok \u2003x", "s", "en", None)]
    given = docs.unionByName(docs.sparkSession.createDataFrame(extra, SCHEMA)).collect()
    packed = packing.pack(docs.unionByName(docs.sparkSession.createDataFrame(extra, SCHEMA))).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        assert len(p.tokens) == 4 * p.length > 0
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, rows in pieces.items():
        texts = [r.text or "" for r in given if r.doc_id == doc_id]
        ids = np.array(tokenizer.encode(texts[0], add_special_tokens=False).ids + [0], "<u4").tobytes()
        made = b"".join(p.tokens for p in sorted(rows, key=lambda p: p.start))
        assert len(made) == len(ids) * len(texts)
        if len(texts) == 1:
            assert made == ids
    assert pieces.keys() == {r.doc_id for r in given}
    for rows in sequences.values():
        offset = 0
        for p in sorted(rows, key=lambda p: p.offset):
            assert p.offset == offset
            offset += p.length
        assert offset <= 1024 and offset & (offset - 1) == 0


@pytest.mark.parametrize("text", ["a <|endoftext|> b<|endoftext|>", "x" + " " * 1_000_000 + "y z", "\n" * 1_000_000], ids=["special", "blanks", "breaks"])
def test_rare_texts_have_the_ids_of_the_full_tokenizer(text):
    """Made-up texts with a special token or very long white space."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode(text) == np.array(ids, "<u4").tobytes()


def test_long_words_are_not_remembered(spark):
    """Made-up texts without spaces: their ids and scores are those of any other word."""
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    long = "ka" * 2000
    assert encoder.encode(f"a {long} b {long}") == encoder.ids(f"a {long} b {long}")
    assert set(encoder) == {"b"}
    rows = spark.createDataFrame([(1, f"{long} x {long}", False), (2, f"{long} {long}y", True)], "doc_id long, text string, held_out boolean")
    scored = {r.doc_id: r for r in markov.score(rows).collect()}
    assert [(scored[i].n_tokens, scored[i].n_known, scored[i].train_tokens) for i in (1, 2)] == [(4, 4, 4), (3, 2, 4)]
    assert math.isclose(scored[2].base_score, math.log10(3 / 8) + math.log10(1 / 8) + math.log10(2 / 8))


def test_windows_stay_few(monkeypatch):
    """Rests of over half a window never fit together; the open windows are cut anew."""
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 20)
    windows, closed = packing.Windows(64), []
    for i in range(500):
        closed += windows.place((i, 0, bytes(4 * (33 + i % 20))))
        assert windows.count.sum() <= 20
    closed += windows.recut(keep_rest=False)
    assert sum(len(p[2]) for w in closed for p in w) == sum(4 * (33 + i % 20) for i in range(500))


def test_licences_equal_a_plain_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up texts with phrases at their ends, next to each other and across odd separators.
    extra = [(-1, "MIT License", ""), (-2, "x CC-BY cc by\u00e9 cc--BY", ""), (-3, None, ""), (-4, "", ""), (-5, "gnu general public license " * 3, ""), (-1, "MIT License", "")]
    texts = docs.select("doc_id", "text").collect() + [e[:2] for e in extra]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"))
    for r, (doc_id, text) in zip(sorted(found.collect(), key=lambda r: r.doc_id), sorted(texts, key=lambda t: t[0])):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert (r.doc_id, r.n_words) == (doc_id, len(words))
        assert sorted((p.start, p.label) for p in r.places if p.exact) == sorted(places)
        assert 0 <= r.score <= 1 and (r.score == 1) >= bool(places)


def test_licence_notices_may_be_changed_a_little(spark):
    text = "note: Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and its associated documentation files"
    found = licenses.find_licenses(spark.createDataFrame([(1, text), (2, "permission is granted to copy")], "doc_id long, text string"))
    assert [[p.label for p in r.places] for r in found.orderBy("doc_id").collect()] == [["mit"], []]


def test_licence_notices_stand_together_and_in_order(spark):
    """Made-up texts that hold a notice's words, but far apart or in another order."""
    bsd = next(text for text, label in licenses.NOTICES.items() if label == "bsd").split()
    pairs = [" ".join(bsd[i : i + 2]) for i in range(0, len(bsd), 2)]
    texts = [
        "All rights and other rights reserved", " and so on with it ".join(pairs), " ".join(bsd[10:] + bsd[:10]),
        "all rights reserved, all rights reserved", "x " + " ".join(bsd[:5] + ["all"] + bsd[5:12] + bsd[13:]),
    ]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(p.start, p.label) for p in r.places] for r in found] == [[], [], [], [(0, "all-rights-reserved"), (3, "all-rights-reserved")], [(1, "bsd")]]
    assert found[0].score == found[1].score == 0 and found[3].score == 1 and 0.7 <= found[4].score < 1


def test_licence_names_count_in_any_wording(spark):
    texts = ["License: CC BY-NC 4.0", "Licensed under CC BY-NC 3.0", "cc-by-sa", "(CC BY-SA 2.5) all", "CC BY 4.0", "cc by the sa"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [{p.label for p in r.places} - {"cc-by"} for r in found] == [{"cc-by-nc"}, {"cc-by-nc"}, {"cc-by-sa"}, {"cc-by-sa"}, set(), set()]
    assert all([p.label for p in r.places if p.exact] == ["cc-by"] for r in found)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rows = made_up(120)
    draw = np.random.default_rng(4)
    for of in range(0, 60, 3):  # copies with a few words changed
        words = (rows[of][1] + " " + rows[of + 1][1] + " " + rows[of + 2][1]).split()
        for i in range(int(draw.integers(2, 9))):
            changed = list(words)
            for at in draw.integers(0, len(words), int(draw.integers(0, max(1, len(words) // 40)))):
                changed[at] = f"w{draw.integers(1000)}"
            rows.append((1000 + of * 10 + i, " ".join(changed), "s", "en", None))
    monkeypatch.setattr(near_duplicates, "TEXTS_IN_BLOCK", 4)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    texts = sorted({r[1] for r in rows if shingles(r[1])})
    sets = [shingles(t) for t in texts]
    linked = {t: {u for u, b in zip(texts, sets) if u != t and len(a & b) >= 0.8 * len(a | b)} for t, a in zip(texts, sets)}
    group = {t: t for t in texts}
    for _ in texts:
        group = {t: min([group[t], *(group[u] for u in linked[t])]) for t in texts}
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        if text in group:
            ids[group[text]].append(doc_id)
    expected = {(d, min((i for i in ids[group[t]] if i is not None), default=None), len(linked[t]), sum(r[1] == t for r in rows)) for d, t, *_ in rows if t in group}
    expected |= {(d, d, 0, 1) for d, t, *_ in rows if t not in group}
    assert {(r.doc_id, r.class_id, r.links, r.copies) for r in got} == expected
    assert len({r.doc_id for r in got if r.keep}) == len(ids) + sum(t not in group for _, t, *_ in rows)


@pytest.mark.parametrize("cuts", [[], [2], [3], [1, 4], [0, 3, 5, 5]])
def test_candidates_of_runs_across_batches(cuts):
    """A single run, one that goes on into the last batch, and empty batches."""
    for runs in ([1] * 5, [1, 1, 2, 2, 2]):
        rows = pd.DataFrame({"run": runs, "copy_of": [b"a", b"b", b"c", b"d", b"e"], "signature": [bytes(8)] * 5})
        batches = [rows.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, 5])]
        found = pd.concat(near_duplicates._candidates(0.6)(iter(batches)))
        expected = {("a", t) for t in "bcde"} if runs[2] == 1 else {("a", "b"), ("c", "d"), ("c", "e")}
        assert {(a.decode(), b.decode()) for a, b in zip(found["src"], found["dst"])} == expected


def test_quality_is_learnt(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = "doc_id % 3 = 0"
    scored = quality.classifier(docs, labels.where(f"not ({held_out})"))(docs.where(held_out)).join(labels, "doc_id").collect()
    right = [(r.scores.quality >= 0.5) == (r.quality == 1) for r in scored]
    assert len(right) > 80 and np.mean(right) > 0.95


def test_classifiers_learn_from_all_unlabelled_rows(spark):
    """The sums of all tasks, and a fit with them, against the same rows at once; the features are made up."""
    draw = np.random.default_rng(3)
    x = (draw.random((300, quality.CONTENT + 32)) * 0.5).astype("<f2")
    weights = [draw.normal(0, 1, quality.CONTENT + 1), draw.normal(0, 3, 33)]
    rows = spark.createDataFrame([(r.tobytes(),) for r in x], "features binary").repartition(7)
    views = quality.views_of([r.tobytes() for r in x])
    scores = [quality.logit(v, w) for v, w in zip(views, weights)]
    for i, (n, slope, bend) in enumerate(quality.learn_from_each_other(rows, weights)):
        sure = np.abs(scores[1 - i]) > quality.SURE
        v, p = np.c_[views[i], np.ones(300)][sure], 1 / (1 + np.exp(-scores[i][sure]))
        assert n == sure.sum() > 0
        assert np.allclose(slope, v.T @ ((scores[1 - i][sure] > 0) - p)) and np.allclose(bend, v.T @ np.diag(p * (1 - p)) @ v)


def test_markov_scores(spark):
    rows = [(i, t, i % 5 == 2) for i, (_, t, *_) in enumerate(made_up(150))]
    scored = markov.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    tokens = {i: [w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t, _ in rows}
    counts = Counter(w for i, _, h in rows if not h for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)


def test_forward_recursion_sums_over_all_paths(monkeypatch):
    """Against the sum over every path, with texts cut into stretches of three tokens."""
    from itertools import product

    monkeypatch.setattr(markov, "SCORED_STRETCH", 3)
    draw = np.random.default_rng(6)
    model = markov.Model.guess(draw.uniform(0, 50, markov.CLASSES))
    model.moves = draw.dirichlet(np.ones(markov.STATES), markov.STATES)
    texts = [draw.integers(0, markov.CLASSES, n).astype("<u2") for n in (1, 2, 3, 4, 4)]
    for text, got in zip(texts, markov.log_likelihoods(model, [t.tobytes() for t in texts])):
        total = 0.0
        for path in product(range(markov.STATES), repeat=len(text)):
            chance = model.start[path[0]] * model.emits[path[0], text[0]]
            for a, b, c in zip(path, path[1:], text[1:]):
                chance *= model.moves[a, b] * model.emits[b, c]
            total += chance
        assert math.isclose(got, math.log(total), rel_tol=1e-9)


def test_training_raises_the_likelihood():
    draw = np.random.default_rng(8)
    texts = [np.concatenate([draw.integers(1, 40, n) + 40 * (n % 3), [0]]).astype("<u2").tobytes() for n in draw.integers(1, 300, 60)]
    model = markov.Model.guess(np.ones(markov.CLASSES))
    scores = []
    for _ in range(6):
        scores.append(markov.log_likelihoods(model, texts).sum())
        model = markov.Model.of(markov.expected_counts(model, texts))
    assert scores == sorted(scores)


def test_held_out_texts_score_above_word_counts(spark, sf001):
    held_out = [r for r in queries.scored_texts(spark, sf001).collect() if r.held_out]
    assert len(held_out) > 100 and all(zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in held_out)
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.mix(nothing).count() == 0
    assert packing.pack(nothing).count() == 0
    assert licenses.find_licenses(nothing).count() == 0
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert quality.classifier(nothing, labels)(nothing).count() == 0
    assert markov.score(nothing.selectExpr("*", "true AS held_out")).count() == 0
