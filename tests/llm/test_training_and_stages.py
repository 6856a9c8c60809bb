"""Expected counts by enumerating all paths, and pipeline stages on made-up rows whose columns clash."""

import itertools

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import markov


def _all_paths(model, text):
    """Expected counts as the sum over every sequence of states, weighted by its probability."""
    start, moves, emits, total = np.zeros(markov.STATES), np.zeros((markov.STATES,) * 2), np.zeros((markov.STATES, markov.CLASSES)), 0
    for path in itertools.product(range(markov.STATES), repeat=len(text)):
        p = model.start[path[0]] * np.prod([model.moves[a, b] for a, b in zip(path, path[1:])]) * np.prod([model.emits[s, c] for s, c in zip(path, text)])
        total += p
        start[path[0]] += p
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
        for s, c in zip(path, text):
            emits[s, c] += p
    return np.concatenate([start, moves.ravel(), emits.ravel()]) / total


def test_expected_counts_equal_the_sum_over_all_paths():
    model = markov.Model.guess(np.arange(markov.CLASSES, dtype="float64"))
    texts = [[5, 7, 5, 0], [0], [900, 3, 0]]
    got = markov.expected_counts(model, [np.array(t, "<u2").tobytes() for t in texts])
    assert np.allclose(got, sum(_all_paths(model, t) for t in texts))


def test_cut_texts_count_every_token_and_transition_once(monkeypatch):
    draw = np.random.default_rng(4)
    model = markov.Model.guess(draw.uniform(1, 100, markov.CLASSES))
    texts = [draw.integers(0, markov.CLASSES, n).astype("<u2").tobytes() for n in (1000, 128, 129, 1)]
    cut = markov.expected_counts(model, texts)
    monkeypatch.setattr(markov, "TRAINED_STRETCH", 2000)
    whole = markov.expected_counts(model, texts)
    n = markov.STATES
    for counts in (cut, whole):
        assert np.isclose(counts[:n].sum(), 4)
        assert np.isclose(counts[n : n * (n + 1)].sum(), 999 + 127 + 128)
        assert np.isclose(counts[n * (n + 1) :].sum(), 1000 + 128 + 129 + 1)
    assert np.abs(cut - whole).max() < 5


def test_stages_keep_columns_whose_names_clash(spark, scratch):
    good, bad = "a calm sentence about the weather in {} towns. It goes on for some more words, number {}.", "BUY $$$ {} !!! http {} >>>"
    rows = [(i, (good if i % 2 else bad).format(i, i * 7), "en", "web", i, f"label {i}", i * 2, f"t{i}", i, i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label string, scores int, _text string, row int, id int")
    spark.createDataFrame([(i, i % 2, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels")
    want = {r.doc_id: r for r in docs.collect()}
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.distinct_documents, corpus_pipeline.mixed_documents):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r == want[r.doc_id] for r in found)
    doubled = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 100))
    assert corpus_pipeline.distinct_documents(spark, doubled, scratch).count() == corpus_pipeline.distinct_documents(spark, docs, scratch).count()
