"""Text quality by co-training two classifiers.

One classifier sees what a text says, the other what is known about its page:
language, source, length and layout. In each round either labels the documents it
is sure of, among all without a label, for the other to learn from. Their calibrated
scores are then combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import stored

#: Labelled documents that the classifiers are fitted on, at most. All others take part without a label.
LABELLED = 10_000
#: Log odds from which a classifier is sure of a document.
SURE = 3
ROUNDS = 3
TRIGRAMS, SOURCES, LANGUAGES = 256, 16, 8
CONTENT = TRIGRAMS + 3


def content_features(text: str):
    """Shares of hashed letter triples and how much of the text is new as it goes on."""
    import numpy as np

    raw = np.frombuffer(text.encode(), dtype="uint8").astype("uint32")
    hashed = ((raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D) >> 16) % TRIGRAMS if len(raw) > 2 else raw[:0]
    shares = np.sqrt(np.bincount(hashed, minlength=TRIGRAMS) / max(1, len(hashed)))
    words = text.split()
    pairs = set(zip(words, words[1:]))
    return np.r_[shares, len(set(words)) / (len(words) + 1), len(pairs) / (len(words) + 1), np.log1p(len(words)) / 10]


def page_features(text: str, source: str | None, lang: str | None):
    """Source, language, length and layout: lines, and kinds of characters."""
    import zlib

    import numpy as np

    places = np.zeros(SOURCES + LANGUAGES)
    places[zlib.crc32((source or "").encode()) % SOURCES] = 0.3
    places[SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 0.3
    raw = np.frombuffer(text.encode(), dtype="uint8")
    kinds = np.bincount(KIND[raw], minlength=6) / max(1, len(raw))
    lines = text.count("\n") + 1
    return np.r_[places, np.sqrt(kinds), np.log1p(len(raw)) / 10, np.log1p(len(raw) / lines) / 10]


def _kinds():
    import numpy as np

    kind = np.full(256, 5)  # beyond ASCII
    for i, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r", b".,;:'\"()-")):
        kind[list(members)] = i
    kind[[c for c in range(33, 127) if kind[c] == 5]] = 4
    kind[list(b"!#$%&*+/<=>@[\\]^_`{|}~?")] = 2
    return kind


KIND = _kinds()


def fit(x, y, more=None, penalty: float = 1e-3):
    """Weights of a logistic regression with an intercept, by Newton's method.

    ``more`` stands for further rows: weights ``at``, and the ``slope`` and ``bend`` that
    the rows' log likelihood has there.
    """
    import numpy as np

    x = np.c_[x, np.ones(len(x))]
    at, further, bent = more or (0, 0, np.zeros((x.shape[1], x.shape[1])))
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty * len(x))
    ridge[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w + further - bent @ (w - at)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge) + bent
        w = w + np.linalg.solve(bend, slope)
    return w


def logit(x, w):
    import numpy as np

    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def views_of(features: list[bytes]) -> list:
    """Content and page features of documents, a row each."""
    import numpy as np

    x = np.frombuffer(b"".join(features), dtype="<f2").reshape(len(features), -1).astype("float64")
    return [x[:, :CONTENT], x[:, CONTENT:]]


def learn_from_each_other(unlabelled: DataFrame, weights: list) -> list:
    """What each classifier learns from the documents that the other one is sure of.

    Returns for each the number of these documents, and slope and bend of their log
    likelihood at its ``weights``. Tasks send sums, whose lines are added up by key, so what
    reaches the driver has a fixed size.
    """
    import numpy as np

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(w) + 2, len(w))) for w in weights]  # bend, slope, number
        for rows in batches:
            if not len(rows):
                continue
            views = views_of(rows["features"].tolist())
            scores = [logit(v, w) for v, w in zip(views, weights)]
            for total, view, own, other in zip(sums, views, scores, reversed(scores)):
                sure = np.abs(other) > SURE
                x = np.c_[view[sure], np.ones(sure.sum())]
                p = 1 / (1 + np.exp(-own[sure]))
                total[:-2] += (x * (p * (1 - p))[:, None]).T @ x
                total[-2] += x.T @ ((other[sure] > 0) - p)
                total[-1] += sure.sum()
        for i, total in enumerate(sums):
            yield pd.DataFrame({"classifier": i, "line": range(len(total)), "sums": [line.tobytes() for line in total]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        lines = np.stack([np.frombuffer(line) for line in sorted(rows["sums"])])
        return rows[["classifier", "line"]].head(1).assign(sums=lines.sum(axis=0).tobytes())

    kind = "classifier int, line int, sums binary"
    found = unlabelled.select("features").mapInPandas(gather, kind).groupBy("classifier", "line").applyInPandas(add, kind).collect()
    learnt = []
    for i, w in enumerate(weights):
        lines = [np.frombuffer(r.sums) for r in sorted(found, key=lambda r: r.line) if r.classifier == i] or np.zeros((len(w) + 2, len(w)))
        learnt.append((lines[-1][0], lines[-2], np.stack(lines[:-2])))
    return learnt


def co_train(views: list, labels, unlabelled: DataFrame):
    """Weights of each view's classifier, their calibration, and what combines their scores.

    A fifth of the labelled rows is kept from training; calibration and combination are
    fitted on it. In each round either classifier learns from all ``unlabelled`` documents
    that the other one is sure of. Together they weigh as much as the labelled rows.
    """
    import numpy as np

    kept = np.concatenate([np.flatnonzero(labels == c)[::5] for c in (0, 1)])
    known = np.setdiff1d(np.arange(len(labels)), kept)
    weights = [fit(v[known], labels[known]) for v in views]
    for _ in range(ROUNDS):
        learnt = learn_from_each_other(unlabelled, weights)
        shares = [len(known) / max(n, len(known)) for n, _, _ in learnt]
        weights = [fit(v[known], labels[known], (w, share * slope, share * bend)) for v, w, share, (_, slope, bend) in zip(views, weights, shares, learnt)]
    calibration = [fit(logit(v[kept], w)[:, None], labels[kept]) for v, w in zip(views, weights)]
    calibrated = np.stack([logit(logit(v[kept], w)[:, None], c) for v, w, c in zip(views, weights, calibration)], axis=1)
    return weights, calibration, fit(calibrated, labels[kept])


def classifier(docs: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fits both classifiers and returns what adds their scores to documents.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad). The returned function adds a struct
    column ``scores`` to any table with these columns: ``content`` and ``page``, either
    classifier's calibrated chance that the document is good, and ``quality``, that of
    both together.

    The classifiers are fitted on ``LABELLED`` labelled documents at most, drawn by a hash
    of their ids, and on all others without a label. Null and contradictory labels are
    left out. With fewer than ten labels of either kind every document scores one half.
    Null texts, sources and languages are like empty ones, repeated rows are scored
    each, and an empty table stays empty.
    """
    import numpy as np

    clear = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"), F.max("quality").alias("most"))
        .where("label = most")
        .select("doc_id", "label")
    )
    clear = stored(clear, "labels")
    drawn = F.xxhash64("doc_id")
    # About a tenth more than are needed pass the first filter, so that few are sorted in one place.
    share = min(1.0, 1.1 * LABELLED / max(1, clear.count()))
    chosen = clear.where(F.pmod(drawn, F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy(drawn, "doc_id").limit(LABELLED)

    def features(texts, sources, langs) -> list:
        texts = [t or "" for t in texts]
        return [np.stack([content_features(t) for t in texts]), np.stack([page_features(*r) for r in zip(texts, sources, langs)])]

    @F.pandas_udf("binary")
    def described(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        return pd.Series([f.tobytes() for f in np.concatenate(features(text, source, lang), axis=1).astype("<f2")], dtype=object)

    known = stored(docs.select("doc_id", described("text", "source", "lang").alias("features")), "features")
    # At most LABELLED ids, so the table may be broadcast.
    chosen = F.broadcast(stored(chosen, "chosen"))
    sample = known.join(chosen, "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("features", "ascending")])
    label = np.array(sample.column("label").to_pylist(), dtype="int64")
    model = None
    if min((label == 0).sum(), (label == 1).sum()) >= 10:
        model = co_train(views_of(sample.column("features").to_pylist()), label, known.join(chosen, "doc_id", "left_anti"))

    @F.pandas_udf("content double, page double, quality double")
    def scores(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        odds = np.zeros((len(text), 3))
        for at in range(0, len(text) if model else 0, 1000):
            part = slice(at, at + 1000)
            weights, calibration, combined = model
            views = features(text.iloc[part], source.iloc[part], lang.iloc[part])
            odds[part, :2] = np.stack([logit(logit(v, w)[:, None], c) for v, w, c in zip(views, weights, calibration)], axis=1)
            odds[part, 2] = logit(odds[part, :2], combined)
        return pd.DataFrame(1 / (1 + np.exp(-odds)), columns=["content", "page", "quality"])

    return lambda table: table.withColumn("scores", scores("text", "source", "lang"))
