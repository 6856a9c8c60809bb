"""Scoring texts with a hidden Markov model over word classes.

The most frequent words are classes of their own; the others are classed by their
last two letters. Hidden states emit classes, and a class emits its words by their
counts, so a text's probability is that of its classes, which the forward recursion
gives exactly, times that of each word in its class. States are trained by
Baum-Welch: every partition sums up its expected counts, and Spark adds them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import SPACE, lower_ascii
from quotelake.session import stored

STATES = 8
#: Words with a class of their own, and classes for endings.
OWN_CLASSES, ENDINGS = 1000, 256
CLASSES = 1 + OWN_CLASSES + ENDINGS  # class 0 is the end of a text
#: Most frequent words whose counts every task holds, and the characters that such a word may have; the counts of others are joined.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 64
#: Tokens of a stretch on which states are trained, and of one that is scored in one go.
TRAINED_STRETCH, SCORED_STRETCH = 128, 4096
#: Tokens before a later stretch of a text that tell the state in which it begins.
WARM_UP = 8
#: Parts of the training texts; before all are passed over at once, each improves the states once.
PARTS = 8


class Model:
    """Start, transition and emission probabilities of the states."""

    def __init__(self, start, moves, emits):
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def guess(cls, frequency):
        import numpy as np

        draw = np.random.default_rng(3)
        emits = (frequency + 1) * draw.uniform(0.5, 1.5, (STATES, CLASSES))
        moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))

    @classmethod
    def of(cls, counts):
        """From expected counts laid out as start, transitions and emissions."""
        import numpy as np

        start, moves, emits = np.split(counts + 0.01, [STATES, STATES * (STATES + 1)])
        moves, emits = moves.reshape(STATES, STATES), emits.reshape(STATES, CLASSES)
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def _stretches(texts: list[bytes], length: int):
    """All texts' classes in one array, and each stretch's text, begin and length."""
    import numpy as np

    flat = np.frombuffer(b"".join(texts), dtype="<u2")
    sizes = np.array([len(t) // 2 for t in texts])
    parts = -(-sizes // length)
    text = np.repeat(np.arange(len(texts)), parts)
    within = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    return flat, text, np.repeat(np.cumsum(sizes) - sizes, parts) + within, np.minimum(length, sizes[text] - within)


def expected_counts(model: Model, texts: list[bytes]):
    """Expected starts, transitions and emissions of all texts, cut into stretches.

    A later stretch of a text is run from ``WARM_UP`` tokens before it, which count with the
    stretch before, so that every token and transition counts once and only texts count starts.
    """
    import numpy as np

    flat, text, begins, lengths = _stretches(texts, TRAINED_STRETCH)
    later = np.r_[False, text[1:] == text[:-1]] if len(text) else np.zeros(0, bool)
    begins, lengths = begins - WARM_UP * later, lengths + WARM_UP * later
    resting = np.linalg.matrix_power(model.moves, 64)[0]
    start, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))
    emit = np.ascontiguousarray(model.emits.T)
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), 4096):
        begin, length = begins[order[at : at + 4096]], lengths[order[at : at + 4096]]
        goes_on = later[order[at : at + 4096]]
        first = np.where(goes_on[:, None], resting, model.start)
        active = [int(np.searchsorted(-length, -t, side="left")) for t in range(int(length[0]))]  # longer than t
        seen = [flat[begin[:n] + t] for t, n in enumerate(active)]
        forward = []
        for t, n in enumerate(active):
            now = (forward[-1][:n] @ model.moves if t else first[:n]) * emit[seen[t]]
            forward.append(now / now.sum(axis=1, keepdims=True))
        backward = np.ones((len(begin), STATES))
        gathered = [None] * len(active)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            posterior = forward[t] * backward[:n]
            posterior /= posterior.sum(axis=1, keepdims=True)
            counted = ~goes_on[:n] if t < WARM_UP else slice(None)
            gathered[t], seen_here = posterior[counted], seen[t]
            seen[t] = seen_here[counted]
            if t:
                ahead = emit[seen_here] * backward[:n]
                before = ahead @ model.moves.T
                total = (forward[t - 1][:n] * before).sum(axis=1, keepdims=True)
                moves += (forward[t - 1][:n] / total)[counted].T @ ahead[counted] * model.moves
                backward[:n] = before / before.sum(axis=1, keepdims=True)
        start += gathered[0].sum(axis=0)
        classes, posterior = np.concatenate(seen), np.concatenate(gathered)
        for k in range(STATES):
            emits[k] += np.bincount(classes, weights=posterior[:, k], minlength=CLASSES)
    return np.concatenate([start, moves.ravel(), emits.ravel()])


def log_likelihoods(model: Model, texts: list[bytes]):
    """Natural logarithm of the probability of each text's classes, by the scaled forward recursion.

    Stretches after a text's first are run from each state at once; what they
    make of each state is put together afterwards, which gives the exact result.
    """
    import numpy as np

    flat, text, begins, lengths = _stretches(texts, SCORED_STRETCH)
    later = np.r_[False, text[1:] == text[:-1]] if len(text) else np.zeros(0, bool)
    lanes = np.repeat(np.arange(len(text)), np.where(later, STATES, 1))
    lane_state = np.arange(len(lanes)) - np.searchsorted(lanes, lanes)
    order = np.argsort(-lengths[lanes], kind="stable")
    begin, length = begins[lanes][order], lengths[lanes][order]
    state = np.where(later[lanes][:, None], model.moves[lane_state], model.start)[order]
    logs = np.zeros(len(lanes))
    emit = np.ascontiguousarray(model.emits.T)
    for t in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -t, side="left"))
        now = (state[:n] @ model.moves if t else state[:n]) * emit[flat[begin[:n] + t]]
        total = now.sum(axis=1)
        state[:n] = now / total[:, None]
        logs[:n] += np.log(total)
    back = np.argsort(order)
    state, logs = state[back], logs[back]
    result, present, lane = np.zeros(len(texts)), None, 0
    for part, of in enumerate(text):
        if not later[part]:
            present, result[of], lane = state[lane], logs[lane], lane + 1
            continue
        top = logs[lane : lane + STATES].max()
        mixed = (present * np.exp(logs[lane : lane + STATES] - top)) @ state[lane : lane + STATES]
        result[of] += top + math.log(mixed.sum())
        present, lane = mixed / mixed.sum(), lane + STATES
    return result


def _ending(word: bytes) -> int:
    return 1 + OWN_CLASSES + zlib.crc32(word.decode()[-2:].encode()) % ENDINGS


def score(docs: DataFrame, passes: int = 2) -> DataFrame:
    """Scores every text with a word-count model and a hidden Markov model.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; both models learn from all
    rows where ``held_out`` is false. Tokens are the lower-cased (A-Z) words between
    ASCII white space and one end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` and ``score``,
    the texts' log10 probabilities under counts with one added, and under the hidden
    Markov model. That is trained on a part of all training rows after the other, ``PARTS`` in
    all, and then by ``passes`` over all of them.

    Null and empty texts consist of their end. A null ``held_out`` counts as false.
    Repeated rows count and are scored each. Without any training row both models
    know no word. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    raw = training.select(F.explode(F.split("text", SPACE)).alias("word")).where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(raw.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    ends = training.count()
    tokens, distinct = totals["n"] + ends, totals["words"] + (ends > 0)

    # The least count of a remembered word, from a table of at most 8 rows for each doubling of the counts.
    level = F.floor(F.log2("n") * 8)
    short = counts.where(F.length("word") <= REMEMBERED_LENGTH)
    least, held = math.inf, 0
    for row in sorted(short.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect(), reverse=True):
        held += row["words"]
        if held > REMEMBERED_WORDS:
            break
        least = row["least"]
    frequent = short.where(F.col("n") >= least).toArrow() if least < math.inf else counts.limit(0).toArrow()
    remembered = {w.encode(): n for w, n in zip(frequent.column("word").to_pylist(), frequent.column("n").to_pylist())}
    own = {w: i + 1 for i, w in enumerate(sorted(remembered, key=lambda w: (-remembered[w], w))[:OWN_CLASSES])}

    # Within a class of endings a word has (its count + 1) of these shares; one is for words never met.
    shares = [1] * CLASSES
    ending = F.pmod(F.crc32(F.right("word", F.lit(2)).cast("binary")), F.lit(ENDINGS))
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 1).alias("shares")).collect():
        shares[1 + OWN_CLASSES + row["ending"]] += row["shares"]
    for word in own:
        shares[_ending(word)] -= remembered[word] + 1
    frequency = [0.0] * CLASSES
    for word, i in own.items():
        frequency[i] = remembered[word]
    frequency[0] = ends
    frequency[1 + OWN_CLASSES :] = shares[1 + OWN_CLASSES :]

    lookup = {w: (own.get(w) or _ending(w), math.log10(n + 1), w not in own) for w, n in remembered.items()}
    sent = spark.sparkContext.broadcast((lookup, [math.log10(s) for s in shares]))
    end_score, end_known = math.log10(ends + 1), int(ends > 0)
    id_type = docs.schema["doc_id"].dataType
    kind = id_type.simpleString()
    schema = (
        f"document long, doc_id {kind}, held_out boolean, n_tokens long, classes binary, "
        "known long, base double, within double, others array<binary>, times array<int>"
    )

    def encode(batches: Iterator) -> Iterator:
        """Classes of each text, with what the remembered words give; the other words are listed."""
        from collections import Counter

        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_type

        lookup, log_shares = sent.value
        log_shares = np.array(log_shares)
        document = TaskContext.get().partitionId() << 33
        upper = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                out = []
                for text in part.column("text").to_pylist():
                    words = text.encode().translate(upper).split()
                    found = [lookup.get(w) for w in words]
                    others = Counter(w for w, f in zip(words, found) if f is None)
                    classes = np.array([f[0] if f else _ending(w) for w, f in zip(words, found)] + [0], dtype="<u2")
                    met = [f for f in found if f]
                    within = sum(f[1] for f in met if f[2]) - log_shares[classes].sum()
                    out.append((document, len(classes), classes.tobytes(), len(met) + end_known, sum(f[1] for f in met) + end_score, within, list(others), list(others.values())))
                    document += 1
                columns = list(zip(*out))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32())]
                arrays = [pa.array(c, type=k) for c, k in zip(columns, kinds)]
                arrays[1:1] = [part.column("doc_id").cast(to_arrow_type(id_type)), part.column("held_out")]
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in schema.split(", ")])

    encoded = stored(docs.mapInArrow(encode, schema), "classes")
    learnt = encoded.where(~F.col("held_out"))

    import numpy as np

    model = Model.guess(np.array(frequency, dtype="float64"))

    def expectations(model: Model):
        def run(batches: Iterator) -> Iterator:
            import numpy as np
            import pandas as pd

            total = 0
            for rows in batches:
                for at in range(0, len(rows), 1000):
                    total = total + expected_counts(model, [bytes(c) for c in rows["classes"].iloc[at : at + 1000]])
            if np.ndim(total):
                yield pd.DataFrame({"cell": np.arange(len(total)), "n": total})

        return run

    part = F.pmod(F.xxhash64("classes"), F.lit(PARTS))
    rounds = [learnt.where(part == i) for i in range(PARTS)] + [learnt] * passes
    for texts in rounds if ends else []:
        cells = texts.select("classes").mapInPandas(expectations(model), "cell int, n double").repartition(PARTS, "cell").groupBy("cell").agg(F.sum("n").alias("n"))
        summed = np.zeros(STATES * (1 + STATES + CLASSES))
        for row in cells.collect():
            summed[row["cell"]] = row["n"]
        model = Model.of(summed) if summed.any() else model

    def forward(batches: Iterator) -> Iterator:
        for rows in batches:
            rows["classes_score"] = log_likelihoods(model, [bytes(c) for c in rows["classes"]]) / math.log(10) if len(rows) else 0.0
            yield rows.drop(columns="classes")

    scored = encoded.select("document", "classes").mapInPandas(forward, "document long, classes_score double")
    one = F.explode(F.arrays_zip("others", "times")).alias("one")
    rest = encoded.select("document", one).select("document", F.col("one.others").cast("string").alias("word"), F.col("one.times").alias("times"))
    more = (
        rest.join(counts, "word")
        .groupBy("document")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    )
    added = F.coalesce("more", F.lit(0.0))
    return (
        encoded.drop("classes", "others", "times")
        .join(scored, "document")
        .join(more, "document", "left")
        .select(
            "doc_id", "held_out", "n_tokens",
            (F.col("known") + F.coalesce("more_known", F.lit(0))).cast("long").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + added - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
            (F.col("classes_score") + F.col("within") + added).alias("score"),
        )
    )
