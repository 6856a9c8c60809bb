"""Manifests, min-max duplicates and the conversation trie against brute force, on rows made up here."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from quotelake.llm import merkle, minmax, prefix_trie

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, root string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def test_manifest_equals_trees_built_in_order(spark):
    # one source of several blocks, odd ids, a null source and values, a source of one row, columns that clash
    ids = [-(2**63), -70, -64, -1, 0, 2**40, 2**63 - 1] + list(range(1, 5000, 2))
    rows = [(i, "web", "en", i % 7, f"text {i}\né") for i in ids]
    rows += [(i, s, None, None, t) for i, s, t in ((2, None, None), (4, None, ""), (9, "é", "x"), (5, "Zoo", "y"), (6, "Zoo", "\n\n"))]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "made up", 1, "made up") for r in rows], DOCUMENTS)

    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([_leaf(r) for r in by_source[s]]) for s in order}
    top = _levels([trees[s][-1][0] for s in order])
    want = {}
    for number, source in enumerate(order):
        for place, row in enumerate(by_source[source]):
            proof = ""
            for tree, at in ((trees[source], place), (top, number)):
                for level in tree[:-1]:
                    run = at - at % 3
                    proof += "".join(n for i, n in enumerate(level[run : run + 3], run) if i != at)
                    at //= 3
            want[row[0], source] = (_leaf(row), trees[source][-1][0], top[-1][0], proof)

    found = merkle.manifest(docs, kept=F.when(F.col("doc_id") == 5, merkle.leaf_digest(F.lit("altered"))))
    found = found.withColumns({"proof": merkle.siblings(), "now": merkle.folded_root(F.coalesce("kept", "leaf"))}).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.source): (r.leaf, r.subroot, r.root, r.proof) for r in found} == want
    assert {r.doc_id for r in found if r.now != r.root} == {5}


def test_manifest_of_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", None, None, "no id"), (1, "a", None, None, "x"), (1, "a", None, None, "x"), (1, "a", None, None, "y")], DOCUMENTS.rsplit(", leaf", 1)[0])
    found = merkle.manifest(docs).withColumn("now", merkle.folded_root(F.col("leaf"))).collect()
    place = min(_leaf((1, "a", None, None, t)) for t in "xy")
    assert len(found) == 4
    assert {r.root for r in found} == {_hash(_leaf((None, "a", None, None, "no id")) + place)}
    assert all((r.now == r.root) == (r.doc_id is None or r.leaf == place) for r in found)
    assert merkle.manifest(docs.where("false")).count() == 0


def _linked(rows, percent=80):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    least = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def _texts():
    """Made-up texts: chains of small changes, copies in other case and spacing, single words, none."""
    draw, words, rows = random.Random(3), [f"w{i}" for i in range(300)], []
    for _ in range(6):
        text = draw.choices(words, k=60)
        for _ in range(25):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(draw.choice((1, 1, 3, 8))):
                text[draw.randrange(60)] = draw.choice(words)
    rows += [r.upper().replace(" ", "\n\t") for r in rows[::40]]
    rows += ["Alone", "alone ", "É", "é", "a b", "b a", "", " \n", None, "x" * 100_000, "a b", "long " * 50_000]
    ids = draw.sample(range(1000), len(rows))
    return list(zip(ids, rows))


def test_linked_documents_equal_all_pairs(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "made up", 0) for i, t in rows], "doc_id long, text string, id string, run int")
    # small blocks, so that most groups are dealt to several
    monkeypatch.setattr(minmax, "BLOCK_TEXTS", 6)
    monkeypatch.setattr(minmax, "SHARED_TEXTS", 1)
    assert {r.doc_id: tuple(r)[1:] for r in minmax.linked_documents(docs).collect()} == _linked(rows)


def test_linked_documents_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, "alone"), (7, "one  two three"), (7, "one  two three"), (8, None)], "doc_id int, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in minmax.linked_documents(docs).collect()), key=str)
    assert found == sorted([(None, 7, False), (None, None, True), (7, 7, True), (7, 7, True), (8, 8, True)], key=str)
    assert minmax.linked_documents(docs.where("false")).count() == 0


def _trie(conversations):
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    rows = set()
    for node, who in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(n) == len(b) + 1 and n[:-1] == b for n in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        digest = _hash(",".join(map(str, sorted(ends.get(node, [])))))
        rows.add((min(who), len(node), parent, len(who), children, leaves, saved, digest))
    return rows


def _conversations(n):
    """Made-up conversations over few turns, so that many open alike; some are empty, one is long."""
    draw = random.Random(n)
    turns = [("user", "a"), ("user", "é"), ("assistant", ""), ("", "b")]
    made = {c: tuple(draw.choices(turns, weights=(9, 1, 1, 1), k=draw.randrange(12))) for c in draw.sample(range(-50, 500), n)}
    return made | {1000: (turns[0],) * 30, 1001: (turns[0],) * 30, 1002: (turns[0],) * 17 + (turns[1],)}


def test_prefix_trie_equals_nested_prefixes(spark, monkeypatch):
    made = _conversations(60)
    rows = [(c, t if t else None, r or None, x or None, "made up") for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "nobody's", "")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    for stretch in (4096, 4):
        monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
        found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
        assert len(found) == len(set(found)) and set(found) == _trie(made)
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0


def test_trie_counts_members_of_every_node():
    for n in range(1, 80):
        trie, made = prefix_trie.ZFastTrie(), _conversations(n)
        want = {}
        for c, turns in made.items():
            keys = [(turns[:d], d, 0) for d in range(len(turns) + 1)]
            if turns:
                trie.insert(keys, 0, c)
            for d in range(1, len(turns) + 1):
                want.setdefault((turns[:d], d), []).append(c)
        found = {(a, depth): (members, least) for a, _, _, _, _, depth, members, least in trie.nodes()}
        assert found == {node: (len(who), min(who)) for node, who in want.items()}
