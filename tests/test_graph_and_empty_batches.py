"""Correlated pairs against brute force, long chains, and stream jobs whose batches write nothing."""

import itertools

import numpy as np
import pandas as pd
import pytest

from quotelake.operators import graph
from quotelake.operators.graph import connected_components
from quotelake.plans import loading
from quotelake.schemas import ENVELOPE


@pytest.mark.parametrize("edges_in_task", [500_000, 40])
def test_a_long_chain_is_one_component(spark, monkeypatch, edges_in_task):
    monkeypatch.setattr(graph, "EDGES_IN_TASK", edges_in_task)
    draw = np.random.default_rng(0)
    names = draw.permutation(150).tolist()
    edges = list(zip(names, names[1:])) + [(1000, 1001), (1001, 1000), (1002, 1002)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(150)} | {1000: 1000, 1001: 1000}


def test_components_of_binary_ids_and_of_nothing(spark):
    edges = [(b"b", b"\xff"), (b"\xff", b"c"), (b"x", b"y"), (b"z", b"z")]
    got = {bytes(r.id): bytes(r.component) for r in connected_components(spark.createDataFrame(edges, "src binary, dst binary")).collect()}
    assert got == {b"b": b"b", b"c": b"b", b"\xff": b"b", b"x": b"x", b"y": b"x"}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_a_task_finds_the_components_of_its_edges():
    """Random graphs against a walk from node to node."""
    draw = np.random.default_rng(1)
    for nodes in (2, 10, 60, 400):
        edges = pd.DataFrame(draw.integers(0, nodes, (nodes * 2 // 3, 2)), columns=["node", "other"])
        near = {i: set() for i in range(nodes)}
        for a, b in edges.to_numpy().tolist():
            near[a].add(b)
            near[b].add(a)
        expected = {}
        for first in range(nodes):
            front = [first]
            while front:
                node = front.pop()
                if node not in expected:
                    expected[node] = first
                    front.extend(near[node])
        found = pd.concat(graph._stars(iter([edges[:5], edges[5:]])))
        assert dict(zip(found["node"], found["other"])) == {n: c for n, c in expected.items() if n != c}


def test_streams_without_any_message(spark, scratch):
    """Made-up tables: snapshots that are error responses only, and a log without a tracked topic."""
    spark.createDataFrame(
        [(1, None, 429, '{"status": {"error_code": 429}}', "x")],
        "snapshot_id long, fetched_at timestamp, http_status int, body string, source_file string",
    ).write.parquet(f"{scratch}/market_snapshots.parquet")
    spark.createDataFrame([(None, None, "crypto_other", 0, 0, None, 0)], ENVELOPE).write.parquet(f"{scratch}/quote_messages.parquet")
    assert loading.publish_topics(spark, scratch).count() == 0
    assert loading.snapshot_stream_publish(spark, scratch).count() == 0
    assert loading.foreach_batch(spark, scratch).count() == 0
    assert loading.topic_scan(spark, scratch).count() == 0
