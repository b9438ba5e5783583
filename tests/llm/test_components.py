"""Connected components against a plain search, with nodes that hold most links."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.components import connected_components


def _plain(links):
    near = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        todo = [] if start in root else [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def _made_up_links():
    rng = random.Random(8)
    sparse = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    yield "sparse, with repeats, self-links and nulls", [*sparse, *sparse[:40], (7, 7), (None, 3), (3, None)]
    yield "all linked to the largest node", [(10_000, n) for n in range(-50, 3000)]
    yield "two hot nodes that meet in one link", [*((1, n) for n in range(10, 1500)), *((5000, n) for n in range(2000, 3500)), (10, 2000)]


@pytest.mark.parametrize("links", [pytest.param(links, id=name) for name, links in _made_up_links()])
def test_matches_a_plain_search(spark, links):
    # Small batches leave most of the work to the rounds.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(8)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r["node"], r["root"]) for r in found) == sorted(_plain(links).items())


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).count() == 0
