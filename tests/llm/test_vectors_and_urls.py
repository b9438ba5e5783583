"""Vector searches against brute force, and URL verdicts by hand."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import ann, embedding_dedup, url_filter
from tidemark.llm.components import local_roots


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 30, 250)] + rng.normal(scale=0.08, size=(250, 16))
    vectors = [*base.tolist(), *near.tolist(), *[base[0].tolist()] * 40]
    out = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    return out + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None), (2001, [1.0, 2.0], 0)]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, id string")


def test_links_and_groups_match_all_pairs(spark, rows):
    good = [(i, np.array(v), g) for i, v, g in rows[:440]]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    labels = np.array([g for *_, g in good])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    root = local_roots(len(good), *np.nonzero(linked))
    expected = {i: (int(n), int(r), i == r) for i, n, r in zip(range(440), linked.sum(axis=1), root)}
    expected |= {i: (0, i, True) for i, *_ in rows[440:]}
    found = embedding_dedup.near_duplicate_vectors(_table(spark, rows), block_rows=64).collect()
    assert {r["id"]: (r["n_links"], r["component"], r["kept"]) for r in found} == expected and len(found) == len(rows)


def test_nearest_recall_and_ties(spark, rows):
    table = _table(spark, rows)
    found = ann.nearest(ann.build_index(table, shard_size=200), table.where("vec_id % 20 = 0")).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r["query_id"], []).append(r["id"])
    good = [(i, np.array(v)) for i, v, _ in rows if i < 440 or i == 2000]
    ids, unit = np.array([i for i, _ in good]), np.stack([v / np.linalg.norm(v) for _, v in good])
    hits = total = 0
    for query, answer in by_query.items():
        score = np.round(unit @ unit[ids == query][0], 12)
        score[ids == query] = -2
        best = ids[np.lexsort((ids, -score))[:5]]
        hits, total = hits + len(set(best) & set(answer)), total + 5
    assert hits / total >= 0.9
    assert by_query[0] == [400, 401, 402, 403, 404]  # copies of the query's vector, by id
    assert 1000 not in by_query and set(by_query) == {i for i in ids if i % 20 == 0}


def test_queries_repeated_for_each_group_are_not_broadcast(spark, rows):
    table = _table(spark, rows)
    found = ann.nearest(ann.build_index(table, shard_size=100), table.where("vec_id % 20 = 0"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_nearest_tells_apart_near_copies_and_takes_any_id(spark):
    # Angles whose cosines are equal in single precision, on ids from -20 on.
    angles = np.random.default_rng(2).permutation(np.arange(1, 31)) * 2e-6
    copies = [(i - 20, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]
    table = spark.createDataFrame([*copies, (1000, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = ann.nearest(ann.build_index(table), table.where("vec_id = 1000")).orderBy("rank").collect()
    assert [r["id"] for r in found] == [int(i) - 20 for i in np.argsort(angles)[:5]]


def test_empty_vector_tables(spark, rows):
    none = _table(spark, rows).limit(0)
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    assert ann.nearest(ann.build_index(none), none).count() == 0


def test_url_parts_rules_and_model(spark):
    urls = ["HTTP://WWW.Example.com/en/1?x#y", "http://example.com/en/2", "http://a.example.com/de/3", "http://x.net", "http://x.net/es/4", None, "no scheme",
            "http://notcom/en/", "http://com/", "http://É.com?q=/en/"]
    urls += [f"http://good{i % 7}.com/story/{i}" for i in range(60)] + [f"http://casino{i % 7}.net/es/win/{i}" for i in range(60)]
    urls += ["http://good.org/story/5", "http://casino.org/win/9"]
    rules = [url_filter.UrlRule("com/", True), url_filter.UrlRule("example.com/en/", False), url_filter.UrlRule("www.example.com/en/", True),
             url_filter.UrlRule("net/es/", False)]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id int, url string, host string, text string")
    found = {r["id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [tuple(found[i][c] for c in ("host", "path", "rule")) for i in range(10)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/2", "example.com/en/"), ("a.example.com", "/de/3", "com/"),
        ("x.net", "", None), ("x.net", "/es/4", "net/es/"), ("", "", None), ("", "", None), ("notcom", "/en/", None), ("com", "/", "com/"), ("É.com", "", None)]
    assert [found[i]["allowed"] for i in (0, 1, 2, 4)] == [True, False, True, False]
    assert found[130]["allowed"] and not found[131]["allowed"] and found[130]["score"] > 0 > found[131]["score"]
    assert len(found) == len(urls) and url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_model_reads_queries_and_urls_without_scheme(spark):
    urls = [f"http://site{i}.com/?topic=garden{i}" for i in range(60)] + [f"http://site{i}.net/?topic=casino{i}" for i in range(60)]
    urls += ["HTTP://Other.org/?topic=garden", "http://other.org/?topic=casino", "http://other.org/#casino", "/?topic=garden", "/?topic=casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r["id"]: r for r in url_filter.judge_urls(pages, [url_filter.UrlRule("com/", True), url_filter.UrlRule("net/", False)]).collect()}
    assert [found[i]["allowed"] for i in range(120, 125)] == [True, False, False, True, False]
    assert (found[120]["host"], found[120]["path"], found[124]["host"], found[124]["path"]) == ("other.org", "/", "", "")
