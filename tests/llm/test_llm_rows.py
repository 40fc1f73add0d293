"""URL rules, source mixing and vector operators against SQL and brute force, on rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import vector_blocks
from recordflow.llm.mixing import mix_sources, source_targets
from recordflow.llm.url_filter import PAGE_RULES, PAGE_VERDICTS_SQL, RULES_SCHEMA, judge_urls, page_verdicts
from recordflow.llm.vector_links import linked_vectors
from recordflow.llm.vector_search import top_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_verdicts_equal_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.exists(f"{tables}/pages.parquet"):
        pytest.skip("no such tables")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW pages AS SELECT * FROM '{tables}/pages.parquet'")
    assert Counter(map(tuple, page_verdicts(spark, tables).collect())) == Counter(duck.execute(PAGE_VERDICTS_SQL).fetchall())


def test_the_longest_fitting_rule_decides(spark):
    urls = [
        ("http://A.Example.com/en/x?y", "a.example.com", "/en/x", "example.com/en/", "block"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("x://net/es/#a", "net", "/es/", "net/es/", "block"), ("http://net/es", "net", "/es", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"), ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    given = spark.createDataFrame([(u[0], "clash") for u in urls], "url string, host string")
    rules = spark.createDataFrame([*PAGE_RULES, (None, "/", "block")], RULES_SCHEMA)
    assert Counter(map(tuple, judge_urls(given, rules).collect())) == Counter(urls)
    assert judge_urls(given, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert judge_urls(given.limit(0), rules).isEmpty()


def _shared(sizes, weights=(5, 2, 1)):
    """Shares half as much again as all sizes, step by step, no source getting over twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = left / max(sum(weight[s] for s in rest), 1e-9)
        above = [s for s in rest if level * weight[s] > 2 * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in rest}
        full |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)


def test_targets_equal_sharing_step_by_step(spark):
    rng = np.random.default_rng(1)
    for case in range(5):
        sizes = {f"s{n}": int(x) for n, x in enumerate(rng.integers(0, 10 ** (case + 1), 9))} | {None: 40}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(_shared(sizes))


def test_the_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(n, None if n % 7 == 0 else f"s{min(n % 11, 4)}", int(x)) for n, x in enumerate(rng.integers(0, 900, 4000))]
    docs = spark.createDataFrame([*rows, rows[5], (None, "s1", 30)], "doc_id bigint, source string, size bigint")
    found = mix_sources(docs).cache()
    assert found.count() == 4002 and found.where("copies not between 0 and 2").isEmpty()
    for r in found.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.02)
    assert Counter(mix_sources(docs.repartition(5)).collect()) == Counter(found.collect())
    assert mix_sources(docs.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(n, int(n % 3), (centres[n % 30] + rng.normal(scale=0.25, size=16)).tolist()) for n in range(1500)]
    rows += [(1500 + n, 1, rows[1][2]) for n in range(20)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] * 16, [nan] * 16, [inf] * 16, [1.0] * 3]
    return rows + [(1600 + n, 1, v) for n, v in enumerate(odd)] + [(1700, None, rows[0][2])]


def _sound(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize(("block", "one_label"), [(200, False), (2048, True)])
def test_links_equal_those_of_all_pairs(spark, vectors, monkeypatch, block, one_label):
    """Over several blocks of a label, and over several slices of one block."""
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block)
    vectors = [(n, 1 if one_label else label, v) for n, label, v in vectors]
    links, root = Counter(), {r[0]: r[0] for r in vectors}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for label in {r[1] for r in vectors} - {None}:
        own = [r for r in vectors if r[1] == label and _sound(r[2]) and len(r[2]) == 16 and any(r[2])]
        x = np.array([r[2] for r in own])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for i, j in zip(*np.nonzero(x @ x.T >= 0.93), strict=True):
            if i != j:
                links[own[i][0]] += 1
                low, high = sorted((find(own[i][0]), find(own[j][0])))
                root[high] = low
    rows = linked_vectors(spark.createDataFrame(vectors, "vec_id bigint, label int, embedding array<float>")).collect()
    assert sorted(map(tuple, rows)) == sorted((n, links[n], find(n), find(n) == n) for n in root)
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")).isEmpty()


@pytest.mark.parametrize("block", [200, 2048])
def test_matches_equal_those_of_a_full_search(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block)
    own = {r[0]: [int(np.floor(256 * x)) for x in np.float32(r[2]).astype(float)] for r in vectors if _sound(r[2])}
    want = []
    for query in (n for n in own if n % 50 == 0):
        scores = [(-int(np.dot(own[query], v)), n) for n, v in own.items() if n != query and len(v) == len(own[query])]
        want += [(query, rank, n, -score) for rank, (score, n) in enumerate(sorted(scores)[:5], 1)]
    given = spark.createDataFrame(vectors, "vec_id bigint, label int, embedding array<float>")
    assert sorted(map(tuple, top_matches(given, F.col("vec_id") % 50 == 0).collect())) == sorted(want)
    assert top_matches(given.limit(0), F.col("vec_id") % 50 == 0).isEmpty()
