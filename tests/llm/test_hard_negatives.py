"""Hard negatives against scores of every pair. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from harmonia.llm import hard_negatives


def clustered(n, size=8, seed=3):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(12, size))
    return np.floor(40 * (middle[rng.integers(0, 12, n)] + 0.2 * rng.normal(size=(n, size))))


def mined(ids, labels, vectors, anchors):
    """The same by sorting all rows for every anchor."""
    out = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:5], 1)}
    return out


def test_nodes_cover_their_rows_at_every_level():
    vectors = clustered(3000)
    tree = hard_negatives.CoverTree.build(np.arange(3000), np.zeros(3000), vectors)
    lift = lambda x: np.column_stack([x, np.sqrt(np.maximum(tree.norm - (x ** 2).sum(axis=1), 0))])
    rows, centres = lift(tree.vectors), lift(tree.centres)
    assert sorted(tree.ids) == list(range(3000)) and (vectors[tree.ids] == tree.vectors).all() and len(tree.radii) > 100
    for node, ((low, high), (first, end)) in enumerate(zip(tree.rows, tree.children)):
        assert np.sqrt(((rows[low:high] - centres[node]) ** 2).sum(axis=1)).max() <= tree.radii[node] + 1e-6
        if first < end:
            assert tree.rows[first:end, 0].tolist() == [low, *tree.rows[first:end, 1][:-1]] and tree.rows[end - 1, 1] == high
            assert tree.radii[first:end].max() <= tree.radii[node] / 2 + 1e-6


def test_search_skips_nodes_outside_the_window():
    vectors, ids = clustered(5000), np.arange(5000)
    tree = hard_negatives.CoverTree.build(ids, ids % 2, vectors)
    search = hard_negatives.Search(tree, 0, 0, vectors[0])
    assert len(search.best(5, True)) == 5
    leaves = (tree.children[:, 0] == tree.children[:, 1]).sum()
    assert len(search.scores) < leaves / 5


@pytest.mark.parametrize("values", [1 << 19, 1600])
def test_mined_rows_equal_brute_force(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(hard_negatives, "GROUP", 7)
    vectors = clustered(900)
    vectors[::3] = vectors[0]  # a third of all rows share one vector, so many scores are equal
    vectors[5], vectors[6] = 0, -vectors[0]
    ids, labels = np.arange(900) * 3, np.arange(900) % 4
    rows = [(int(i), int(k), v.tolist(), "clash") for i, k, v in zip(ids, labels, vectors)]
    rows += rows[:50] + [(None, 1, [1.0] * 8, ""), (90_001, None, [9.0] * 8, ""), (90_003, 1, None, ""), (90_006, 1, [None] * 8, ""),
                         (90_009, 1, [float("nan")] * 8, ""), (90_012, 1, [float("inf")] * 8, "")]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score string").repartition(4)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 60 == 0).collect()
    want = mined(ids, labels, vectors, np.flatnonzero(ids % 60 == 0))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 300


def test_few_and_uneven_vectors(spark):
    rows = [(0, 1, [1.0, 2.0]), (1, 1, [3.0]), (2, 2, [2.0, 0.3, 5.0]), (3, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 3.0, 2.6)]
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
