"""Whitening and hard negatives against plain numpy, and the toxicity model on held-out texts.

All rows are made up for the tests, odd ones and mild insults included.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from zakatflow.llm import hard_negatives, toxicity, whitening

ODD = [None, [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0]]


def vectors(n, width, seed=3):
    random = np.random.default_rng(seed)
    return np.round(random.standard_normal((n, width)) * np.linspace(3, 1, width), 3)


def test_quantised_floors_and_drops_what_is_not_finite(spark):
    rows = spark.createDataFrame([(x,) for x in [*ODD, [0.99, -0.01, 2.0], []]], "v array<double>")
    assert [r[0] for r in rows.select(whitening.quantised("v", 10, 5)).collect()] == [None] * 4 + [[14, 4, 25], []]


@pytest.mark.parametrize("width, components", [(40, 8), (6, 6), (5, 32)])
def test_whitening_equals_a_full_decomposition(spark, width, components):
    x = np.floor(vectors(300, width) * 50).astype(int)
    x = np.vstack([x, x[:7]])  # repeated rows count each time
    rows = spark.createDataFrame([(i, v.tolist(), 1.5) for i, v in enumerate(x)] + [(-1, None, 1.5)], "id long, x array<long>, whitened double").repartition(3)
    model = whitening.fit(rows, "x", components)
    found = {r["id"]: r["whitened"] for r in whitening.whiten(rows, model, "x").collect()}
    assert len(found) == len(x) + 1 and found.pop(-1) is None
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    want = centred @ directions / np.sqrt(values)
    got = np.array([found[i]["values"] for i in range(len(x))])
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert [int(found[i]["deviation"]) for i in range(len(x))] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert model.identity_error < 1e-10


def test_whitening_of_few_or_equal_vectors(spark):
    rows = lambda held: spark.createDataFrame([(v,) for v in held], "x array<long>")
    assert whitening.fit(rows([]), "x") is None and whitening.fit(rows([None]), "x") is None
    same = whitening.fit(rows([[4, 5]] * 3), "x")
    assert same.rows == 3 and len(same.values) == 0
    assert [r["whitened"]["values"] for r in whitening.whiten(rows([[4, 5]]), same, "x").collect()] == [[]]
    assert len(whitening.fit(rows([[0, 0, 7], [2, 0, 7]]), "x").values) == 1
    with pytest.raises(ValueError):
        whitening.fit(rows([[1], [1, 2]]), "x")


def test_equal_eigenvalues_widen_the_block():
    matrix = np.diag([9.0] + [2.0] * 60 + [1.0] * 60)
    found, values = whitening.leading(lambda q: matrix @ q, len(matrix), 4)
    np.testing.assert_allclose(values, [9, 2, 2, 2], rtol=1e-10)
    np.testing.assert_allclose(matrix @ found, found * values, atol=1e-10)


def plain_negatives(rows, every):
    """All hard negatives by scoring every anchor with every row."""
    rows = sorted(rows, key=lambda r: r[0])
    ids, labels, x = (np.array(c) for c in zip(*rows))
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("kind", ["even", "clustered", "copies"])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 20)
    random = np.random.default_rng(5)
    x = vectors(900, 4)
    if kind != "even":
        x = x[random.integers(0, 12, 900)] + (0.1 * vectors(900, 4, 6) if kind == "clustered" else 0)
    rows = [(i, int(random.integers(0, 3)), v) for i, v in enumerate(np.floor(x * 40).astype(int).tolist())]
    odd = [(None, 1, [1, 2, 3, 4]), (5000, None, [1, 2, 3, 4]), (5050, 1, None), rows[7], rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("x", F.lit("clash"))
    found = hard_negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_trees_cover_their_rows():
    x = np.floor(vectors(800, 2) * 100).astype(int)
    longest = float(np.square(x).sum(axis=1).max())
    tree = hard_negatives.CoverTree.build(np.arange(800), np.zeros(800, int), x, longest)
    assert len(tree.radii) > 20 and sorted(tree.ids) == list(range(800))
    points = hard_negatives.raised(tree.vectors, longest)
    for centre, radius, begin, end, first, last in zip(tree.centres, tree.radii, tree.begins, tree.ends, tree.firsts, tree.lasts):
        assert np.linalg.norm(points[begin:end] - points[centre], axis=1).max() <= radius + 0.01
        assert begin <= centre < end
        if last:
            assert tree.begins[first] == begin and tree.ends[last - 1] == end and centre in tree.centres[first:last]


def test_no_anchors_no_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1, 2])], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_toxicity_finds_unseen_misspellings_and_long_texts(spark):
    random = np.random.default_rng(4)
    clean = ["".join(random.choice(list("abdehilmnorstu"), 6)) for _ in range(300)]
    text = lambda n, *bad: " ".join(random.permutation([*random.choice(clean, n), *bad]))
    insults = ["blockhead", "nincompoop"]
    rows = [(text(60, *insults) if i % 2 else text(60), i % 2) for i in range(300)] + [(None, 1), ("", 0), ("no label", None)]
    table = spark.createDataFrame(rows, "text string, toxic int").repartition(4).withColumn("doc_id", F.xxhash64("text"))
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    asked = [("clean", text(60)), ("known", text(60, *insults)), ("misspelled", text(60, "blockheadz", "ninncompoop")),
             ("long", text(3000) + " " + " ".join(insults) + " " + text(3000)), ("null", None), ("empty", ""), ("marks", "!!! ... ?"), ("one", "x" * 100_000)]
    found = toxicity.score(spark.createDataFrame(asked, "name string, text string").withColumn("score", F.lit("old")), model).collect()
    scores = {r["name"]: r["score"] for r in found}
    assert min(scores["known"], scores["long"]) > 0.7
    assert scores["misspelled"] > 0.5 > scores["clean"] and scores["null"] == scores["empty"] < 0.7
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxicity_without_both_labels(spark):
    table = spark.createDataFrame([(1, "some words", 0), (2, "some other words", 0)], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([("some words",), (None,)], "text string")
    assert all(r["score"] < 0.5 for r in toxicity.score(docs, toxicity.train(table, table)).collect())
    assert all(r["score"] == 0.5 for r in toxicity.score(docs, toxicity.train(table, table.where("false"))).collect())
