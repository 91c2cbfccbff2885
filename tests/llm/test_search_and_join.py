"""Vector search and n-gram join against brute force on small rows."""

import numpy as np
import pytest

from tillcast.llm.components import connected_components
from tillcast.llm.nearest_vectors import top_products, usable_vectors
from tillcast.llm.ngram_join import first_of_each_group, similar_groups

VECTORS = "vec_id long, embedding array<float>, distance string, cell string"


def test_top_products_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 5)).round(1)
    vectors[50:150] = vectors[50]  # one vector on a third of the rows
    rows = [(i, [float(x) for x in v], "x", "y") for i, v in enumerate(vectors)]
    rows += [(400, None, "x", "y"), (401, [1.0, None, 0.0, 0.0, 0.0], "x", "y"), (402, [float("nan")] * 5, "x", "y"),
             (403, [float("inf")] * 5, "x", "y"), (404, [], "x", "y"), (None, [1.0] * 5, "x", "y")]
    data = usable_vectors(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding")
    found = top_products(data.where("id % 20 = 0"), data, k=7, group_queries=4, block_rows=50).collect()
    whole = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in enumerate(vectors)}
    whole[404] = np.zeros(5, int)
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:7]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert mine == [(n + 1, i, -score) for n, (score, i) in enumerate(best)]


def test_top_products_of_few_or_no_rows(spark):
    two = usable_vectors(spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>"),
                         "vec_id", "embedding")
    assert [tuple(r) for r in top_products(two.where("id = 0"), two).collect()] == [(0, 1, 1, 8192)]
    assert top_products(two.where("id < 0"), two).count() == 0
    assert top_products(two.where("id < 0"), two.where("id < 0")).count() == 0


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(9)], [(0, i) for i in range(1, 40)] + [(50, 51), (60, 60)], []])
def test_connected_components(spark, edges):
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for edge in edges for n in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert found == {n: c for n, c in label.items() if n != c}


def made_up_texts() -> list[tuple]:
    """Near copies of one text with one to six changed words, a passage that many texts share, exact
    copies, and texts without words; all made up for the test."""
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdefgh"), 5))
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    rows = [(i, None if i == 3 else "" if i == 4 else " \n\t" if i == 5 else "Two words") for i in range(8)]
    for i in range(10, 90):
        words = list(base)
        for at in random.choice(len(words), int(random.integers(0, 7)), replace=False):
            words[at] = word()
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join([word() for _ in range(60)] + passage)) for i in range(100, 140)]
    return rows + [(200, rows[20][1].upper()), (201, rows[20][1]), (201, rows[20][1]), (None, "Two words")]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets if i is not None}
    for _ in range(6):
        for a in label:
            for b in label:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component_id string")
    found = similar_groups(docs, width=width, percent=percent).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == (0 if r["doc_id"] is None else label[r["doc_id"]])

    kept = first_of_each_group(docs, width=width, percent=percent)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in label if label[i] == i} | {None}


def test_near_copies_of_passages_that_others_share(spark):
    """Just under and just over half of 0 and 1 lies outside the set of 2, the hub of their first
    passage. The texts are made up for the test."""
    words = iter(f"word{i}" for i in range(10_000))
    first, second, third = ([next(words) for _ in range(n)] for n in (58, 54, 54))
    texts = [first + second, [*first[:-1], next(words), *second], first + third]
    texts += [[next(words) for _ in range(60)] + (second if i < 8 else third) for i in range(24)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()}
    assert found == {i: 0 if i == 1 else i for i in range(len(texts))}


def test_groups_of_an_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
