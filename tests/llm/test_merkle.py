"""Merkle manifests against a plain tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillcast.llm.merkle import build_manifest, check_received, recomputed_root

FIELDS = ["doc_id", "text"]
DOCS = "doc_id long, source string, text string, node string, at int"


def digest(texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2]))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def rows_of_parts() -> list[tuple]:
    """Parts of 1 to 600 rows: lone rows, runs that end early, several blocks of 256."""
    sizes = {"big": 600, "one": 1, "full": 16, "over": 17, "block": 257, None: 3, "": 2}
    rows = [(n, part, "é" * (n % 5) + "x", "clash", 7) for part, size in sizes.items() for n in range(size)]
    return rows + [(None, "odd", None, None, None), (5, "odd", "", None, None), (5, "odd", "", None, None)]


def test_roots_and_proofs(spark):
    rows = rows_of_parts()
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    leaves = {p: [leaf(r) for r in sorted(parts[p], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for p in order}
    subroots = {p: root(leaves[p]) for p in order}
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = build_manifest(docs, "doc_id", "source", FIELDS, carried={"source": F.col("source")}) \
        .withColumn("folded", recomputed_root(F.col("leaf"), F.col("proof"))) \
        .withColumn("other", recomputed_root(F.sha2(F.lit("other"), 256), F.col("proof"))).collect()
    whole = root([subroots[p] for p in order])
    assert sorted((r["source"] or "", r["leaf"]) for r in found) == sorted((p or "", x) for p in order for x in leaves[p])
    for r in found:
        assert r["subroot"] == subroots[r["source"]] and r["root"] == r["folded"] == whole != r["other"]
        siblings = r["proof"][0]["left"] + r["proof"][0]["right"]
        assert r["source"] == "one" or r["leaf"] not in siblings or r["doc_id"] == 5


def test_changed_texts_fail_the_check(spark):
    """The changed text is made up for the test."""
    docs = spark.createDataFrame(
        [(i, f"s{i % 3}", "en", i, "Text" if i % 4 else None, "text" if i == 6 else "Text" if i % 4 else None)
         for i in range(40)] + [(99, None, None, None, None, "")],
        "doc_id long, source string, lang string, n_chars int, text string, received string")
    found = {r["doc_id"]: r["verified"] for r in check_received(docs, "received").collect()}
    assert len(found) == 41 and {i for i, verified in found.items() if not verified} == {6, 99}


@pytest.mark.parametrize("kept", [0, 1])
def test_tables_without_siblings(spark, kept):
    docs = spark.createDataFrame(rows_of_parts()[:kept], DOCS)
    found = build_manifest(docs, "doc_id", "source", FIELDS).collect()
    assert [(r["leaf"] == r["subroot"] == r["root"], r["proof"]) for r in found] == [(True, [])] * kept
