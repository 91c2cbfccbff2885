"""Contamination, secrets, pseudonyms and packing on small rows."""

import re

import pytest
from pyspark.sql import functions as F

from tillcast.llm.decontaminate import cut_passages, drop_contaminated, find_contamination
from tillcast.llm.packing import pack_documents
from tillcast.llm.pseudonyms import pseudonymise, pseudonymised
from tillcast.llm.secret_scan import find_secrets, judge_secrets, secrets_in

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
DOCS = "doc_id long, text string, items string"


def contamination_rows() -> list[tuple]:
    return [(1, f"Été: {ITEM.upper()}! rest", "x"), (2, ITEM.rsplit(" ", 2)[0], "x"), (3, None, "x"), (4, "", "x"),
            (5, "short, QUESTION", "x"), (5, "short, QUESTION", "x"),
            (6, "pad " * 300 + ITEM, "x"), (7, ITEM.replace("seven", "7"), None)]


@pytest.mark.parametrize("block_bytes", [32 << 20, 40])
def test_contamination(spark, block_bytes):
    """Also with a benchmark that has to be dealt into several blocks."""
    docs = spark.createDataFrame(contamination_rows(), DOCS)
    asked = spark.createDataFrame([(1, ITEM), (2, "short question"), (3, None), (4, "?!"), (None, "question")],
                                  "item_id long, text string")
    found = find_contamination(docs, asked, block_bytes=block_bytes)
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert rows == {1: (16, 14, ["1"]), 2: (12, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 2, ["2"]),
                    6: (314, 14, ["1"]), 7: (14, 0, [])}
    kept = drop_contaminated(docs, asked, block_bytes=block_bytes)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 6, 7]
    cut = {r["doc_id"]: r["text"] for r in cut_passages(docs, asked, block_bytes=block_bytes).collect()}
    assert cut[1] == "Été: ! rest" and cut[5] == "" and cut[6] == "pad " * 300 and cut[3] is None


def test_contamination_of_empty_tables(spark):
    docs, asked = spark.createDataFrame(contamination_rows(), DOCS), spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, asked).count() == docs.count()
    assert find_contamination(docs.limit(0), asked).count() == 0


def test_secrets_in_text():
    """The credentials are made up for the test."""
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    text = f"é password = 'abc12' API_KEY: \"{digest}\" {key} {digest[:23]} token:token:abcdefgh"
    assert [(text[start:end], rank) for start, rank, end, _ in secrets_in(text)] == [
        (f'API_KEY: "{digest}', 0), (digest, 2), (key, 1)]
    assert secrets_in(None) == secrets_in("") == []


def test_owners_tell_examples_from_live_secrets(spark):
    """The credentials are made up for the test."""
    copied, own = "4f" * 6 + "0123456789abcdef", "9a8b7c6d5e4f3210fedcba98"
    rows = [(i, f"src{i % 4}", f"secret={copied}", "x") for i in range(8)]
    rows += [(20, "src1", f"token={own}", "x"), (21, "src1", f"token={own}", "x"), (22, None, None, "x"),
             (23, "src2", "password=aaaaaaaa", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, secrets string")
    judged = judge_secrets(find_secrets(docs), F.col("doc_id"), F.col("source"))
    found = {r["doc_id"]: [(v["verdict"], v["repositories"], v["owners"]) for v in r["verdicts"]] for r in judged.collect()}
    assert found[3] == [("example", 8, 4)] * 2
    assert found[20] == [("live", 2, 1)] * 2
    assert found[22] == [] and found[23] == [("weak", 1, 1)] and len(found) == 12
    assert judge_secrets(find_secrets(docs.limit(0)), F.col("doc_id"), F.col("source")).count() == 0


PERSONAL_TEXTS = [
    "+1 (017) 555-7713 or 97.51.17.173, 9807915762804490!", "4111 1111 1111 1111 and 4111111111111111",
    "born 2020-02-29, 31.12.1999 or 12/25/2001", "123-45-6789 (212) 555-1234",
    "+33 1 42 68 53 00, +49 30 12345678 or +44 20 7946 0958", "", None]
CLEAN_TEXTS = ["Version 2.0, CC BY 4.0 of 2013-13-45", "hash 9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "no\x00ne",
               "at 1700000000001 for order 20240131000000012"]


def test_pseudonyms_can_be_turned_back(spark):
    """The personal data is made up for the test."""
    docs = spark.createDataFrame([(t,) for t in PERSONAL_TEXTS + CLEAN_TEXTS], "text string")
    there = docs.select("text", pseudonymised(F.col("text"), "key").alias("new"))
    rows = there.select("*", pseudonymised(F.col("new"), "key", back=True).alias("back")).collect()
    for row in rows:
        assert row["back"] == row["text"]
        if row["text"] in CLEAN_TEXTS or not row["text"]:
            assert row["new"] == row["text"]
        else:
            assert re.sub(r"[0-9]+", "9", row["new"]) == re.sub(r"[0-9]+", "9", row["text"])
            assert not set(re.findall(r"[0-9]{4,}", row["text"])) & set(re.findall(r"[0-9]{4,}", row["new"]))


def test_pseudonyms_link_equal_values_and_keep_the_luhn_test(spark):
    """The card number is a public test number, the address is made up."""
    docs = spark.createDataFrame([(1, "a 4111111111111111 x.y.12@example.com"), (2, "4111111111111111,X.y.12@example.com")],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudonymise(docs, "key").select(
        "doc_id", F.regexp_extract("text", "[0-9]{16}", 0).alias("card"), F.regexp_extract("text", r"u\w+@\S+", 0)
        .alias("mail")).withColumn("valid", F.call_function("luhn_check", "card")).collect()}
    assert found[1]["card"] == found[2]["card"] != "4111111111111111" and found[1]["valid"]
    assert found[1]["mail"] == found[2]["mail"] and found[1]["mail"].endswith("@example.com")


def test_packing_holds_every_text(spark):
    texts = {1: "a" * 5000, 2: "é" * 30, 3: None, 4: "", 5: "b" * 1000, 6: "c" * 24, 7: "d" * 333}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "e" * 7, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bin_id int").repartition(3)
    found, pieces = pack_documents(docs, capacities=(128, 1024, 2048)).collect(), {}
    for b in found:
        assert len(b["content"]) == b["used"] <= b["capacity"] == min(c for c in (128, 1024, 2048) if c >= b["used"])
        for p in b["pieces"]:
            pieces.setdefault(p["doc_id"], []).append((p["start"], bytes(b["content"][p["at"]:p["at"] + p["end"] - p["start"]])))
    whole = {i: b"".join(x for _, x in sorted(found)).decode() for i, found in pieces.items()}
    assert whole == {i: t for i, t, _ in rows if t}
    assert len({b["bin_id"] for b in found}) == len(found)
    assert pack_documents(docs.limit(0)).count() == 0
