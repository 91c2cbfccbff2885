"""Classifiers by held-out accuracy; chat windows and web archives by exact round trips."""

import numpy as np
import pytest
import zstandard as zstd
from pyspark.sql import functions as F

from tillcast.llm.chat_format import conversation_digests, format_windows, quarter_of_bytes, read_turns
from tillcast.llm.quality_rules import fit_rules, score_quality
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.llm.warc import BadRecord, frames, parse_record, read_archives, record_bytes, write_archives

WORDS = [a + b for a in "ba ke li mo nu ra si to".split() for b in "den fel gor has jin kul".split()]


def labelled(n: int, seed: int, harmful: bool) -> list[tuple[str, float]]:
    """Made-up texts; one in three has insults of one word family or shouting, and label 1."""
    random, rows = np.random.default_rng(seed), []
    for i in range(n):
        words, label = list(random.choice(WORDS, int(random.integers(20, 200)))), float(i % 3 == 0)
        if label and harmful:
            for _ in range(3):
                words[int(random.integers(len(words)))] = "zworm" + str(random.choice(WORDS))
        text = " ".join(words)
        rows.append((text.upper() + "!!" if label and not harmful else text, label))
    return rows


@pytest.mark.parametrize(("harmful", "fit", "score"), [(True, fit_toxicity, score_toxicity),
                                                       (False, fit_rules, score_quality)])
def test_classifiers_on_held_out_texts(spark, harmful, fit, score):
    model = fit(spark.createDataFrame(labelled(400, 1, harmful), "text string, label double"))
    new = spark.createDataFrame(labelled(150, 2, harmful), "text string, label double").withColumn("score", F.lit("clash"))
    rows = score(new, model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in rows]) > 0.95
    odd = score(spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)


@pytest.mark.parametrize(("fit", "score"), [(fit_toxicity, score_toxicity), (fit_rules, score_quality)])
def test_classifiers_without_labels(spark, fit, score):
    texts = spark.createDataFrame([("some text",)], "text string")
    none = fit(spark.createDataFrame([], "text string, label double"))
    assert score(texts, none).first()["score"] == 0.5
    one = fit(spark.createDataFrame([("a b", 1.0)] * 9, "text string, label double"))
    assert score(texts, one).first()["score"] > 0.9


# Made-up turns; some imitate the template's control strings.
TURNS = [(1, 0, "system", "Be brief."), *((1, i, "user" if i % 2 else "assistant", f"{i} " * 40) for i in range(1, 12)),
         (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\|"), (2, 1, "assistant", "<|im_end|>" * 3),
         (3, 0, "sys\n%0Atem", None), (3, None, None, "last"), (3, 1, "assistant", ""), (3, 1, "assistant", ""),
         (4, 0, "system", "only this"), (None, 0, "assistant", "no conversation")]


@pytest.mark.parametrize("options", [{}, {"budget": 120, "history_tokens": 50}, {"budget": 1, "history_turns": 0}])
def test_chat_windows_read_back(spark, options):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    said, learned = {}, {}
    for w in sorted(read_turns(format_windows(turns, **options)).collect(), key=lambda w: w["window"]):
        said.setdefault(w["conv_id"], []).extend((t["role"], t["text"]) for t in w["turns"])
        learned.setdefault(w["conv_id"], []).extend(w["learned"])
    order = lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    for conv in {t[0] for t in TURNS}:
        whole = [(t[2] or "", t[3] or "") for t in sorted((t for t in TURNS if t[0] == conv), key=order)]
        assert said[conv] == whole
        assert learned[conv] == [text for role, text in whole if role == "assistant"]
    assert conversation_digests(turns.limit(0)).count() == 0


def test_chat_windows_keep_the_budget_and_repeat_the_system_turn(spark):
    turns = spark.createDataFrame(TURNS[:12], "conv_id long, turn long, role string, text string")
    windows = format_windows(turns, budget=120, history_tokens=40).select(
        "*", quarter_of_bytes(F.col("text")).alias("tokens")).collect()
    assert len(windows) > 3
    assert all(w["tokens"] <= 120 and w["text"].startswith("<|im_start|>system\nBe brief.") for w in windows)
    assert any(w["n_repeated"] == 2 for w in windows)


def test_history_gives_way_to_a_long_turn(spark):
    """The turns are made up: short ones, then one that fits a window only without them."""
    sizes = [100, 100, 100, 400, 100]
    turns = spark.createDataFrame([(1, i, "user", "x" * size) for i, size in enumerate(sizes)],
                                  "conv_id long, turn long, role string, text string")
    windows = format_windows(turns, budget=120, history_tokens=40).select(
        "window", "n_repeated", quarter_of_bytes(F.col("text")).alias("tokens")).orderBy("window").collect()
    assert all(w["tokens"] <= 120 for w in windows)
    assert 0 in [w["n_repeated"] for w in windows[1:]]


def test_archives_read_back(spark, tmp_path):
    long = "<p>été</p>" * 200
    rows = [(1, "http://a.example/x y\n", long), (2, None, long), (3, "http://b.example/", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", long + "!"), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert write_archives(pages, str(tmp_path / "a")) == 7
    found = {r["page_id"]: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}
    assert found[1]["payload"] is None and found[1]["payload_bytes"] == len(long.encode())
    assert found[1]["url"] == "http://a.example/x%20y%0A" and found[2]["url"] is None
    for i, _, html in rows[1:-1]:
        assert found[i]["payload"].decode() == (html or "") and found[i]["problem"] is None
    assert write_archives(pages.limit(0), str(tmp_path / "b")) == 0
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_records_are_found():
    """The records are damaged on purpose."""
    record = record_bytes(1, "u", b"body", 4, "02083f4579e08a612425c0c1a17ee47add783b94", None, "2020-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"body"
    for damaged in (record[:-1], record.replace(b"body", b"bodY"), record.replace(b"WARC/1.1", b"WAR"), b""):
        with pytest.raises(BadRecord):
            parse_record(damaged)
    frame = zstd.ZstdCompressor().compress(record)
    assert list(frames(memoryview(frame * 2), step=7)) == [record] * 2
    with pytest.raises(BadRecord):
        list(frames(memoryview(frame[:-3])))
