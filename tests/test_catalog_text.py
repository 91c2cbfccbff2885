"""Catalogue text jobs against plain-Python versions of their rules, on the smallest
scale and on the odd tables (repeated names, brackets, long names)."""

import difflib
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from sql_comparison import data_root
from tillcast.plans import catalog as CT
from tillcast.plans import preparation as PR

FOLDERS = ["sf0.001", "odd"]


def catalogue(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root(), folder, "catalog_items.parquet"))


def clean_name(name: str) -> str:
    s = re.sub(r"\[[^\]]*\]", "", name)
    s = re.sub(r"\([^)]*\)", "", s)
    s = re.sub(r"[^A-Za-zА-Яа-я0-9 ]", "", s)
    s = re.sub(r"\s{2,}", " ", s)
    return s.lower()


def artist_of(name: str) -> str:
    s = name.strip()
    if s.startswith("V/A"):
        raw = "V/A"
    elif s.startswith("СБ"):
        raw = "СБ"
    else:
        found = []
        m1 = re.match(r"(.{2,}?)\s{2,}", s, re.S)
        if m1:
            found.append(m1.group(1))
        m2 = re.match(r"(?:[^a-zа-я]+\s)+", s)
        if m2:
            found.append(m2.group(0))
        if found:
            raw = min(found, key=len)
        else:
            m3 = re.match(r"(.{2,}?)\.\s", s, re.S)
            raw = m3.group(1) if m3 else ""
    up = re.sub(r"[^A-ZА-Я ]", "", raw.upper())
    words = [w for w in up.split(" ") if w and w != "THE"]
    return " ".join(words)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_item_names(spark, folder):
    items = catalogue(folder)
    want = {r.item_id: (clean_name(r.item_name), len(r.item_name), len(clean_name(r.item_name)))
            for r in items.itertuples()}
    got = {r["item_id"]: (r["clean_name"], r["name_length"], r["clean_length"])
           for r in CT.clean_item_names(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


def test_artist_rule_examples():
    assert artist_of("THE OWLS Night songs") == "OWLS"
    assert artist_of("V/A Hits") == "VA"
    assert artist_of("quiet songs") == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_artist(spark, folder):
    items = catalogue(folder)
    music = items[items.item_category_id.between(55, 60)]
    want = {r.item_id: artist_of(r.item_name) for r in music.itertuples()}
    got = {r["item_id"]: r["artist"] for r in CT.extract_artist(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


def tfidf(items: pd.DataFrame, k: int = 25) -> dict:
    tokens = {r.item_id: re.findall(r"\w{2,}", r.item_name.lower()) for r in items.itertuples()}
    total = Counter(t for ts in tokens.values() for t in ts)
    vocab = [t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]
    n = len(items)
    df = {t: sum(1 for ts in tokens.values() if t in ts) for t in vocab}
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    out = {}
    for item, ts in tokens.items():
        tf = Counter(t for t in ts if t in idf)
        raw = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            out[(item, t)] = v / norm
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_tfidf(spark, folder):
    want = tfidf(catalogue(folder))
    got = {(r["item_id"], r["term"]): r["weight"]
           for r in CT.name_tfidf(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-12), key


def partial_similarity(a: str, b: str) -> float:
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    if not short:
        return 0.0
    best = 0.0
    for i in range(len(long_) - len(short) + 1):
        window = long_[i:i + len(short)]
        best = max(best, difflib.SequenceMatcher(None, short, window, autojunk=False).ratio())
        if best == 1.0:
            break
    return 100.0 * best


def strip_spans(name: str) -> str:
    return re.sub(r"\[[^\]]*\]", "", re.sub(r"\([^)]*\)", "", name))


def test_group_adjacent_names(spark):
    folder = "sf0.001"
    items = catalogue(folder).sort_values("item_id")
    names = [strip_spans(n) for n in items.item_name]
    ids = list(items.item_id)
    scores = [partial_similarity(names[i], names[i + 1]) for i in range(len(names) - 1)]
    got = {r["item_id"]: r["item_name_group"]
           for r in CT.group_adjacent_names(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(ids)
    assert got[ids[0]] == 0
    for i, score in enumerate(scores):
        step = got[ids[i + 1]] - got[ids[i]]
        assert step in (0, 1)
        if not 55 <= score < 75:
            assert step == (1 if score < 65 else 0), (ids[i], names[i], names[i + 1], score)


SHOP_KEYWORDS = ["мтрц", "трц", "трк", "тц", "тк"]


def shop_type_of(name: str) -> str:
    s = "".join(ch for ch in name.lower() if ch.isalpha() or ch.isdigit() or ch == "_" or ch.isspace())
    s = "".join(ch for ch in s if not ch.isdigit()).strip()
    return next((k for k in SHOP_KEYWORDS if k in s), "NO_DATA")


def test_shop_type_rule_examples():
    assert shop_type_of('Город МТРЦ "Север" 2') == "мтрц"
    assert shop_type_of("Склад") == "NO_DATA"


@pytest.mark.parametrize("folder", FOLDERS)
def test_shop_type(spark, folder):
    shops = pd.read_parquet(os.path.join(data_root(), folder, "shops.parquet"))
    want = {r.shop_id: shop_type_of(r.shop_name) for r in shops.itertuples()}
    got = {r["shop_id"]: r["shop_type"] for r in PR.shop_type(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want
