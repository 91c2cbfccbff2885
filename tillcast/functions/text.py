"""Text column expressions over shop, category and item names.

All but ``subsequence_similarity`` run inside the JVM. Patterns that rely on ``\\w`` or ``\\s`` carry ``(?U)`` so that
Cyrillic letters and Unicode white space count the way they do in Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast import defaults as D


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim white space of any kind at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def shop_type(shop_name, keywords=D.SHOP_TYPE_KEYWORDS, unknown: str = D.SHOP_TYPE_UNKNOWN) -> Column:
    """First mall-type keyword found in the cleaned, lower-cased shop name."""
    cleaned = F.lower(_col(shop_name))
    cleaned = F.regexp_replace(cleaned, r"(?U)[^\w\s]", "")
    cleaned = F.regexp_replace(cleaned, r"(?U)\d", "")
    cleaned = strip_ws(cleaned)
    out = None
    for kw in keywords:
        cond = cleaned.contains(kw)
        out = F.when(cond, F.lit(kw)) if out is None else out.when(cond, F.lit(kw))
    return out.otherwise(F.lit(unknown))


def city_from_name(translated_name, markers=D.ONLINE_MARKERS, online_city: str = D.ONLINE_CITY) -> Column:
    """Text before the first space; a token naming the online shop becomes ``online_city``."""
    token = F.substring_index(_col(translated_name), " ", 1)
    online = None
    for m in markers:
        cond = token.contains(m)
        online = cond if online is None else (online | cond)
    return F.when(online, F.lit(online_city)).otherwise(token)


def broad_category(translated_name) -> Column:
    """Text up to, not including, the first '-', untrimmed; the whole name without one."""
    return F.substring_index(_col(translated_name), "-", 1)


def broad_item(translated_name) -> Column:
    """First two single-space separated pieces, then commas become spaces."""
    return F.translate(F.substring_index(_col(translated_name), " ", 2), ",", " ")


def clean_item_name(item_name) -> Column:
    """Bracketed spans removed, only Latin/Cyrillic letters, digits and spaces kept,
    white-space runs collapsed, lower-cased, not trimmed."""
    c = F.regexp_replace(_col(item_name), r"\[.*?\]", "")
    c = F.regexp_replace(c, r"\(.*?\)", "")
    c = F.regexp_replace(c, "[^A-Za-zА-Яа-я0-9 ]", "")
    c = F.regexp_replace(c, r"(?U)\s{2,}", " ")
    return F.lower(c)


def strip_brackets(item_name) -> Column:
    """Remove each shortest '(...)' span, then each shortest '[...]' span."""
    c = F.regexp_replace(_col(item_name), r"\(.*?\)", "")
    return F.regexp_replace(c, r"\[.*?\]", "")


def extract_artist(item_name) -> Column:
    """Artist at the start of a music item name, upper-cased letters and spaces only.

    Compilations (``V/A``, ``СБ``) keep their marker. Otherwise the artist is the shorter of
    the text before a double space and the leading run of words without lower-case
    letters; failing both, the text before the first '. '; else empty.
    """
    s = strip_ws(item_name)
    before_gap = F.regexp_extract(s, r"(?U)^(.{2,}?)\s{2,}", 1)
    caps_run = F.regexp_extract(s, r"(?U)^((?:[^a-zа-я]+\s)+)", 1)
    before_dot = F.regexp_extract(s, r"(?U)^(.{2,}?)\.\s", 1)
    has_gap = F.length(before_gap) > 0
    has_caps = F.length(caps_run) > 0
    shorter = (F.when(has_gap & has_caps,
                      F.when(F.length(caps_run) < F.length(before_gap), caps_run).otherwise(before_gap))
               .when(has_gap, before_gap)
               .when(has_caps, caps_run))
    raw = (F.when(s.startswith("V/A"), F.lit("V/A"))
           .when(s.startswith("СБ"), F.lit("СБ"))
           .otherwise(F.coalesce(shorter, F.when(F.length(before_dot) > 0, before_dot), F.lit(""))))
    c = F.upper(raw)
    c = F.regexp_replace(c, "[^A-ZА-Я ]", "")
    c = F.regexp_replace(c, "(?<![A-ZА-Я])THE(?![A-ZА-Я])", "")
    c = F.regexp_replace(c, " {2,}", " ")
    return F.trim(c)


def first_word(item_name, stopwords) -> Column:
    """First token of the punctuation-free, lower-cased name that is not a stopword."""
    c = F.lower(F.regexp_replace(_col(item_name), r"(?U)[^\w\s]", ""))
    tokens = F.split(strip_ws(c), r"(?U)\s+")
    stop = F.array(*[F.lit(w) for w in sorted(set(stopwords))])
    kept = F.filter(tokens, lambda t: (t != F.lit("")) & ~F.array_contains(stop, t))
    return F.coalesce(F.get(kept, 0), F.lit(""))


def name_tokens(item_name) -> Column:
    """Maximal runs of two or more Unicode word characters, lower-cased."""
    return F.regexp_extract_all(F.lower(_col(item_name)), F.lit(r"(?U)\w{2,}"), 0)


def partial_similarity(a, b) -> Column:
    """0-100 similarity of the shorter string to its best equal-length window of the longer.

    Each window is scored ``1 - levenshtein / length``; the best window wins. Empty input
    scores 0. Computed with ``transform`` over window offsets, so it stays in the JVM. It never
    exceeds ``subsequence_similarity``.
    """
    a, b = _col(a), _col(b)
    short = F.when(F.length(a) <= F.length(b), a).otherwise(b)
    long_ = F.when(F.length(a) <= F.length(b), b).otherwise(a)
    m = F.length(short)
    offsets = F.sequence(F.lit(1), F.length(long_) - m + 1)
    dists = F.transform(offsets, lambda i: F.levenshtein(short, F.substring(long_, i, m)))
    best = F.array_min(dists)
    score = F.round(F.lit(100.0) * (F.lit(1.0) - best / m)).cast("int")
    return F.when(a.isNull() | b.isNull() | (m == 0), F.lit(0)).otherwise(score)


def common_subsequence(a: str, b: str) -> int:
    """Length of the longest common subsequence, one bit of an integer per character of ``a``."""
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    every = free = (1 << len(a)) - 1
    for char in b:
        matched = free & places.get(char, 0)
        free = (free + matched | free - matched) & every
    return len(a) - free.bit_count()


@F.pandas_udf(T.IntegerType())
def subsequence_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """0-100 share of the shorter string that its best equal-length window of the longer one has
    in the same order; null if either is null, 0 if either is empty."""

    def score(x, y):
        if x is None or y is None:
            return None
        short, long = sorted((x, y), key=len)
        size = len(short)
        best = max(common_subsequence(short, long[i:i + size]) for i in range(len(long) - size + 1))
        return round(100 * best / size) if size else 0

    return pd.Series([score(x, y) for x, y in zip(a, b)], dtype="Int32")
