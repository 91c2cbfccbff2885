"""Finds credentials in texts and tells copied examples from live-looking ones.

A credential in a tutorial is copied by many owners; a leaked one stays with its owner. The
candidates' hashes are therefore counted over the whole corpus by distinct repositories and
owners before a finding is judged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.storage import stored

#: Kinds in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex", "github", "pem")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
GITHUB = re.compile(r"gh[opsu]_[A-Za-z0-9]{36,}")
PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*")
KEYWORDS = ("password", "passwd", "secret", "token", "api")

FINDING = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                     ("digest", pa.binary()), ("random", pa.bool_())])


def _entropy(value: str) -> float:
    counts = Counter(value).values()
    return -sum(n / len(value) * log2(n / len(value)) for n in counts)


def secrets_in(text: str | None) -> list[tuple[int, int, str, str]]:
    """``(start, rank of the kind, end, value)`` of every candidate, sorted; none for null."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for rank, pattern in ((2, HEX), (3, GITHUB), (4, PEM)):
        found += [(m.start(), rank, m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def find_secrets(docs: DataFrame, text_col: str = "text", least_entropy: float = 3.0) -> DataFrame:
    """Replace the text by ``secrets``: kind, [start, end) in code points, and the value's hash.

    ``random`` tells whether the value has at least ``least_entropy`` bits a character. The
    values themselves are not kept. A column named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "secrets")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[rank], "start": start, "end": end,
                      "digest": blake2b(value.encode(), digest_size=16).digest(),
                      "random": _entropy(value) >= least_entropy}
                     for start, rank, end, value in secrets_in(text.as_py())]
                    for text in batch.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(rows, pa.list_(FINDING))],
                names=[*kept, "secrets"])

    findings = T.DataType.fromDDL(
        "array<struct<kind: string, start: int, end: int, digest: binary, random: boolean>>")
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("secrets", findings)])
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(scan, schema)


def judge_secrets(found: DataFrame, repository: Column, owner: Column, example_owners: int = 3) -> DataFrame:
    """Add ``verdicts``, one per finding of ``find_secrets``, in its order.

    ``example``: at least ``example_owners`` owners have the value. ``live``: fewer have it and
    it looks random. ``weak``: the rest. A null repository or owner is not counted.
    """
    found = stored(found.select("*", F.monotonically_increasing_id().alias("_row"),
                                repository.cast("string").alias("_repository"),
                                owner.cast("string").alias("_owner")), "secrets")
    each = found.where(F.size("secrets") > 0).select(
        "_row", "_repository", "_owner", F.posexplode("secrets").alias("_place", "_secret")) \
        .select("*", "_secret.digest", "_secret.random")
    counts = stored(each.groupBy("digest").agg(
        F.count_distinct("_repository").alias("_repositories"),
        F.count_distinct("_owner").alias("_owners")), "secret-owners")
    verdict = F.when(F.col("_owners") >= example_owners, "example").when(F.col("random"), "live").otherwise("weak")
    judged = each.select("_row", "_place", "digest", "random").join(counts, "digest").groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("_place", verdict.alias("verdict"), "_repositories", "_owners")))
        .alias("_judged"))
    none = F.array().cast("array<struct<verdict: string, repositories: bigint, owners: bigint>>")
    verdicts = F.transform("_judged", lambda x: F.struct(
        x["verdict"].alias("verdict"), x["_repositories"].alias("repositories"), x["_owners"].alias("owners")))
    return found.join(judged, "_row", "left").withColumn("verdicts", F.coalesce(verdicts, none)) \
        .drop("_row", "_repository", "_owner", "_judged")
