"""Exact top-k search by inner product with a Voronoi join.

Queries and data are grouped by their nearest pivot. Summaries of the groups (radii, and the
members nearest to each pivot) give every query group a score that its k-th best partner
reaches at least. A data row is copied to a query group only if its best possible score
there can reach that bound, and each group is then solved where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

RESULT = "query_id long, vec_id long, score long"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """Columns ``id`` and ``vector``: each component x as the integer floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out, and so are
    rows without an id. Shorter vectors are padded with zeros to the longest one.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = df.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return vectors.withColumn("vector", F.concat("vector", zeros))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix; floats, whose products are exact below 2**53."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False)
    rows = values.reshape(len(whole), -1)
    peak = float(np.abs(rows).max(initial=0))
    return rows.astype(np.float64) if peak * peak * max(1, rows.shape[1]) < 2 ** 52 else rows


def _with_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot ``cell`` and its ``distance`` to that pivot."""
    norms = (pivots ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector")).astype(np.float64)
            squares = (x ** 2).sum(axis=1)[:, None] + norms - 2 * x @ pivots.T
            cell = squares.argmin(axis=1)
            distance = np.linalg.norm(x - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)],
                names=[*batch.schema.names, "cell", "distance"])

    return df.mapInArrow(assign, "id long, vector array<long>, cell int, distance double")


def _nearest_members(data: DataFrame, keep: int) -> dict[int, np.ndarray]:
    """Per cell the ``keep`` smallest distances to its pivot, merged from one list per task."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            cells, distances = (batch.column(i).to_numpy() for i in range(2))
            for cell in np.unique(cells):
                both = np.concatenate([best.get(cell, distances[:0]), distances[cells == cell]])
                best[cell] = np.sort(both)[:keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(best), pa.int32()), pa.array(list(best.values()), pa.list_(pa.float64()))],
            names=["cell", "distances"])

    lists = data.select("cell", "distance").mapInArrow(smallest, "cell int, distances array<double>")
    ranked = lists.select("cell", F.explode("distances").alias("distance")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy("distance")))
    rows = ranked.where(F.col("rank") <= keep).groupBy("cell").agg(
        F.collect_list("distance").alias("distances")).collect()
    return {r["cell"]: np.array(r["distances"]) for r in rows}


def _score_floors(pivots: np.ndarray, radii: dict[int, float], members: dict[int, np.ndarray],
                  keep: int) -> dict[int, float]:
    """Per query cell a score that at least ``keep`` data rows reach for each of its queries.

    For query q near pivot p and row x near pivot s, writing d for x's distance to s,
    <q, x> >= <p, s> - |p| d - |q - p| (|s| + d).
    """
    floors = {}
    for cell, radius in radii.items():
        p, reached = pivots[cell], []
        for other, d in members.items():
            s = pivots[other]
            reached.append(p @ s - np.linalg.norm(p) * d - radius * (np.linalg.norm(s) + d))
        all_reached = np.sort(np.concatenate(reached))[::-1] if reached else np.array([])
        floors[cell] = float(all_reached[keep - 1]) if len(all_reached) >= keep else -np.inf
    return floors


def _solve(k: int):
    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and data.num_rows:
            data = data.sort_by("id")
            ids, x = data["id"].to_numpy(), _matrix(data["vector"])
            own, q = queries["id"].to_numpy(), _matrix(queries["vector"])
            if x.dtype != q.dtype:
                x, q = x.astype(np.int64), q.astype(np.int64)
            for i in range(len(own)):
                mine = ids != own[i]
                scores, others = (x @ q[i])[mine].astype(np.int64), ids[mine]
                if len(scores) > k:
                    least = np.partition(scores, len(scores) - k)[len(scores) - k]
                    keep = scores >= least
                    scores, others = scores[keep], others[keep]
                best = np.lexsort((others, -scores))[:k]
                found.append((np.full(len(best), own[i]), others[best], scores[best]))
        columns = [np.concatenate(c) if found else np.array([], np.int64) for c in
                   (zip(*found) if found else ([], [], []))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return solve


def top_products(queries: DataFrame, data: DataFrame, k: int = 20, most_pivots: int = 4096,
                 group_queries: int = 1024, block_rows: int = 16384) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each row of ``queries``.

    Both sides come from ``usable_vectors``. A row is no candidate for the query of its own
    id; ties go to the smaller id; fewer than ``k`` candidates are all returned. Returns
    ``query_id, rank, vec_id, score``. An empty side gives an empty result.

    The rows with the smallest id hashes serve as pivots, one for ``group_queries`` queries and
    ``most_pivots`` at most; they steer only the amount of work. Query cells of more than about
    ``group_queries`` rows are split, and
    data rows are dealt into blocks of about ``block_rows``, so that a vector repeated on a
    large share of the rows never fills one task.
    """
    spark = data.sparkSession
    data = stored(data, "vectors")
    wanted = min(most_pivots, max(4, -(-queries.count() // group_queries)))
    seeds = data.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    if not seeds:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(np.array([r["vector"] for r in seeds], dtype=np.float64), axis=0)
    data, queries = _with_cells(data, pivots), _with_cells(queries, pivots)
    sizes = {r["cell"]: r for r in queries.groupBy("cell").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    floors = _score_floors(pivots, {c: r["radius"] for c, r in sizes.items()},
                           _nearest_members(data, k + 1), k + 1)
    parts = {c: -(-r["n"] // group_queries) for c, r in sizes.items()}
    blocks = -(-data.count() // block_rows)
    cells = np.array(sorted(sizes), dtype=np.int32)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One copy of each row per query group where it can reach the group's floor."""
        for batch in batches:
            x = _matrix(batch.column("vector")).astype(np.float64)
            length = np.linalg.norm(x, axis=1)
            for cell in cells:
                best = x @ pivots[cell] + sizes[cell]["radius"] * length
                slack = 1e-6 * (1 + np.abs(best))
                near = pa.array(np.flatnonzero(best + slack >= floors[cell]))
                for part in range(parts[cell]):
                    rows = batch.select(["id", "vector"]).take(near)
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.full(len(rows), cell, np.int32)),
                         pa.array(np.full(len(rows), part, np.int32))],
                        names=["id", "vector", "cell", "part"])

    part_of = F.create_map(*[F.lit(v) for c in cells for v in (int(c), parts[int(c)])]) if len(cells) \
        else F.create_map(F.lit(0), F.lit(1))
    dealt_queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), part_of[F.col("cell")]).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    copies = data.mapInArrow(replicate, "id long, vector array<long>, cell int, part int") \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    keys = ["cell", "part", "block"]
    local = dealt_queries.select("id", "vector", *keys).groupBy(*keys).cogroup(
        copies.groupBy(*keys)).applyInArrow(_solve(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
