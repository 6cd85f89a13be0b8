"""Exact top-k search by inner product, as a Voronoi kNN join.

Data and queries are parted by their nearest pivots. Each part has a summary:
how many vectors it holds and how far they reach from the pivot. Summaries
bound the inner products between a group of queries and a cell of data from
both sides, so a group knows which cells can hold any of its k best, and only
those cells are sent to it. Tasks solve their share with matrix products, and
the best of the shares are merged.

Cells are split into blocks of a limited size, so thousands of equal vectors do
not meet in one task. Vectors that are null or hold a null or non-finite
component take no part; vectors of another length than most pivots' are an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisisflow.llm.tables import read_corpus
from crisisflow.session import fresh_path

K = 10
PIVOTS = 64
#: Queries that one task holds at most, and the smallest block of data.
GROUP_QUERIES, BLOCK_ROWS = 4096, 256
SCALE = 1024
#: Larger components count as this; no long could hold the score of two of them.
_LARGEST = 1 << 62


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of every component as 64-bit integers, without vectors that lack a finite one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.clip(np.floor(np.array(v, np.float64) * scale), -_LARGEST, _LARGEST).astype("<i8").tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    rows = vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(pack, "vec_id long, vector binary")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of floats, for bounds and distances."""
    return _integers(column).astype(np.float64)


def _integers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products, exact as far as a long can hold them, in the fastest type that allows it."""
    reach = lambda a: max(abs(int(a.min(initial=0))), abs(int(a.max(initial=0))))
    largest = x.shape[1] * reach(x) * reach(y)
    if largest < 1 << 53:
        return x.astype(np.float64) @ y.T.astype(np.float64)
    if largest < 1 << 63:
        return x @ y.T
    most = (1 << 63) - 1
    return np.clip(x.astype(object) @ y.T.astype(object), -most, most).astype(np.int64)


def _with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot and the distance to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, p = _matrix(batch.column(1)), shared.value
                squares = np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ p.T + (p**2).sum(1))
                cell = squares.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(np.sqrt(squares[np.arange(len(cell)), cell]))], names=["vec_id", "vector", "cell", "reach"])

    return vectors.mapInArrow(assign, "vec_id long, vector binary, cell int, reach double")


def needed_cells(centres: np.ndarray, reaches: np.ndarray, pivots: np.ndarray, radii: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """For each group of queries (centre, reach), which cells (pivot, radius, size) may hold one of its k best."""
    middle = centres @ pivots.T
    spread = np.linalg.norm(centres, axis=1)[:, None] * radii + reaches[:, None] * np.linalg.norm(pivots, axis=1) + reaches[:, None] * radii
    spread = spread * (1 + 1e-9) + 1e-6
    needed = np.empty(middle.shape, bool)
    for g, (lowest, highest) in enumerate(zip(middle - spread, middle + spread)):
        order = np.argsort(-lowest)
        # One of the vectors may be the query itself, which does not count.
        enough = np.searchsorted(np.cumsum(sizes[order]), k + 1)
        needed[g] = highest >= (lowest[order[enough]] if enough < len(order) else -np.inf)
    return needed


def _best(k: int):
    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and data.num_rows:
            ids, x, q_ids = data["vec_id"].to_numpy(), _integers(data["vector"]), queries["vec_id"].to_numpy()
            for a in range(0, len(q_ids), 256):
                own = q_ids[a : a + 256]
                scores = _products(_integers(queries["vector"].slice(a, 256)), x)
                lowest = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
                scores[own[:, None] == ids] = lowest
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), lowest)
                row, column = np.nonzero((scores >= least[:, None]) & (scores > lowest))
                order = np.lexsort((ids[column], -scores[row, column], row))
                row, column = row[order], column[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, column = row[place < k], column[place < k]
                found.append((own[row], ids[column], scores[row, column].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return solve


def top_k(data: DataFrame, queries: DataFrame, k: int = K, pivots: int = PIVOTS) -> DataFrame:
    """The k rows of `data` with the highest inner products for each row of `queries`, without the query's own id.

    Both have vec_id and vector (see `scaled_vectors`). Ties go to the smaller
    vec_id. Returns query_id, rank (from 1), vec_id and score.
    """
    spark = data.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, "top_k", name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    schema = "query_id long, vec_id long, score long"
    chosen = data.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = np.array([np.frombuffer(r["vector"], "<i8") for r in chosen], np.float64)
    data, queries = kept(_with_cells(data, centres), "data"), kept(_with_cells(queries, centres), "queries")
    # One row per cell reaches the driver from each side.
    summary = lambda side: {r.cell: (r.n, r.reach) for r in side.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("reach")).collect()}
    cells, asked = summary(data), summary(queries)
    total = sum(n for n, _ in cells.values())
    block = max(BLOCK_ROWS, total // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))

    # Neighbouring query cells share a group while it is small, so data is not copied for a handful of queries.
    groups: list[list[int]] = []
    held = GROUP_QUERIES
    for cell in sorted(asked, key=lambda c: (centres[c] @ centres[0], c)):
        if held + asked[cell][0] > GROUP_QUERIES:
            groups.append([])
            held = 0
        groups[-1].append(cell)
        held += asked[cell][0]
    names = sorted(cells)
    plan = []
    for g, members in enumerate(groups):
        needed = needed_cells(centres[members], np.array([asked[c][1] for c in members]), centres[names], np.array([cells[c][1] for c in names]), np.array([cells[c][0] for c in names]), k).any(0)
        shares = -(-sum(asked[c][0] for c in members) // GROUP_QUERIES)
        plan += [(g, names[c], share, -(-cells[names[c]][0] // block)) for c in np.flatnonzero(needed) for share in range(shares)]
    plan_rows = spark.createDataFrame(plan, "group int, cell int, share int, blocks int") if plan else spark.createDataFrame([], "group int, cell int, share int, blocks int")
    grouped = spark.createDataFrame([(c, g, -(-sum(asked[m][0] for m in members) // GROUP_QUERIES)) for g, members in enumerate(groups) for c in members], "cell int, group int, shares int")

    deal = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), n).cast("int")
    left = (queries.join(F.broadcast(grouped), "cell").withColumn("share", deal("q", F.col("shares"))).drop("cell")
            .join(F.broadcast(plan_rows), ["group", "share"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    right = data.join(F.broadcast(plan_rows), "cell").withColumn("block", deal("d", F.col("blocks")))
    key = ["group", "share", "cell", "block"]
    found = left.select(*key, "vec_id", "vector").groupBy(*key).cogroup(right.select(*key, "vec_id", "vector").groupBy(*key)).applyInArrow(_best(k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = scaled_vectors(read_corpus(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
