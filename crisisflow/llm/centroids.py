"""K-means over integer vectors, with an exact progressive search for the nearest centroid.

Vectors and centroids go through a Walsh-Hadamard transform in whole numbers.
It multiplies every squared distance by the number of components and gathers
what neighbouring components share in its first coefficients. The squared
differences are added up from those coarse coefficients to the fine ones. A
partial sum never exceeds the whole, so a centroid whose partial sum is
strictly above a distance already known in full is out; those that stay get
all coefficients. Assignments therefore equal those of a plain search.

Only vectors with exactly `WIDTH` components take part, none of them null or
not finite. Ties go to the smaller centroid number. Repeated rows count as
often as they occur, a null `vec_id` is kept, and an empty table gives no
rows. Components beyond +-2**60 count as that; a distance or sum that no long
can hold is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.tables import read_corpus

WIDTH = 64
SCALE = 256
CENTROIDS, ROUNDS, SEED = 40, 5, 2
#: Coefficients added between two looks at which centroids are out.
_STEP = 8
#: Below this, sums of squared coefficient differences fit 64 bits; larger components use Python's integers.
_SMALL = 1 << 21
_LARGEST = 1 << 60
_ROWS = 4096


def _transform_matrix() -> np.ndarray:
    """The Walsh-Hadamard matrix, its rows in the order of their sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < WIDTH:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(1))]


_MATRIX = _transform_matrix()


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Each vector's nearest centroid, the squared distance, and the share of coefficient differences that were needed."""
    largest = max(abs(int(m)) for a in (vectors, centroids) for m in (a.min(initial=0), a.max(initial=0)))
    kind = np.int64 if largest < _SMALL else object
    x, c = vectors.astype(kind) @ _MATRIX.T.astype(kind), centroids.astype(kind) @ _MATRIX.T.astype(kind)
    partial = ((x[:, None, :_STEP] - c[None, :, :_STEP]) ** 2).sum(2)
    known = ((x - c[partial.argmin(1)]) ** 2).sum(1)
    row, centroid = np.nonzero(partial <= known[:, None])
    sums, used = partial[row, centroid], partial.size * _STEP + x.size
    for start in range(_STEP, WIDTH, _STEP):
        part = slice(start, start + _STEP)
        sums = sums + ((x[row, part] - c[centroid, part]) ** 2).sum(1)
        used += len(row) * _STEP
        stays = sums <= known[row]
        row, centroid, sums = row[stays], centroid[stays], sums[stays]
    # Pairs are in the order of rows and centroids; the centroid behind `known` always stays.
    order = np.lexsort((centroid, sums, row)) if kind is np.int64 else np.array(sorted(range(len(row)), key=lambda i: (row[i], sums[i], centroid[i])), np.int64)
    first = order[np.searchsorted(row[order], np.arange(len(x)))]
    return centroid[first], sums[first] // WIDTH, used / max(1, len(x) * c.size)


def kept_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where((F.size("embedding") == WIDTH) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def scaled(components: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) as integers, a row per vector."""
    return np.clip(np.floor(components.astype(np.float64) * SCALE), -_LARGEST, _LARGEST).astype(np.int64).reshape(-1, WIDTH)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(start, _ROWS)
            yield rows.column(0), scaled(rows.column(1).flatten().to_numpy(zero_copy_only=False))


def _as_longs(values: np.ndarray) -> pa.Array:
    return pa.array([int(v) if v < 1 << 63 else None for v in values] if values.dtype == object else values, pa.int64())


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) for every row of `vectors` (see `kept_vectors`)."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches):
            cluster, distance, _ = nearest_centroids(x, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), _as_longs(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(label, "vec_id long, cluster int, distance long")


def _cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        totals = np.zeros((len(centroids), WIDTH + 1), object)
        for _, x in _blocks(batches):
            cluster = nearest_centroids(x, centroids)[0]
            kind = np.int64 if np.abs(x).max() < 1 << 50 else object
            for k in np.unique(cluster):
                totals[k] += np.r_[x[cluster == k].astype(kind).sum(0), (cluster == k).sum()].astype(object)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(totals.ravel()[place].tolist(), pa.decimal128(38, 0))], names=["place", "total"])

    return add


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of the vectors nearest to each; those without any stay.

    Tasks add up their own vectors first, and Spark adds up the tasks' sums, so
    the driver receives one number per centroid and component.
    """
    sums = vectors.mapInArrow(_cluster_sums(centroids), "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(len(centroids) * (WIDTH + 1), object)
    for row in sums.collect():
        totals[row.place] = int(row.total)
    totals = totals.reshape(-1, WIDTH + 1)
    filled = totals[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = (totals[filled, :-1] // totals[filled, -1:]).astype(np.int64)
    return moved


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 digests, in that order; all of them if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "embedding").limit(count).collect()
    return scaled(np.array([r.embedding for r in rows]))


def cluster_vectors(embeddings: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster `embeddings` (vec_id, embedding) around `count` centroids, which move `rounds` times.

    Returns vec_id, cluster, distance, the distances' sums over the cluster and
    over everything, and a digest of the cluster's centroid. The table is read
    once for each round and three times more, so pass one that is cheap to read.
    """
    vectors = kept_vectors(embeddings)
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    assigned = assign(vectors, centroids)
    # A sum with a distance missing would be too small, so it is null.
    total = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(total.alias("total")).collect()}
    inertia = None if None in sums.values() else sum(sums.values())
    long = lambda n: None if n is None or n >= 1 << 63 else int(n)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(k, long(n), long(inertia), digests[k]) for k, n in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every vector of the embeddings table."""
    return cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
