import hashlib

import numpy as np
import pytest

from crisisflow.llm.centroids import WIDTH, cluster_vectors, nearest_centroids, vector_clusters


def plain_distances(vectors, centroids):
    return [[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]


@pytest.mark.parametrize("largest", [3, 300, 1 << 30])
def test_progressive_search_equals_plain_search(largest):
    random = np.random.default_rng(1)
    vectors, centroids = random.integers(-largest, largest + 1, (200, WIDTH)), random.integers(-largest, largest + 1, (9, WIDTH))
    centroids[7] = centroids[2]  # a tie, won by the smaller number
    vectors[0] = centroids[7]
    cluster, distance, _ = nearest_centroids(vectors, centroids)
    plain = plain_distances(vectors, centroids)
    assert cluster.tolist() == [d.index(min(d)) for d in plain]
    assert distance.tolist() == [min(d) for d in plain]


def test_centroids_far_away_are_dropped_early():
    random = np.random.default_rng(2)
    centroids = np.repeat(np.arange(20) * 1000, WIDTH).reshape(20, WIDTH)
    vectors = centroids[random.integers(0, 20, 100)] + random.integers(0, 9, (100, WIDTH))
    assert nearest_centroids(vectors, centroids)[2] < 0.25


def plain_clusters(rows, count, rounds):
    """The same clusters, one vector and centroid after another."""
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v is not None and len(v) == WIDTH and all(x is not None and np.isfinite(x) for x in v)]
    starts = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:count]
    centroids = [v for _, v in starts]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in kept]
        for k in set(members):
            own = [v for (_, v), m in zip(kept, members) if m == k]
            centroids[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = lambda k: sum(d for _, m, d in found if k in (m, None))
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted(((i, k, d, total(k), total(None), digest(k)) for i, k, d in found), key=str)


def test_clusters_equal_a_plain_version(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(0, 0.2, WIDTH).astype(np.float32).tolist()) for i in range(120)]
    odd = [(200, None), (201, [0.5]), (202, [None] + [0.1] * 63), (203, [float("nan")] * 64), (204, [float("inf")] * 64),
           (205, []), rows[5], rows[5], (None, rows[7][1]), (206, [5000.0] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(3)
    found = cluster_vectors(table, count=6, rounds=3)
    assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(rows + odd, 6, 3)


def test_distances_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(1, [0.0] * 64), (2, [1e30] * 64)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in cluster_vectors(table, count=1, rounds=0).collect()}
    assert sorted(r.distance is None for r in found.values()) == [False, True]
    assert all(r.inertia is None for r in found.values())


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(table).count() == 0
    assert cluster_vectors(table.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, vector_clusters(spark, f"{data_root}/odd").collect()), key=str) == plain_clusters(rows, 40, 5)
