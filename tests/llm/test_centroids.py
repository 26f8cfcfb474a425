"""Clusters over coded subvectors equal plain exact k-means."""

import hashlib
import math
import random

import numpy as np

from roadflow.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"  # with names of the result


def plain(vectors, clusters, rounds):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
              if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    values = np.array([v for _, v in usable])
    order = sorted(range(len(usable)), key=lambda k: (hashlib.sha256(f"1:{usable[k][0]}".encode()).hexdigest(), usable[k][1]))
    middle = values[order[:clusters]]
    for _ in range(rounds + 1):
        distances = ((values[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest, last = distances.argmin(axis=1), middle
        middle = np.array([values[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else middle[k]
                           for k in range(len(middle))])
    return sorted((i, int(k), int(d)) for (i, _), k, d in zip(usable, nearest, distances.min(axis=1))), last


def test_clusters_match_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 50)
    rng = random.Random(4)
    rows = [(i, [np.float32(rng.choice([-0.5, 0.25, 1.0]) + rng.random() / 8).item() for _ in range(4)]) for i in range(400)]
    rows += [(k, [0.1, 0.2, 0.3, 0.4]) for k in range(400, 700)]  # copies of one vector
    rows += [(700, None), (701, []), (702, [0.1] * 3), (703, [0.1, None, 0.1, 0.1]), (704, [float("nan")] * 4), (705, [float("-inf")] * 4)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    for block in (1, 2, 3):
        found, middle = centroids.cluster(frame, "vec_id", "embedding", clusters=7, rounds=3, dimensions=4, block=block)
        expected, centres = plain(rows, 7, 3)
        assert sorted(map(tuple, found.collect())) == expected and (middle == centres).all()


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], "x", 1), (2, [0.0, 1.0], "x", 1)], SCHEMA)
    found, middle = centroids.cluster(two, "vec_id", "embedding", dimensions=2)
    assert {r["distance"] for r in found.collect()} == {0} and len(middle) == 2
    found, middle = centroids.cluster(two.limit(0), "vec_id", "embedding", dimensions=2)
    assert found.count() == 0 and len(middle) == 0
    far = spark.createDataFrame([(1, [3e38, -3e38], "x", 1)], SCHEMA)
    assert centroids.cluster(far, "vec_id", "embedding", dimensions=2)[1].tolist() == [[1 << 27, -(1 << 27)]]
