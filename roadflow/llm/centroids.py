"""Exact k-means over integer vectors held as codes of distinct subvectors.

The dimensions are cut into blocks.  Within a chunk of vectors each distinct
subvector of a block is stored once, and a vector is its codes: nothing is
lost.  A round computes the squared distance of every distinct subvector to
every centroid once, and a vector's distance is the sum over its codes.
Chunks are bounded in size and never meet, so only sums per cluster are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.session import cut_lineage

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
BLOCK = 2
CHUNK_ROWS = 1 << 16
LARGEST = float(1 << 27)
"""Greatest size of a scaled component: with 64 of them, every squared distance fits 64 bits."""


def whole_components(embedding: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null for vectors of another size or with null or non-finite components.

    Components whose scaled size exceeds LARGEST count as LARGEST.
    """
    usable = (F.size(embedding) == dimensions) & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    limit = F.lit(LARGEST)
    whole = F.transform(embedding, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))))
    return F.when(usable, whole)


class Chunk:
    """Vectors as codes (blocks x vectors) into the distinct subvectors of each block."""

    def __init__(self, codes: np.ndarray, subvectors: list[np.ndarray]):
        self.codes, self.subvectors = codes, subvectors

    @classmethod
    def of(cls, vectors: np.ndarray, block: int = BLOCK) -> Chunk:
        coded = [np.unique(vectors[:, k : k + block], axis=0, return_inverse=True) for k in range(0, vectors.shape[1], block)]
        return cls(np.array([c.ravel() for _, c in coded], np.int32), [s for s, _ in coded])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (ties: the first) and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        at = 0
        for codes, subvectors in zip(self.codes, self.subvectors):
            width = subvectors.shape[1]
            total += ((subvectors[:, None, :] - centroids[None, :, at : at + width]) ** 2).sum(axis=2)[codes]
            at += width
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Componentwise sums of each cluster's vectors, from how often each subvector occurs in it."""
        parts = []
        for codes, subvectors in zip(self.codes, self.subvectors):
            uses = np.bincount(cluster * len(subvectors) + codes, minlength=clusters * len(subvectors))
            parts.append(uses.reshape(clusters, -1) @ subvectors)
        return np.concatenate(parts, axis=1)


def encoded(vectors: DataFrame, id_column: str, block: int = BLOCK) -> DataFrame:
    """Chunks of up to about CHUNK_ROWS rows of ``vectors`` (id, components): ids, codes, and the subvectors block by block."""
    id_type = vectors.schema[id_column].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            ids = pa.concat_arrays([b.column(0) for b in held])
            values = np.concatenate([b.column(1).flatten().to_numpy() for b in held]).reshape(len(ids), -1)
            made = Chunk.of(values, block)
            arrays = [ids, pa.array(made.codes.ravel()), pa.array([len(s) for s in made.subvectors], pa.int32()),
                      pa.array(np.concatenate([s.ravel() for s in made.subvectors]))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in arrays]
            return pa.RecordBatch.from_arrays(lists, ["ids", "codes", "sizes", "subvectors"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                yield chunk()
                held.clear()
        if held:
            yield chunk()

    schema = T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("codes", T.ArrayType(T.IntegerType())),
        T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("subvectors", T.ArrayType(T.LongType()))])
    return vectors.select(id_column, "components").mapInArrow(encode, schema)


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int, block: int) -> Iterator[tuple[pa.Array, Chunk]]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, codes, sizes, values = (batch.column(k)[row].values for k in range(4))
            subvectors, at = [], 0
            flat = values.to_numpy()
            for k, size in enumerate(sizes.to_pylist()):
                width = min(block, dimensions - k * block)
                subvectors.append(flat[at : at + size * width].reshape(size, width))
                at += size * width
            yield ids, Chunk(codes.to_numpy().reshape(len(subvectors), -1), subvectors)


def assigned(chunks: DataFrame, id_column: str, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """(id, cluster, distance) of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches, centroids.shape[1], block):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], [id_column, "cluster", "distance"])

    id_type = chunks.schema["ids"].dataType.elementType
    return chunks.mapInArrow(assign, T.StructType([
        T.StructField(id_column, id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]))


def moved(chunks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """The centroids after one round: floor(sum / count) of the vectors nearest to each; empty ones stay."""
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, many = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for _, chunk in _chunks(batches, dimensions, block):
            cluster, _ = chunk.nearest(centroids)
            sums += chunk.sums(cluster, clusters)
            many += np.bincount(cluster, minlength=clusters)
        place = np.arange(clusters * dimensions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(sums.ravel()), pa.array(many[place // dimensions])], ["place", "total", "many"])

    partial = chunks.mapInArrow(add, "place long, total long, many long")
    after = centroids.copy()
    for row in partial.groupBy("place").agg(F.sum("total").alias("total"), F.sum("many").alias("many")).collect():
        if row["many"]:
            after[row["place"] // dimensions, row["place"] % dimensions] = row["total"] // row["many"]
    return after


def cluster(
    vectors: DataFrame, id_column: str, embedding: str, clusters: int = CLUSTERS, rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS, scale: int = SCALE, block: int = BLOCK,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the usable ``vectors``: (id, cluster, distance) of each, and the final centroids.

    The first centroids are the vectors whose ids have the least hashes.  With
    fewer vectors than ``clusters`` each starts a cluster; without any, the result
    is empty.  Rows that repeat an id count each.
    """
    whole = vectors.select(id_column, whole_components(F.col(embedding), dimensions, scale).alias("components"))
    kept = whole.filter("components IS NOT NULL")
    order = F.sha2(F.concat(F.lit("1:"), F.col(id_column).cast("string")), 256)
    first = kept.orderBy(F.asc_nulls_last(order), "components").limit(clusters).collect()
    centroids = np.array([r["components"] for r in first], np.int64).reshape(len(first), dimensions)
    chunks = cut_lineage(encoded(kept, id_column, block))
    if len(first):
        for _ in range(rounds):
            centroids = moved(chunks, centroids, block)
    return assigned(chunks, id_column, centroids, block), centroids


def centroid_clusters(spark, folder: str) -> DataFrame:
    """Cluster all embeddings: each vector's cluster and distance, with the cluster's inertia and centroid digest."""
    found, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    found = cut_lineage(found)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
