"""Near-duplicate documents by Order MinHash over five-word shingles.

Each sketch keeps several of a document's least shingles, labelled by their
occurrence, in text order: documents share a sketch only if these shingles are
common and in the same order.  Documents that share a sketch are compared by
aligning their shingles within a band.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from roadflow.llm.components import components
from roadflow.llm.words import mixed, words_of
from roadflow.operators.joins import broadcast_if_small
from roadflow.session import cut_lineage

SHINGLE_WORDS = 5
SKETCHES = 20
KEPT = 3
SIMILARITY = 0.8
HEADS = 8
BUCKET_ROWS = 1_000
_ODD = np.random.default_rng(11).integers(1, 1 << 63, (2, 64), dtype=np.uint64) | np.uint64(1)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of a text's word hashes in text order; repeats differ by their occurrence.

    A text shorter than a shingle has one of all its words, and an empty text none.
    """
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        hashes = mixed(hashes + words[k : k + len(hashes)])
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not fresh.all():
        place = np.arange(len(ranked))
        occurrence = np.empty(len(ranked), np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        hashes = mixed(hashes + occurrence * _ODD[1, 63])
    return hashes


def order_sketches(shingles: np.ndarray, sketches: int = SKETCHES, kept: int = KEPT) -> np.ndarray:
    """One 64-bit sketch for each hash function: its ``kept`` least shingles, hashed in text order."""
    if not len(shingles):
        return shingles
    ranks = (shingles[None, :] ^ _ODD[0, :sketches, None]) * _ODD[1, :sketches, None]
    if len(shingles) > kept:
        least = np.sort(np.argpartition(ranks, kept - 1, axis=1)[:, :kept], axis=1)
    else:
        least = np.broadcast_to(np.arange(len(shingles)), (sketches, len(shingles)))
    out = np.arange(1, sketches + 1, dtype=np.uint64)
    for k in range(least.shape[1]):
        out = mixed(out * _ODD[0, 63] + shingles[least[:, k]])
    return out


_SKETCHED = T.StructType([T.StructField("size", T.LongType()), T.StructField("sketches", T.ArrayType(T.LongType()))])


def _sketch(texts: pa.Array) -> pa.Array:
    """How many shingles each text has, and its sketches."""
    rows, sizes = [], []
    for words in words_of(texts):
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            shingles = labelled_shingles(words.hashes[a:b])
            sizes.append(len(shingles))
            rows.append(order_sketches(shingles).view(np.int64))
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    sketches = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64)))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), sketches], ["size", "sketches"])


def alignment_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles aligned in both texts' order, divided by all shingles of the two; 0 where it must be under SIMILARITY.

    Texts that reach SIMILARITY have few enough unaligned shingles that aligned
    places differ by no more than that number: the band.
    """
    total = len(a) + len(b)
    needed = -(-4 * total // 9)  # the least whole number with aligned / (total - aligned) >= 4 / 5
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(at_a - at_b) <= total - 2 * needed
    at_a, at_b = at_a[band], at_b[band]
    if len(at_a) < needed:
        return 0.0
    follow = at_b[np.argsort(at_a)]
    if (follow[1:] > follow[:-1]).all():
        aligned = len(follow)
    else:
        tails: list[int] = []
        for place in follow.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        aligned = len(tails)
    return aligned / (total - aligned)


@lru_cache(maxsize=16)  # rows arrive in the order of one of their texts
def _shingles_of(text: str) -> np.ndarray:
    return labelled_shingles(next(words_of(pa.array([text]))).hashes)


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left, right)
    return pa.array([alignment_similarity(_shingles_of(a.as_py()), _shingles_of(b.as_py())) for a, b in pairs], pa.float64())


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of text keys that are similar enough.

    The pairs go to the texts where they are few enough to broadcast, and only
    texts that a pair needs are moved to meet the others.
    """
    pairs = cut_lineage(pairs)
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("right")).join(broadcast_if_small(pairs), "b")
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("left"))
    left = left.join(broadcast_if_small(pairs.select("a").distinct()), "a", "left_semi")
    similarity = F.arrow_udf(_similar, T.DoubleType())("left", "right")
    return right.join(left, "a").filter(similarity >= SIMILARITY).select("a", "b")


def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([_shingles_of(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


def possible_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts (key, text, component) of different components, with all that are similar enough.

    Similar texts share four fifths of the shingles of each.  So in any order
    of all shingles, the first one they share is among the first fifth of each
    text, or next to it, and enough others follow it in both.  With rare
    shingles first, few other texts share one there.  Texts of the component that is the most common around a shingle
    are only paired with those of others, and crowded shingles in parts.
    """
    shingled = texts.select("key", "component", F.arrow_udf(_shingles, T.ArrayType(T.LongType()))("text").alias("shingles"))
    rows = shingled.select("key", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    ranked = rows.join(shared, "shingle").groupBy("key", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("ranked"))
    # Shingles of one text only come first; they take up places but can't be shared.
    places = F.expr("size div 5 + 1 - (size - size(ranked))").cast("int")
    first = ranked.withColumn("places", places).filter("places > 0").select(
        "key", "component", "size", F.size("ranked").alias("sharable"),
        F.posexplode(F.slice("ranked", F.lit(1), F.col("places"))["shingle"]).alias("place", "shingle"))
    first = cut_lineage(first.select("key", "component", "size", "shingle", (F.col("sharable") - F.col("place")).alias("rest")))
    buckets = first.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max_by("component", "n").alias("main"), F.count("*").alias("components"),
        F.ceil(F.sum("n") / BUCKET_ROWS).cast("int").alias("parts")).filter("components > 1")
    placed = first.join(buckets, "shingle")
    some = placed.filter("component != main").select(
        "shingle", F.pmod("key", "parts").cast("int").alias("part"), *(F.col(c).alias(f"_{c}") for c in ("key", "component", "size", "rest")))
    every = placed.select("shingle", "key", "component", "size", "rest", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    pairs = some.join(every, ["shingle", "part"]).filter("component != _component AND 9 * least(rest, _rest) >= 4 * (size + _size)")
    return pairs.select(F.greatest("key", "_key").alias("a"), F.least("key", "_key").alias("b")).distinct()


def classes(documents: DataFrame) -> DataFrame:
    """(doc_id, key, class_id) of every document (doc_id, text); documents of one class are linked by similarity.

    ``class_id`` is the least doc_id of the class.  Equal texts are one node
    of the graph.  Texts that share a sketch are compared with the text most
    central among them; those that stay apart from it are compared with the
    next HEADS central ones, and then with the central ones among themselves.
    This compares small groups in full.  Where a larger group is not yet one
    class, all pairs that can be similar by their rare shingles follow.
    Texts without words are only alike if equal.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    sketched = cut_lineage(texts.select("doc_id", "key", F.arrow_udf(_sketch, _SKETCHED)("text").alias("s")).select("doc_id", "key", "s.*"))
    members = sketched.dropDuplicates(["key"]).select("key", "size", F.explode(F.array_distinct("sketches")).alias("sketch"))
    sizes = members.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(members.join(sizes, "sketch"))
    # The text whose sketches are the most common ones is the closest to what the others were copied from.
    central = members.groupBy("key").agg(F.sum("n").alias("common"))
    members = cut_lineage(members.drop("n").join(central, "key"))
    near = cut_lineage(members.select("key").distinct())
    # Texts that share a sketch with none stay where they are.
    compared = cut_lineage(texts.select("key", "text").join(broadcast_if_small(near), "key", "left_semi").dropDuplicates(["key"]))
    rank = F.row_number().over(Window.partitionBy("sketch").orderBy(F.desc("common"), "key"))

    def heads(of: DataFrame, many: int) -> DataFrame:
        return of.withColumn("rank", rank).filter(F.col("rank") <= many).select("sketch", F.col("key").alias("head"), F.col("size").alias("_size"))

    def placed(of: DataFrame) -> DataFrame:
        named = found.withColumnRenamed("node", "key")
        return of.join(named, "key", "left").withColumn("component", F.coalesce("component", "key"))

    links, found, left = None, None, members
    for many in (1, HEADS, None):
        if found is not None:
            first = placed(heads(members, 1).withColumnRenamed("head", "key")).select("sketch", F.col("component").alias("first"))
            left = cut_lineage(placed(left).join(first, "sketch").filter("component != first").select(members.columns))
        those = heads(members, many) if many else heads(left, HEADS)
        pairs = left.join(those, "sketch").filter("key != head AND 9 * least(size, _size) >= 4 * (size + _size)").select(
            F.greatest("head", "key").alias("a"), F.least("head", "key").alias("b"))
        new = _verified(pairs.distinct(), compared)
        links = cut_lineage(new if links is None else links.unionAll(new))
        found = cut_lineage(components(links))

    several = placed(members).groupBy("sketch").agg(F.count("*").alias("n"), F.min("component").alias("one"), F.max("component").alias("other"))
    several = several.filter((F.col("n") > HEADS) & (F.col("one") != F.col("other")))
    unsettled = placed(members.join(several, "sketch", "left_semi").select("key").distinct())
    more = cut_lineage(_verified(possible_pairs(compared.join(unsettled, "key")), compared))
    found = cut_lineage(components(links.unionAll(more)))

    least = sketched.groupBy("key").agg(F.min("doc_id").alias("least"))
    joined = least.join(found.withColumnRenamed("node", "key"), "key")
    named = joined.groupBy("component").agg(F.min("least").alias("class_id"))
    linked = joined.join(named, "component").select("key", "class_id")
    names = least.join(linked, "key", "left").select("key", F.coalesce("class_id", "least").alias("class_id"))
    return sketched.select("doc_id", "key").join(names, "key")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the least doc_id of each class, with all its columns.

    Rows that repeat that doc_id are the same document and stay; so do rows without a doc_id.
    """
    others = classes(documents).filter("doc_id != class_id").select(F.col("doc_id").alias("_other")).distinct()
    return documents.join(others, F.col("doc_id") == F.col("_other"), "left_anti")


def near_duplicate_classes(spark, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id")
