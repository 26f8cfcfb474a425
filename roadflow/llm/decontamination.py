"""Find test items inside documents, also where a few characters differ.

An item within ``e`` edits of a passage, cut into ``e + 1`` pieces, has at least
one piece that the passage holds unchanged.  All pieces are searched at once;
each hit is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_EDITS = 0.05  # of an item's characters
BLOCK_CHARS = 4_000_000
_HITS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()), T.StructField("end", T.LongType()),
]))


def normalized(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def split_pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of about equal length, with their places."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any substring of ``text``, and where that ends (Myers)."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    size = len(item)
    all_ones, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = all_ones, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise = down | ~(diagonal | up) & all_ones
        fall = up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & all_ones, fall << 1 & all_ones
        up = fall | ~(diagonal | rise) & all_ones
        down = rise & diagonal
        best = min(best, (distance, end))
    return best


def matches(text: str | Column, items: list[tuple[int, str]], most_edits: float = MOST_EDITS) -> Column:
    """Array of (item_id, distance, end) for the items that each whole text holds; at most one hit for an item.

    ``end`` counts characters of the normalized text.  Null texts and empty items match nothing.
    """
    wanted = [(i, x) for i, x in ((i, normalized(t or "")) for i, t in items) if x]
    built = []

    def automaton():
        import ahocorasick

        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(wanted):
            for at, piece in split_pieces(item, int(len(item) * most_edits)):
                places.setdefault(piece, []).append((number, at + len(piece)))
        found = ahocorasick.Automaton()
        for piece, uses in places.items():
            found.add_word(piece, uses)
        found.make_automaton()
        return found

    def search(text: str) -> list[dict]:
        hits: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for at, uses in built[0].iter(text):
            for number, piece_end in uses:
                item = wanted[number][1]
                errors = int(len(item) * most_edits)
                start = at + 1 - piece_end - errors
                # Hits of other pieces of the same passage fall on about the same start.
                if hits.get(number, (1, 0))[0] == 0 or tried.get(number, -1 << 60) == start:
                    continue
                tried[number] = start
                start = max(0, start)
                distance, end = best_match(item, text[start : at + 1 - piece_end + len(item) + errors])
                if distance <= errors:
                    hits[number] = min(hits.get(number, (errors + 1, 0)), (distance, start + end))
        return [{"item_id": wanted[n][0], "distance": d, "end": e} for n, (d, e) in sorted(hits.items())]

    def scan(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(automaton())
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int64())]))
        return pa.array([search(normalized(t.as_py() or "")) for t in texts], kind)

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(scan, _HITS)(column) if wanted else F.array().cast(_HITS)


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of bounded size, so that each fits into every task."""
    block, size = [], 0
    for row in benchmark.filter(F.col("item_id").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(row["text"] or "") > block_chars:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
    yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """One row (doc_id, item_id, distance, end) for each test item that a document holds."""
    found = [
        documents.select("doc_id", F.explode(matches("text", block, most_edits)).alias("hit")).select("doc_id", "hit.*")
        for block in item_blocks(benchmark)
    ]
    return reduce(DataFrame.unionAll, found)


def without_leaks(documents: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for block in item_blocks(benchmark):
        documents = documents.filter(F.size(matches("text", block, most_edits)) == 0)
    return documents


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
