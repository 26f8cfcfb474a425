"""Pack tokenised documents into fixed-length sequences, best fit first.

The packing plan is made over the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are.  Every piece then takes
the slot planned for its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from roadflow.llm.token_ids import TextEncoder
from roadflow.session import cut_lineage

CAPACITY = 1024
END_ID = 2
ROWS_PER_RANKING = 500_000
_PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
]))


def pieces(text: str | Column, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """Array of (piece, start, length, ids_crc32): each text's ids and ``end_id``, cut where longer than ``capacity``.

    All pieces but the first are full.  Null texts count as empty, which leaves ``end_id`` alone.
    """
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer)
        for texts in batches:
            rows, counts = [], [0]
            for ids, ends in encoder.encode(texts):
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start = 0
                    for number, stop in enumerate(range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)):
                        rows.append((number, start, stop - start, zlib.crc32(own[start:stop])))
                        start = stop
                    counts.append(len(rows))
            columns = list(zip(*rows)) or [[]] * 4
            fields = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.ListArray.from_arrays(
                pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"]))

    return F.arrow_udf(cut, _PIECES)(F.col(text) if isinstance(text, str) else text)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over length counts.

    Each run (length, first rank, how many, per sequence, first sequence,
    offset) places consecutive ranks of one length: so many of them into each
    of consecutive sequences, from that offset on.  Sequences that are filled
    alike are handled together, so the work depends on the number of lengths
    and not on the number of pieces.
    """
    runs = []
    open_at: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, how many)
    spaces: list[int] = []
    made = 0

    def put(space: int, first: int, many: int) -> None:
        if space and many:
            if space not in open_at:
                open_at[space] = []
                insort(spaces, space)
            open_at[space].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                many = -(-left // (capacity // length))
                put(capacity, made, many)
                made += many
                continue
            space = spaces[at]
            first, many = open_at[space].pop()
            if not open_at[space]:
                del open_at[space], spaces[at]
            each = min(space // length, left)
            filled = min(many, left // each)
            runs.append((length, rank, filled * each, each, first, capacity - space))
            put(space - each * length, first, filled)
            put(space, first + filled, many - filled)
            rank, left = rank + filled * each, left - filled * each
    return runs


def ranked(stored: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Number the pieces of each length from 0 (``_rank``), and count them by length.

    A hot length is ranked in several parts: ranks within a part, plus the
    number of pieces in the parts before it.
    """
    parts = max(16, -(-stored.count() // ROWS_PER_RANKING))
    keyed = stored.withColumn("_part", F.pmod(F.xxhash64(*stored.columns), F.lit(parts)))
    sizes = keyed.groupBy("length", "_part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    sizes = sizes.select("length", "_part", "count", before.alias("_before"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    in_part = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*stored.columns)) - 1
    numbered = keyed.withColumn("_rank", in_part).join(sizes.drop("count"), ["length", "_part"])
    return numbered.withColumn("_rank", F.col("_rank") + F.col("_before")), histogram


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``cut`` (one per piece, with its ``length``) a ``sequence_id`` and ``offset``."""
    stored = cut_lineage(cut)
    pieces_by_rank, histogram = ranked(stored)
    runs = cut.sparkSession.createDataFrame(
        plan(histogram, capacity),
        "_length long, _from long, _many long, _each long, _sequence long, _offset long",
    )
    placed = F.col("_rank") - F.col("_from")
    slot = (F.col("length") == F.col("_length")) & (placed >= 0) & (placed < F.col("_many"))
    # The plan has at most a few runs for each pair of lengths, whatever the number of documents.
    return pieces_by_rank.join(F.broadcast(runs), slot).select(
        *stored.columns,
        (F.col("_sequence") + F.floor(placed / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + placed % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_texts(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack all pieces; other columns are ignored."""
    cut = documents.select("doc_id", F.explode(pieces("text", tokenizer, capacity)).alias("p"))
    return pack(cut.select("doc_id", "p.*"), capacity)


def pack_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece with its place."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
