"""Pack tokenised documents into sequences without padding, by minimum bin slack.

Every sequence is planned over the histogram of piece lengths: subset sums,
held as the bits of one integer, show which lengths together with the longest
one left come closest to a full sequence.  The same choice then serves as many
sequences as the counts allow, so planning takes as long for any number of documents.

Sequences that can't be filled exactly come last and are laid end to end, so
that a piece is cut only where one of them ends.  What remains at the very end
goes into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.packing import pieces, ranked
from roadflow.llm.token_ids import TextEncoder
from roadflow.session import cut_lineage

CAPACITY = 2048
END_ID = 1


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest of ``counts`` among them.

    Lengths are added from the longest down until some sum is exact, so equally
    good choices prefer long pieces and leave the short ones for later gaps.
    """
    longest = max(counts)
    space = capacity - longest
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), space // length)
        many = 1
        while left and not reachable >> space:
            many = min(many, left)
            steps.append((length, many, reachable))
            reachable |= (reachable << length * many) & ((2 << space) - 1)
            left, many = left - many, 2 * many
    total = reachable.bit_length() - 1
    chosen = {longest: 1}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + many
            total -= length * many
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places of all pieces on one line of tokens without gaps, which is cut every ``capacity`` tokens.

    Each run (length, first rank, how many, per choice, place, step) holds
    consecutive ranks of one length: so many of them side by side from that
    place on, and the next ones a step further.  Each choice uses up the
    supply of one length for such choices, which bounds their number.
    """
    left = dict(counts)
    exact, others = [], []
    while left:
        chosen = closest_fill(left, capacity)
        times = min(left[length] // many for length, many in chosen.items())
        step = sum(length * many for length, many in chosen.items())
        (exact if step == capacity else others).append((chosen, times, step))
        for length, many in chosen.items():
            left[length] -= many * times
            if not left[length]:
                del left[length]
    runs, used, place = [], dict.fromkeys(counts, 0), 0
    for chosen, times, step in exact + others:
        at = place
        for length, many in chosen.items():
            runs.append((length, used[length], many * times, many, at, step))
            used[length] += many * times
            at += length * many
        place += times * step
    return runs


def last_borders(total: int, capacity: int) -> list[int]:
    """Where the sequences after the last full one start: their lengths are the powers of two in the remainder."""
    borders = [total - total % capacity]
    for bit in range(capacity.bit_length(), -1, -1):
        if (total % capacity) >> bit & 1:
            borders.append(borders[-1] + (1 << bit))
    return borders[:-1]


def _range_digests(tokenizer: str, end_id: int):
    """CRC-32 of ranges (start, length) of a text's ids."""
    def digests(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        encoder, rows = TextEncoder(tokenizer), []
        for ids, ends in encoder.encode(texts):
            for a, b in zip(ends[:-1], ends[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                wanted = ranges[len(rows)].as_py()
                rows.append([r | {"ids_crc32": zlib.crc32(own[r["start"] : r["start"] + r["length"]])} for r in wanted])
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32")])))

    fields = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")])
    return F.arrow_udf(digests, T.ArrayType(fields))


def pack_texts(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text), each closed by ``end_id``, and pack them without padding.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id
    and offset.  Null texts count as empty; other columns are ignored; repeated rows are packed each.
    """
    texts = documents.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    cut = texts.select("doc_id", "text_key", pieces("text", tokenizer, capacity, end_id).alias("p"))
    tokens = F.element_at("p", -1)["start"] + F.element_at("p", -1)["length"]
    stored = cut_lineage(cut.select("doc_id", "text_key", tokens.alias("doc_tokens"), F.inline("p")).drop("piece"))
    numbered, histogram = ranked(stored)
    runs = documents.sparkSession.createDataFrame(
        plan(histogram, capacity), "_length long, _from long, _many long, _each long, _place long, _step long")
    taken = F.col("_rank") - F.col("_from")
    slot = (F.col("length") == F.col("_length")) & (taken >= 0) & (taken < F.col("_many"))
    place = F.col("_place") + F.floor(taken / F.col("_each")) * F.col("_step") + taken % F.col("_each") * F.col("length")
    # The plan depends on the different lengths, of which there are at most `capacity`.
    placed = numbered.join(F.broadcast(runs), slot).select(*stored.columns, place.alias("place"))

    total = sum(length * many for length, many in histogram.items())
    last = F.array(*map(F.lit, last_borders(total, capacity))).cast("array<long>")
    end = F.col("place") + F.col("length")
    next_full = (F.floor(F.col("place") / capacity) + 1) * capacity
    inside = F.filter(F.array_union(F.array(next_full), last), lambda b: (b > F.col("place")) & (b < end))
    starts = F.array_sort(F.concat(F.array("place"), inside))
    parts = placed.withColumn("whole", F.size(inside) == 0).select(
        "*", end.alias("end"), F.posexplode(starts).alias("n", "from"), starts.alias("starts"))
    to = F.coalesce(F.get("starts", F.col("n") + 1), F.col("end"))
    border = F.coalesce(F.array_max(F.filter(last, lambda b: b <= F.col("from"))), F.lit(0))
    full = F.floor(F.col("from") / capacity)
    in_last = F.size(F.filter(last, lambda b: b <= F.col("from")))
    located = cut_lineage(parts.select(
        "doc_id", "text_key", (F.col("start") + F.col("from") - F.col("place")).alias("start"), (to - F.col("from")).alias("length"),
        F.when(F.col("whole"), F.col("ids_crc32")).alias("ids_crc32"), "doc_tokens",
        (full + F.greatest(in_last - 1, F.lit(0))).alias("sequence_id"),
        (F.col("from") - F.greatest(border, full * capacity)).alias("offset")))

    # Only texts with a piece that was cut are tokenised again, each of them once.
    unknown = located.filter("ids_crc32 IS NULL").drop("ids_crc32")
    # Stored, so that Spark knows their size and moves the texts only where the ranges are too many to broadcast.
    ranges = cut_lineage(unknown.groupBy("text_key").agg(F.collect_set(F.struct("start", "length")).alias("ranges")))
    again = texts.join(ranges, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("ranges").alias("ranges"))
    known = again.select("text_key", F.inline(_range_digests(tokenizer, end_id)("text", "ranges")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return located.filter("ids_crc32 IS NOT NULL").select(columns).unionByName(
        unknown.join(known, ["text_key", "start", "length"]).select(columns))


def pack_without_padding(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with its place."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
