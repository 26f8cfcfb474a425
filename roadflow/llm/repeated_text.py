"""Remove every byte of a corpus that lies in a 200-byte string occurring twice or more.

Suffixes are compared only where they can matter.  Every window of 200 bytes
has an anchor, the least 8-byte hash among its first bytes, so equal windows
have the same anchor at the same place.  Anchors are grouped by the text that
all their windows share; a group of one holds no repeat, and where the whole
surroundings are equal all windows repeat.  The suffixes of the remaining,
partly equal surroundings are sorted, and neighbours that share 200 bytes
mark the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from roadflow.llm.suffix_groups import common_prefixes, suffix_array
from roadflow.llm.words import SLICE_BYTES, mixed, prefix_hashes, span_hashes, text_slices
from roadflow.session import cut_lineage

LENGTH = 200
LEADING = 100  # an anchor lies in the first so many bytes of its windows
SHARED = LENGTH - LEADING + 1  # bytes from the anchor on that all its windows hold
GROUP_PARTS = 2_000
_PLACE_BITS = np.uint64((1 << 26) - 1)
_ANCHORS = "doc_id long, first int, last int, anchor int, shared long, around long"
_RANGES = "doc_id long, start int, end int, left_over long"


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...] | None:
    """(text, first window, last window, anchor, shared hash, surroundings' hash) of all anchors in a slice of texts."""
    if len(data) < LENGTH:
        return None
    grams = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)).tobytes(), 0, (1,))
    least = mixed(grams) & ~_PLACE_BITS | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width * 2 <= LEADING:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LEADING - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    owner = (least & _PLACE_BITS).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(owner)]
    start = np.flatnonzero(np.arange(len(owner)) + LENGTH <= ends[text + 1])
    if not len(start):
        return None
    owner, text = owner[start], text[start]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])]))
    first, last, anchor, text = start[new], start[np.append(new[1:], len(start)) - 1], owner[new], text[new]
    sums = prefix_hashes(data)
    around = mixed(span_hashes(sums, first, last + LENGTH) + (anchor - first).astype(np.uint64))
    base = ends[text]
    return text, first - base, last - base, anchor - base, span_hashes(sums, anchor, anchor + SHARED), around


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts; a text longer than a slice goes in blocks, each with the windows that start in it."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, ends in text_slices(batch.column(1)):
            for start in range(0, max(1, len(data) - LENGTH + 1), SLICE_BYTES):
                block = data[start : start + SLICE_BYTES + LENGTH - 1]
                if found := anchors(block, ends if len(block) == len(data) else np.array([0, len(block)])):
                    text, first, last, anchor, shared, around = found
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[row + text], pa.int64()), *(pa.array(x + start, pa.int32()) for x in (first, last, anchor)),
                        pa.array(shared.view(np.int64)), pa.array(around.view(np.int64)),
                    ], ["doc_id", "first", "last", "anchor", "shared", "around"])


def repeated_windows(parts: list[tuple[bytes, int]]) -> list[np.ndarray]:
    """For each of several texts with a common anchor, whether each of its windows also lies in another text.

    The part around the anchor that all texts share becomes one symbol, and
    what no two texts share is left off, so the sorted text is short.
    """
    lefts = [text[:at][::-1] for text, at in parts]
    rights = [text[at + SHARED :] for text, at in parts]
    kept = []
    for sides in (lefts, rights):
        common = len(commonprefix([min(sides), max(sides)]))
        longest = [common] * len(sides)
        order = sorted(range(len(sides)), key=sides.__getitem__)
        for a, b in zip(order, order[1:]):
            same = len(commonprefix([sides[a], sides[b]]))
            longest[a], longest[b] = max(longest[a], same), max(longest[b], same)
        kept.append((common, longest))
    (left_common, left_most), (right_common, right_most) = kept
    core = left_common + SHARED + right_common
    symbols: list[int] = []
    cores = []
    for n, (left, right) in enumerate(zip(lefts, rights)):
        symbols += [b + 2 for b in reversed(left[left_common : left_most[n]])]
        cores.append(len(symbols))
        symbols.append(1)
        symbols += [b + 2 for b in right[right_common : right_most[n]]]
        symbols.append(300 + n)
    symbols.append(0)
    order = suffix_array(symbols)
    prefixes = common_prefixes(symbols, order)
    best = prefixes[:]
    for a, b in zip(order, order[1:]):
        best[a] = max(best[a], prefixes[b])
    repeated = []
    for n, (text, at) in enumerate(parts):
        windows = np.zeros(len(text) - LENGTH + 1, bool)
        core_start = at - left_common
        here = cores[n]
        # From inside the core on, texts match to the core's end and as far as the suffixes at the core do.
        inside = np.arange(max(core_start, 0), len(windows))
        windows[inside] = core - (inside - core_start) + best[here] - 1 >= LENGTH
        for back in range(1, left_most[n] - left_common + 1):
            start = core_start - back
            if start < len(windows) and best[here - back] > back:
                windows[start] = best[here - back] - 1 + core >= LENGTH
        repeated.append(windows)
    return repeated


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group to repeated ranges; the windows of a group in several parts also go on as hashes."""
    out: list[tuple] = []

    def finish(group: list[dict]) -> None:
        several = group[0]["parts"] > 1
        found = repeated_windows([(r["text"], r["anchor"]) for r in group]) if len(group) > 1 else None
        for n, row in enumerate(group):
            windows = found[n] if found else np.zeros(len(row["text"]) - LENGTH + 1, bool)
            if row["copies"] == 1:
                out.extend((row["doc_id"], row["first"] + a, row["first"] + b - 1 + LENGTH, None) for a, b in _runs(windows))
            if several:
                for s in range(len(windows)):
                    digest = hashlib.blake2b(row["text"][s : s + LENGTH], digest_size=8).digest()
                    out.append((row["doc_id"], row["first"] + s, row["first"] + s + LENGTH, int.from_bytes(digest, "little", signed=True)))

    def batch_of() -> pa.RecordBatch:
        columns = list(zip(*out))
        out.clear()
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "end", "left_over"])

    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if group and (row["shared"], row["part"]) != (group[0]["shared"], group[0]["part"]):
                finish(group)
                group = []
            group.append(row)
        if len(out) > 50_000:
            yield batch_of()
    if group:
        finish(group)
    if out:
        yield batch_of()


_CUTS = T.ArrayType(T.StructType([
    T.StructField("first", T.IntegerType()), T.StructField("anchor", T.IntegerType()), T.StructField("shared", T.LongType()),
    T.StructField("part", T.IntegerType()), T.StructField("parts", T.IntegerType()), T.StructField("copies", T.IntegerType()),
    T.StructField("text", T.BinaryType()),
]))


def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([
        ("first", pa.int32()), ("anchor", pa.int32()), ("shared", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()),
        ("copies", pa.int32()), ("text", pa.binary())]))
    rows = []
    for text, wanted in zip(texts, places):
        data = (text.as_py() or "").encode()
        rows.append([
            {"first": p["first"], "anchor": p["anchor"] - p["first"], "shared": p["shared"], "part": p["part"], "parts": p["parts"],
             "copies": p["copies"], "text": data[p["first"] : p["last"] + LENGTH]} for p in wanted.as_py()])
    return pa.array(rows, kind)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end) byte ranges that hold all repeated windows of documents (doc_id, text); ranges may overlap.

    doc_id must be unique and not null; null texts are empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    group, same = Window.partitionBy("shared"), Window.partitionBy("shared", "around")
    rows = texts.mapInArrow(_anchor_rows, _ANCHORS).select(
        "*", F.count("*").over(group).alias("n"), F.count("*").over(same).alias("copies"),
        F.row_number().over(same.orderBy("doc_id", "first")).alias("copy"),
        (F.min("around").over(group) != F.max("around").over(group)).alias("differ"))
    rows = cut_lineage(rows.filter("n > 1"))
    equal = rows.filter("copies > 1").select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    # One of each surroundings is enough; a large group is compared in parts.
    unlike = rows.filter("differ AND copy = 1")
    sizes = unlike.groupBy("shared").agg(F.ceil(F.count("*") / GROUP_PARTS).cast("int").alias("parts"))
    unlike = unlike.join(sizes, "shared").withColumn("part", F.pmod("around", F.col("parts")).cast("int"))
    place = F.struct("first", "last", "anchor", "shared", "part", "parts", F.least("copies", F.lit(2)).cast("int").alias("copies"))
    places = unlike.groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    cuts = texts.join(places, "doc_id").select("doc_id", F.explode(F.arrow_udf(_cut, _CUTS)("text", "places")).alias("cut"))
    cuts = cuts.select("doc_id", "cut.*").repartition("shared", "part").sortWithinPartitions("shared", "part")
    found = cut_lineage(cuts.mapInArrow(_compare, _RANGES))
    across = found.filter("left_over IS NOT NULL")
    again = across.groupBy("left_over").agg(F.count("*").alias("n")).filter("n > 1").select("left_over")
    columns = ["doc_id", "start", "end"]
    return equal.unionAll(found.filter("left_over IS NULL").select(columns)).unionAll(across.join(again, "left_over", "left_semi").select(columns))


_RESULT = T.StructType([
    T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
    T.StructField("kept", T.BinaryType()),
])


def _remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts, ranges):
        data, kept, at, runs, removed = (text.as_py() or "").encode(), [], 0, 0, 0
        for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
            if span[0] > at or not runs:
                kept.append(data[at : span[0]])
                at, runs = span[0], runs + 1
            removed += max(0, span[1] - at)
            at = max(at, span[1])
        kept.append(data[at:])
        rows.append((len(data), removed, runs, b"".join(kept)))
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every document (doc_id, text)."""
    spans = repeated_ranges(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(spans, "doc_id", "left").select("doc_id", F.arrow_udf(_remove, _RESULT)("text", "spans").alias("r")).select("doc_id", "r.*")


def repeated_passages(spark, folder: str) -> DataFrame:
    """How much of every document repeats, and the digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
