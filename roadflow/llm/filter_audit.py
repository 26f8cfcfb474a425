"""How filters interact: what each removes in every order, kept up to date while documents arrive.

Files are read as micro-batches.  Each text keeps the least document id seen so
far in keyed state; that document is the original and all others with its text
are copies.  When a smaller id arrives, the counts of the former original are
taken back and it is counted as a copy.  Documents are only counted by part,
failed filters and labels, and any order of the filters follows from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.llm.words import text_slices
from roadflow.session import new_scratch
from roadflow.streaming.live import read_message_stream

FILTERS = "ABCDE"
COPY = 16  # the bit of filter E
BATCHES = 8
TEXTS_PER_GROUP = 5_000
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_SIGN = np.array([chr(b) in "#$%&*|" for b in range(256)])
_CLASS = ["part", "failed", "quality", "toxic"]
_COUNTS = "part string, failed int, quality int, toxic int, n long"
TEXTS_IN_MEMORY = 20_000_000
"""Up to so many texts (about 2 GB over all executors), the state is held in memory; more are held on disk."""
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each micro-batch stores its changes, not a whole copy of the state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


@F.arrow_udf(T.IntegerType())
def failed_filters(texts: pa.Array) -> pa.Array:
    """Bits of the filters that a text fails by itself: A too short, B repetitive, C loud, D holds signs.  Null texts are empty."""
    found = []
    for _, data, ends in text_slices(texts):
        def total(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

        inside = ~_SPACE[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        cuts = ends[:-1][ends[:-1] < len(data)]
        starts[cuts] = inside[cuts]
        words = total(starts)
        letters = data[inside]  # the words alone, one after another
        places = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
        names = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(letters)])
        coded = names.dictionary_encode()
        text = np.repeat(np.arange(len(words)), words)
        different = np.unique(text * max(len(coded.dictionary), 1) + coded.indices.to_numpy())
        distinct = np.bincount(different // max(len(coded.dictionary), 1), minlength=len(words))
        capitals, signs = total((data >= 65) & (data <= 90)), total(_SIGN[data])
        characters = total((data & 0xC0) != 0x80)
        found.append(
            (words < LEAST_WORDS) | (100 * distinct < LEAST_DISTINCT_PERCENT * words) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2 | (signs > 0) << 3)
    return pa.array(np.concatenate(found) if found else [], pa.int32())


def _combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count equal rows, and those with a smaller id for their text in the same frame, which are copies for certain."""
    for rows in frames:
        known = rows["doc_id"].notna()
        least = rows.groupby("text_key")["doc_id"].transform("min")
        # Rows without an id are neither originals nor copies.
        rows["kind"] = np.where(~known, "other", np.where(rows["doc_id"] == least, "first", "copy"))
        rows["doc_id"] = rows["doc_id"].where(rows["kind"] == "first", 0).astype("int64")
        yield rows.groupby(["text_key", "kind", "doc_id", *_CLASS], as_index=False).size().rename(columns={"size": "n"})


def _retract(_, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counts that new rows of some texts cause; the state holds each text's original with its counts."""
    row = ["text_key", "doc_id", *_CLASS]
    originals = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else pd.DataFrame(columns=[*row, "n"])
    changes = []

    def count(rows: pd.DataFrame, sign: int = 1, copy: bool = False) -> None:
        changes.append(rows[[*_CLASS, "n"]].assign(n=rows["n"] * sign, failed=rows["failed"] | COPY if copy else rows["failed"]))

    for rows in frames:
        count(rows[rows["kind"] == "other"])
        count(rows[rows["kind"] == "copy"], copy=True)
        fresh = rows[rows["kind"] == "first"]
        if fresh.empty:
            continue
        together = pd.concat([originals.assign(fresh=False), fresh[[*row, "n"]].assign(fresh=True)]) if len(originals) else fresh.assign(fresh=True)
        least = together["doc_id"] == together.groupby("text_key")["doc_id"].transform("min")
        count(together[least & together["fresh"]])
        count(together[~least & together["fresh"]], copy=True)
        replaced = together[~least & ~together["fresh"]]
        count(replaced, sign=-1)
        count(replaced, copy=True)
        originals = together[least].groupby(row, as_index=False)["n"].sum()
    if len(originals):
        table = pa.Table.from_pandas(originals, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
    yield pd.concat(changes).groupby(_CLASS, as_index=False)["n"].sum()


def start_audit(documents: DataFrame, labels: DataFrame, counts_folder: str, checkpoint: str, groups: int = 64, on_disk: bool = True) -> StreamingQuery:
    """Process the new files of the stream ``documents`` (doc_id, text, lang) and stop.

    Each micro-batch writes its changes of the counts to a folder of its own
    under ``counts_folder``, so a repeated batch replaces them.  Started again
    with the same ``checkpoint``, only files that arrived since are read.
    Texts are kept in so many ``groups`` by hash, which must not change for a
    checkpoint; a group is held in memory while its texts are compared.  Neither
    must ``on_disk``, which keeps the state in RocksDB, at some MB for each shuffle partition.
    """
    spark = documents.sparkSession
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")))
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.md5(text).alias("text_key"), failed_filters(text).alias("failed"))
    labelled = judged.join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"])
    combined = labelled.select("text_key", "doc_id", *_CLASS).mapInPandas(
        _combine, f"text_key string, kind string, doc_id long, {_COUNTS}")
    grouped = combined.withColumn("text_group", F.pmod(F.xxhash64("text_key"), F.lit(groups)))
    changes = grouped.groupBy("text_group").applyInPandasWithState(
        _retract, _COUNTS, "originals binary", "append", "NoTimeout")

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy(*_CLASS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{counts_folder}/batch={number}")

    settings = _STATE_ON_DISK if on_disk else {}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return changes.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def steps_of_orders():
    """(filter_order, step, filter, failed, kept, removed, redundant, only) for each order, step and set of failed filters."""
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, number in enumerate(order, 1):
            own = 1 << number
            for failed in range(1 << len(FILTERS)):
                yield (
                    "".join(FILTERS[k] for k in order), step, FILTERS[number], failed, not failed & (earlier | own),
                    bool(failed & own) and not failed & earlier, bool(failed & own and failed & earlier), failed == own)
            earlier |= own


def report(counts: DataFrame) -> DataFrame:
    """What every filter removes at each step of each order, from documents counted by ``failed`` filters and labels."""
    steps = counts.sparkSession.createDataFrame(
        list(steps_of_orders()),
        "filter_order string, step int, filter string, failed int, _kept boolean, _removed boolean, _redundant boolean, _only boolean")

    def total(name: str, which: str) -> F.Column:
        return F.sum(F.when(F.expr(which), F.col("n")).otherwise(0)).alias(name)

    # Constant size: 120 orders, 5 steps and 32 sets of failed filters.
    rows = counts.join(F.broadcast(steps), "failed").groupBy("part", "filter_order", "step", "filter").agg(
        total("kept", "_kept"), total("removed", "_removed"), total("redundant", "_redundant"), total("unique_fails", "_only"),
        total("good_lost", "_removed AND quality = 1"), total("toxic_lost", "_removed AND toxic = 1"))
    shares = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shares, ["part", "filter"])


def filter_interactions(spark, folder: str, batches: int = BATCHES) -> DataFrame:
    """Audit the five filters over all documents, read in about ``batches`` micro-batches of whole files."""
    path = f"{folder}/documents.parquet"
    stored = spark.read.parquet(path)
    files, texts = len(stored.inputFiles()), stored.count()
    documents = read_message_stream(spark, path, max(1, -(-files // batches)))
    scratch = new_scratch(spark)
    query = start_audit(
        documents, spark.read.parquet(f"{folder}/labels.parquet"), f"{scratch}/counts", f"{scratch}/progress",
        groups=1 + texts // TEXTS_PER_GROUP, on_disk=texts > TEXTS_IN_MEMORY)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    counts = spark.read.schema(_COUNTS).parquet(f"{scratch}/counts").groupBy(*_CLASS).agg(F.sum("n").alias("n"))
    return report(counts).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
