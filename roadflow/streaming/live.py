"""Structured Streaming jobs over live per-slot readings.

A slot is (site, detector, interval_start).  Its current message is the one
received last, ties to the larger message_id.  Each micro-batch is reduced to
one row per slot and merged with the stored rows of the days it touches, in
tables partitioned by the slot's day.  The stored rows are the only state, so
it grows no faster than the tables, messages may come in any order, and a
replayed batch writes the same rows again.

A message is on time when it arrives at most 2 h 15 min after its slot starts
(the slot's 15 minutes plus 2 hours); later ones are quarantined and left out of
the live aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from roadflow import schema as S
from roadflow.functions.regions import region_key
from roadflow.functions.slots import clamp, congestion_flag, congestion_level
from roadflow.plans.store import TableStore
from roadflow.session import cut_lineage, drop_scratch, new_scratch

SLOT = ["site", "detector", "interval_start"]
ALLOWED_DELAY_MINUTES = 135
CLOSING_MINUTES = 5  # after its end, a clock hour's last prompt messages are in

SLOT_READINGS = "live_slot_readings"
ON_TIME_SLOTS = "live_on_time_slots"
REGION_HOURLY = "live_region_hourly"
ALERTS = "live_congestion_alerts"
LAST_SEEN = "live_detector_last_seen"
LATE = "live_late_messages"
ON_TIME_HISTORY = "live_on_time_history"
HOUR_REVISIONS = "live_region_hour_revisions"


def read_message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Live messages as a stream from Parquet files under ``path`` (a folder or a glob).

    A path naming one file is turned into a glob matching just that file, since
    the file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if path.endswith(".parquet"):
        source = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def on_time(minutes: int = ALLOWED_DELAY_MINUTES) -> Column:
    """True when a message arrived at most ``minutes`` after its slot started."""
    return F.col("received_at") <= F.col("interval_start") + F.expr(f"INTERVAL {minutes} MINUTES")


def hour_start(time: str) -> Column:
    """Start of the clock hour, on the wall clock: no time zone's missing hour shifts it."""
    return F.col(time) - F.make_dt_interval(mins=F.minute(time), secs=F.second(time))


def _day() -> Column:
    return F.to_date("interval_start").alias("day")


def merge_into_days(store: TableStore, name: str, updates: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> list:
    """Merge ``updates`` (with a ``day`` column) into the day-partitioned table ``name``; returns the days touched.

    ``fold`` reduces stored and new rows together to one row per key.
    """
    scratch = new_scratch(store.spark)
    try:
        new = cut_lineage(fold(updates), scratch)
        days = [r[0] for r in new.select("day").distinct().collect()]
        if days:
            existing = store.read_or_none(name)
            if existing is not None:
                new = fold(existing.filter(F.col("day").isin(days)).unionByName(new))
            # Stored before writing: the write replaces partitions that this frame reads.
            store.replace_partitions(name, cut_lineage(new, scratch), "day", days)
        return days
    finally:
        drop_scratch(store.spark, scratch)


def _start(df: DataFrame, batch_fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Latest reading per slot ---------------------------------------------------------------

def _latest(rows: DataFrame, columns: Sequence[str], *more: Column) -> DataFrame:
    """Per slot, ``columns`` of the message received last."""
    current = F.max(F.struct("received_at", "message_id", *columns)).alias("cur")
    return rows.groupBy(*SLOT, "day").agg(current, *more).select(*SLOT, "day", "cur.*", *(["ids"] if more else []))


def start_slot_readings(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``live_slot_readings``: the current reading of every slot seen, with the ids of its messages."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(
            *SLOT, "message_id", "received_at", F.col("volume").alias("raw_volume"), F.array("message_id").alias("ids"), _day()
        )
        ids = F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
        merge_into_days(store, SLOT_READINGS, rows, lambda r: _latest(r, ["raw_volume"], ids))

    return _start(messages, merge, checkpoint, trigger)


def read_slot_readings(store: TableStore) -> DataFrame:
    return store.read(SLOT_READINGS).select(
        *SLOT, "message_id", "received_at", "raw_volume", clamp("raw_volume").alias("volume"),
        F.size("ids").cast("bigint").alias("messages"),
    )


# On-time aggregates and alerts -----------------------------------------------------------

def start_live_marts(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: dict | None = None,
    bands=S.CONGESTION_BANDS,
) -> StreamingQuery:
    """Keep the current on-time message per slot, and from it the per-region
    clock-hour sums and the congestion alerts of every day a batch touches."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*SLOT, "message_id", "received_at", clamp("volume").alias("volume"), "region", _day())
        days = merge_into_days(store, ON_TIME_SLOTS, rows, lambda r: _latest(r, ["volume", "region"]))
        if not days:
            return
        slots = store.read(ON_TIME_SLOTS).filter(F.col("day").isin(days))
        hourly = slots.groupBy(
            region_key("region").alias("region_key"),
            hour_start("interval_start").alias("window_start"),
            "day",
        ).agg(F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).cast("bigint").alias("slots"))
        store.replace_partitions(REGION_HOURLY, hourly, "day", days)
        alerts = slots.filter(congestion_flag("volume", bands)).select(
            *SLOT, "volume", congestion_level("volume", bands).alias("level"), "day"
        )
        store.replace_partitions(ALERTS, alerts, "day", days)

    return _start(messages.filter(on_time()), merge, checkpoint, trigger)


def read_region_hourly(store: TableStore) -> DataFrame:
    return store.read(REGION_HOURLY).select("region_key", "window_start", "volume", "slots")


def read_alerts(store: TableStore) -> DataFrame:
    return store.read(ALERTS).select(*SLOT, "volume", "level")


# Revisions of closed hours ------------------------------------------------------------------

def hour_revisions(history: DataFrame, closing_minutes: int = CLOSING_MINUTES) -> DataFrame:
    """How each region-hour sum changed after its hour closed.

    ``history`` has one on-time message for each slot and arrival time.  Each
    adds its volume to its region's hour and takes away that of the message it
    replaces, which may have named another region.  NULL volumes count as 0.
    """
    reading = F.struct(
        region_key("region").alias("region_key"), F.coalesce("volume", F.lit(0)).alias("change"), F.lit(1).alias("messages"))
    before = F.lag("reading").over(Window.partitionBy(*SLOT).orderBy("received_at"))
    replaced = F.struct(
        F.col("before.region_key"), (-F.col("before.change")).alias("change"), F.lit(-1).alias("messages"))
    steps = history.withColumn("reading", reading).withColumn("before", before).select(
        "day", hour_start("interval_start").alias("window_start"), "received_at",
        F.inline(F.when(F.col("before").isNull(), F.array("reading")).otherwise(F.array("reading", replaced))),
    )
    hour = ["region_key", "window_start", "day"]
    moments = steps.groupBy(*hour, "received_at").agg(
        F.sum("change").alias("change"), F.sum("messages").alias("messages"), F.max("messages").alias("newest"))
    closed = F.col("received_at") > F.col("window_start") + F.make_dt_interval(hours=F.lit(1), mins=F.lit(closing_minutes))

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")

    return moments.groupBy(*hour).agg(
        total(F.col("change"), ~closed).alias("closing_volume"),
        F.sum("change").cast("bigint").alias("final_volume"),
        F.count_if(closed & (F.col("change") != 0)).cast("bigint").alias("revisions"),
        total(F.abs("change"), closed).alias("total_change"),
        # A region that lost all its messages of an hour before the close has no sum to revise.
        ((total(F.col("messages"), ~closed) > 0) | F.bool_or(closed & (F.col("newest") > 0))).alias("seen"),
    ).filter("seen").drop("seen")


def start_hour_revisions(
    messages: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger: dict | None = None,
    closing_minutes: int = CLOSING_MINUTES,
) -> StreamingQuery:
    """Keep every on-time message that was ever current, and from them the revisions of each region-hour."""

    def one_per_arrival(rows: DataFrame) -> DataFrame:
        current = F.max(F.struct("message_id", "volume", "region")).alias("cur")
        return rows.groupBy(*SLOT, "received_at", "day").agg(current).select(*SLOT, "received_at", "day", "cur.*")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*SLOT, "message_id", "received_at", clamp("volume").alias("volume"), "region", _day())
        days = merge_into_days(store, ON_TIME_HISTORY, rows, one_per_arrival)
        if days:
            history = store.read(ON_TIME_HISTORY).filter(F.col("day").isin(days))
            store.replace_partitions(HOUR_REVISIONS, hour_revisions(history, closing_minutes), "day", days)

    return _start(messages.filter(on_time()), merge, checkpoint, trigger)


def read_hour_revisions(store: TableStore) -> DataFrame:
    return store.read(HOUR_REVISIONS).select(
        "region_key", "window_start", "closing_volume", "final_volume", "revisions", "total_change")


# Late messages ---------------------------------------------------------------------------

def late_messages(messages: DataFrame) -> DataFrame:
    """Messages that arrived too late to count, with how many minutes late."""
    slot_end = F.col("interval_start") + F.expr(f"INTERVAL {S.SLOT_MINUTES} MINUTES")
    minutes = F.timestamp_diff("MICROSECOND", slot_end, F.col("received_at")).cast("double") / F.lit(6e7)
    return messages.filter(~on_time()).select(
        "message_id", "site", "detector", "interval_start", "volume", "received_at",
        minutes.alias("minutes_late"),
    )


def start_late_quarantine(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append late messages to a quarantine table; the file sink's log makes each
    row land exactly once across restarts."""
    return (
        late_messages(messages)
        .writeStream.format("parquet")
        .option("path", f"{store.table_dir(LATE)}/sink")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_late_messages(store: TableStore) -> DataFrame:
    return store.spark.read.parquet(f"{store.table_dir(LATE)}/sink")


# Silent detectors --------------------------------------------------------------------------

def start_last_seen(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each detector's latest slot and latest arrival (one row per detector)."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("site", "detector", F.col("interval_start").alias("last_interval"), F.col("received_at").alias("last_received"))
        existing = store.read_or_none(LAST_SEEN)
        if existing is not None:
            rows = existing.unionByName(rows)
        latest = rows.groupBy("site", "detector").agg(*(F.max(c).alias(c) for c in ("last_interval", "last_received")))
        store.write(LAST_SEEN, latest)  # a new version; the old one goes when it is complete

    return _start(messages, merge, checkpoint, trigger)


def silent_detectors(last_seen: DataFrame, silence_minutes: int = 60) -> DataFrame:
    """Detectors whose latest slot is more than ``silence_minutes`` before the newest slot."""
    newest = last_seen.agg(F.max("last_interval")).first()[0]
    if newest is None:
        return last_seen.limit(0)
    # Pass the newest slot as text so no session or machine time zone applies.
    newest_ntz = F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = newest_ntz - F.expr(f"INTERVAL {silence_minutes} MINUTES")
    return last_seen.filter(F.col("last_interval") < cutoff).select(
        "site", "detector", "last_interval", "last_received"
    )
