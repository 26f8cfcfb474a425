"""Live traffic per hour and lane type, by the lane type registered at the time of each reading.

Readings and register entries arrive in one streaming query, so both are
merged by the same micro-batches and results are never written from two sides.
An entry that arrives after readings it applies to corrects their hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.regions import lane_key
from roadflow.functions.slots import clamp
from roadflow.plans.store import TableStore
from roadflow.session import cut_lineage, drop_scratch, new_scratch
from roadflow.streaming.live import SLOT, hour_start, merge_into_days, on_time

LANE_SLOTS = "live_lane_slots"
LANE_REGISTER = "live_lane_register"
LANE_HOURLY = "live_lane_hourly"
ENTRY = ["register_id", "site", "detector", "lane_type", "updated_at"]


def with_lane(slots: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``lane_key`` of the entry that was the latest when each slot started; NULL without one."""
    # Of entries made at the same time, all but the one with the largest register_id hold for no time at all.
    until = F.lead("updated_at").over(Window.partitionBy("site", "detector").orderBy("updated_at", "register_id"))
    entries = register.select(
        F.col("site").alias("_site"), F.col("detector").alias("_detector"), lane_key("lane_type").alias("lane_key"),
        F.col("updated_at").alias("_from"), until.alias("_until"))
    holds = (F.col("interval_start") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("interval_start") < F.col("_until")))
    of = (F.col("site") == F.col("_site")) & (F.col("detector") == F.col("_detector")) & holds
    return slots.join(entries, of, "left").drop("_site", "_detector", "_from", "_until")


def start_lane_volume(
    messages: DataFrame, register: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the hourly volume per lane type from two streams: live readings and register entries."""
    columns = ["received_at", "message_id", "volume"]
    both = messages.select(*SLOT, *columns, F.lit(True).alias("is_reading")).unionByName(
        register.select(*ENTRY, F.lit(False).alias("is_reading")), allowMissingColumns=True)

    def current(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SLOT, "day").agg(F.max(F.struct(*columns)).alias("last")).select(*SLOT, "day", "last.*")

    def merge(batch: DataFrame, _: int) -> None:
        scratch = new_scratch(store.spark)
        try:
            readings = batch.filter(F.col("is_reading") & on_time()).select(
                *SLOT, "received_at", "message_id", clamp("volume").alias("volume"), F.to_date("interval_start").alias("day"))
            days = set(merge_into_days(store, LANE_SLOTS, readings, current))
            entries = cut_lineage(batch.filter(~F.col("is_reading")).select(ENTRY), scratch)
            earliest = entries.agg(F.to_date(F.min("updated_at"))).first()[0]
            known = store.read_or_none(LANE_REGISTER)
            if earliest is not None or known is None:
                store.write(LANE_REGISTER, cut_lineage(entries if known is None else entries.union(known).distinct(), scratch))
            if earliest is not None and store.exists(LANE_SLOTS):
                later = store.read(LANE_SLOTS).filter(F.col("day") >= F.lit(earliest)).select("day").distinct()
                days |= {r["day"] for r in later.collect()}
            if days:
                slots = with_lane(store.read(LANE_SLOTS).filter(F.col("day").isin(list(days))), store.read(LANE_REGISTER))
                hourly = slots.groupBy("lane_key", hour_start("interval_start").alias("window_start"), "day").agg(
                    F.sum("volume").cast("bigint").alias("volume"), F.count("*").alias("slots"))
                store.replace_partitions(LANE_HOURLY, hourly, "day", days)
        finally:
            drop_scratch(store.spark, scratch)

    writer = both.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_lane_volume(store: TableStore) -> DataFrame:
    return store.read(LANE_HOURLY).select("lane_key", "window_start", "volume", "slots")
