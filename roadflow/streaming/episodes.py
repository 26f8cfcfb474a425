"""Live congestion episodes: runs of congested slots, followed while messages arrive.

The stored tables are the only state.  Each micro-batch is merged into the
current on-time message per slot, and the runs of the days it touches are found
anew, cut at midnight; reading joins the pieces.  So messages count in any order
and a repeated batch changes nothing.  An episode is over once the newest arrival is
so late that no on-time message can extend it; its closing is then logged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow import schema as S
from roadflow.functions.slots import clamp, congestion_flag
from roadflow.plans.store import TableStore
from roadflow.streaming.live import ALLOWED_DELAY_MINUTES, SLOT, merge_into_days, on_time
from roadflow.session import cut_lineage, drop_scratch, new_scratch

EPISODE_SLOTS = "live_episode_slots"
EPISODE_PIECES = "live_episode_pieces"
NEWEST_ARRIVAL = "live_episode_newest_arrival"
CLOSINGS = "live_episode_closings"
EPISODE = ["site", "detector", "episode_start"]


def runs(rows: DataFrame, *more: str) -> DataFrame:
    """Join rows (site, detector, episode_start, episode_end, slots, peak_volume) that follow each other without a gap."""
    order = Window.partitionBy("site", "detector", *more).orderBy("episode_start")
    starts = F.lag("episode_end").over(order).eqNullSafe(F.col("episode_start"))
    numbered = rows.withColumn("starts", (~starts).cast("int")).withColumn(
        "run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("site", "detector", *more, "run").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"),
        F.sum("slots").cast("bigint").alias("slots"), F.max("peak_volume").alias("peak_volume")).drop("run")


def read_episodes(store: TableStore) -> DataFrame:
    """All episodes so far, open ones included: site, detector, episode_start, episode_end, slots, peak_volume, closed."""
    newest = store.read(NEWEST_ARRIVAL).first()["newest"]
    last: Column = F.lit(newest.isoformat(sep=" ") if newest else None).cast("timestamp_ntz")  # no time zone applies
    closed = last > F.col("episode_end") + F.make_dt_interval(mins=F.lit(ALLOWED_DELAY_MINUTES))
    return runs(store.read(EPISODE_PIECES).drop("day")).select(
        *EPISODE, "episode_end", "slots", "peak_volume", F.coalesce(closed, F.lit(False)).alias("closed"))


def read_closings(store: TableStore) -> DataFrame:
    """The episodes reported as over, once each, with the micro-batch that closed them."""
    return store.read(CLOSINGS)


def start_congestion_episodes(
    messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None, bands=S.CONGESTION_BANDS
) -> StreamingQuery:
    """Follow the episodes of all detectors in ``messages``; :func:`read_episodes` tells how they stand after each batch."""
    columns = ["received_at", "message_id", "volume"]

    def current(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SLOT, "day").agg(F.max(F.struct(*columns)).alias("last")).select(*SLOT, "day", "last.*")

    def merge(batch: DataFrame, number: int) -> None:
        scratch = new_scratch(store.spark)
        try:
            newest = batch.agg(F.max("received_at").alias("newest"))
            before = store.read_or_none(NEWEST_ARRIVAL)
            if before is not None:
                newest = newest.unionAll(before).agg(F.max("newest").alias("newest"))
            rows = batch.filter(on_time()).select(
                *SLOT, "received_at", "message_id", clamp("volume").alias("volume"), F.to_date("interval_start").alias("day"))
            days = merge_into_days(store, EPISODE_SLOTS, rows, current)
            if days or not store.exists(EPISODE_PIECES):
                slots = store.read(EPISODE_SLOTS).filter(F.col("day").isin(days)) if days else rows
                congested = slots.filter(congestion_flag("volume", bands)).select(
                    "site", "detector", "day", F.col("interval_start").alias("episode_start"),
                    (F.col("interval_start") + F.make_dt_interval(mins=F.lit(S.SLOT_MINUTES))).alias("episode_end"),
                    F.lit(1).alias("slots"), F.col("volume").alias("peak_volume"))
                pieces = runs(congested, "day")
                if days:
                    store.replace_partitions(EPISODE_PIECES, pieces, "day", days)
                else:
                    store.write(EPISODE_PIECES, pieces, ("day",))
            store.write(NEWEST_ARRIVAL, cut_lineage(newest, scratch))
            # A repeated batch writes its own closings again and leaves those of the others.
            over = read_episodes(store).filter("closed").drop("closed")
            logged = store.read_or_none(CLOSINGS)
            if logged is not None:
                over = over.join(logged.filter(F.col("batch") != number).select(*EPISODE), EPISODE, "left_anti")
            over = cut_lineage(over.withColumn("batch", F.lit(number).cast("long")), scratch)
            store.replace_partitions(CLOSINGS, over, "batch", [number])
        finally:
            drop_scratch(store.spark, scratch)

    writer = messages.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
