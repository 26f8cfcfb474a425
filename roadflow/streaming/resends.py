"""Bursts of re-sent messages, which tell of failing communication links.

A re-send is a message that had arrived before.  The arrivals of each message
are kept with the day of its slot, so a copy that comes much later is still
recognised, and bursts are found among the few messages that arrived more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.plans.store import TableStore
from roadflow.streaming.live import merge_into_days

ARRIVALS = "live_message_arrivals"
GAP_MINUTES = 30


def start_arrivals(messages: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep when each message arrived: one row per message with its first arrival and the later ones."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("message_id", "day").agg(
            F.min("site").alias("site"), F.min("detector").alias("detector"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("arrivals")))).alias("arrivals"))

    def merge(batch: DataFrame, _: int) -> None:
        rows = batch.select(
            "message_id", "site", "detector", F.array("received_at").alias("arrivals"), F.to_date("interval_start").alias("day"))
        merge_into_days(store, ARRIVALS, rows, fold)

    writer = messages.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def resend_bursts(arrivals: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Series of a site's re-sends in which each comes less than ``gap_minutes`` after the one before."""
    again = arrivals.filter(F.size("arrivals") > 1).select(
        "site", "detector", "message_id", F.explode(F.slice("arrivals", 2, F.size("arrivals") - 1)).alias("at"))
    order = Window.partitionBy("site").orderBy("at", "message_id")
    joined = F.col("at") < F.lag("at").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = again.withColumn("starts", (~F.coalesce(joined, F.lit(False))).cast("int")).withColumn(
        "burst", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("site", "burst").agg(
        F.min("at").alias("burst_start"), F.max("at").alias("burst_end"), F.count("*").alias("resends"),
        F.count_distinct("detector").alias("detectors")).drop("burst")
