"""Compare live slot readings with the daily files' readings of the same slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.slots import clamp
from roadflow.operators.joins import broadcast_if_small
from roadflow.session import cut_lineage

SLOT = ["site", "detector", "interval_start"]


def current_messages(messages: DataFrame) -> DataFrame:
    """Per slot, the message received last (ties to the larger message_id)."""
    return messages.groupBy(*SLOT).agg(
        F.max(F.struct("received_at", "message_id", "volume")).alias("cur")
    ).select(*SLOT, F.col("cur.volume").alias("volume"))


def stream_batch_reconcile(messages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Slots where only one side has a reading, or both have different clamped volumes.

    Only (site, detector, Date) with at least one live message are compared.
    Where loaded rows disagree on a slot, the greatest clamped reading counts.
    """
    stream = cut_lineage(current_messages(messages).select(*SLOT, clamp("volume").alias("stream_volume")))
    days = stream.select(
        F.col("site").alias(S.SITE), F.col("detector").alias(S.DETECTOR), F.to_date("interval_start").alias("Date")
    ).distinct()
    rows = loaded.join(broadcast_if_small(days), [S.SITE, S.DETECTOR, "Date"], "left_semi")
    slots = rows.select(
        F.col(S.SITE).alias("site"),
        F.col(S.DETECTOR).alias("detector"),
        "Date",
        F.posexplode("readings").alias("slot", "reading"),
    )
    batch = slots.groupBy(
        "site", "detector",
        F.timestamp_add("MINUTE", F.col("slot") * S.SLOT_MINUTES, F.col("Date").cast("timestamp_ntz")).alias(
            "interval_start"
        ),
    ).agg(F.max(clamp("reading")).alias("batch_volume"), F.lit(True).alias("_batch"))
    both = stream.withColumn("_stream", F.lit(True)).join(batch, SLOT, "full_outer")
    status = (
        F.when(F.col("_stream").isNull(), F.lit("batch_only"))
        .when(F.col("_batch").isNull(), F.lit("stream_only"))
        .when(~F.col("stream_volume").eqNullSafe(F.col("batch_volume")), F.lit("different"))
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        *SLOT, F.col("stream_volume").cast("int"), F.col("batch_volume").cast("int"), "status"
    )
