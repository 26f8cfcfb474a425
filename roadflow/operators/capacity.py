"""Congestion measured against the rated capacity of each lane."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.slots import congestion_level
from roadflow.operators.wide import explode_slots, slot_sums

# Share of the capacity used: (label, strict lower bound).
UTILISATION_BANDS = (("High", 1.0), ("Medium", 0.75), ("Low", 0.5))


def rating_periods(capacity: DataFrame) -> DataFrame:
    """Each detector's ratings with the day ``valid_to`` on which the next one starts (NULL for the last).

    Of several ratings from the same day, the one with the largest id holds.
    """
    held = capacity.groupBy("site", "detector", "valid_from").agg(F.max_by("capacity", "capacity_id").alias("capacity"))
    order = Window.partitionBy("site", "detector").orderBy("valid_from")
    return held.withColumn("valid_to", F.lead("valid_from").over(order))


def detector_utilisation(loaded: DataFrame, capacity: DataFrame, bands=UTILISATION_BANDS) -> DataFrame:
    """Slot volumes as a share of the capacity rated for that day, with a level.

    Ratings are joined to detector days, before these are spread over their
    slots.  A lane that is closed or not rated has no level.
    """
    days = slot_sums(loaded, [S.SITE, S.DETECTOR, "Date"])
    rated = rating_periods(capacity)
    holds = (
        (F.col(S.SITE) == F.col("site")) & (F.col(S.DETECTOR) == F.col("detector"))
        & (F.col("Date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("Date") < F.col("valid_to")))
    )
    joined = days.join(rated, holds, "left").select(S.SITE, S.DETECTOR, "Date", "capacity", "sums")
    slots = explode_slots(joined, "sums", "volume")
    usable = F.col("capacity") > 0
    used = slots.withColumn("utilisation", F.when(usable, F.col("volume") / F.col("capacity")))
    return used.select(
        S.SITE, S.DETECTOR, "Date", "Time_Label", F.col("volume").cast("bigint").alias("volume"), "capacity",
        "utilisation", F.when(usable, congestion_level("utilisation", bands)).alias("Utilisation_Level"),
    )
