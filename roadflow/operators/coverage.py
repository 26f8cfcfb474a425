"""How completely detectors reported, and traffic figures that allow for gaps.

A slot's count is the greatest reading that is not an error code among all
loaded rows of a detector and day, so repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.slots import array_total

_DETECTOR = [S.SITE, S.DETECTOR]


def slot_values(loaded: DataFrame) -> DataFrame:
    """One row per detector and Date with ``counts``: the count of each slot, NULL where it is missing."""
    staged = loaded.select(*_DETECTOR, "Date", F.col("readings").alias("_r"))
    best = [F.max(F.when(F.col("_r")[i] >= 0, F.col("_r")[i])).alias(f"_s{i}") for i in range(S.SLOTS)]
    counts = F.array(*[F.col(f"_s{i}") for i in range(S.SLOTS)])
    return staged.groupBy(*_DETECTOR, "Date").agg(*best).select(*_DETECTOR, "Date", counts.alias("counts"))


def slot_counts(loaded: DataFrame) -> DataFrame:
    """One row per detector and Date with ``counts``: its slots' counts, without the missing ones."""
    return slot_values(loaded).withColumn("counts", F.array_compact("counts"))


def average_daily_traffic(loaded: DataFrame) -> DataFrame:
    """Average daily traffic per detector and month, each day of the week weighing the same.

    Only days with a count in all slots enter the average.
    """
    volume = F.when(F.size("counts") == S.SLOTS, array_total("counts"))
    days = slot_counts(loaded).select(
        *_DETECTOR, F.year("Date").alias("Year"), F.month("Date").alias("Month"),
        F.weekday("Date").alias("_weekday"), volume.alias("_volume"),
    )
    weekdays = days.groupBy(*_DETECTOR, "Year", "Month", "_weekday").agg(
        F.count("_volume").alias("_days"), F.avg("_volume").alias("_mean"))
    return weekdays.groupBy(*_DETECTOR, "Year", "Month").agg(
        F.sum("_days").cast("int").alias("complete_days"),
        F.count("_mean").cast("int").alias("weekdays_covered"),
        F.avg("_mean").alias("average_daily_traffic"),
    )


def detector_uptime(loaded: DataFrame) -> DataFrame:
    """Share of the expected readings that arrived, per detector and month.

    Readings are expected from a detector's first loaded day to the last day
    loaded for any detector, also in months without a row.
    """
    last_day = F.lit(loaded.agg(F.max("Date")).first()[0]).cast("date")
    month = F.trunc("Date", "month").alias("_month")
    arrived = slot_counts(loaded).groupBy(*_DETECTOR, month).agg(
        F.sum(F.size("counts")).alias("arrived"), F.min("Date").alias("_first"))
    # The months of a detector are few, so they travel as one array.
    per_detector = arrived.groupBy(*_DETECTOR).agg(
        F.min("_first").alias("_first"), F.map_from_entries(F.collect_list(F.struct("_month", "arrived"))).alias("_arrived"))
    months = F.explode(F.sequence(F.trunc("_first", "month"), last_day, F.expr("INTERVAL 1 MONTH"))).alias("_month")
    days = F.datediff(F.least(F.last_day("_month"), last_day), F.greatest("_month", "_first")) + 1
    found = per_detector.select("*", months).select(
        *_DETECTOR, F.year("_month").alias("Year"), F.month("_month").alias("Month"),
        (days * S.SLOTS).cast("bigint").alias("expected_slots"),
        F.coalesce(F.try_element_at("_arrived", F.col("_month")), F.lit(0)).cast("bigint").alias("arrived_slots"),
    )
    return found.withColumn("uptime", F.col("arrived_slots") / F.col("expected_slots"))
