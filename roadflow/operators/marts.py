"""Dashboard marts: quarter-hour sums per region and detector, monthly sums, congestion.

'Hourly' in the mart names means one 15-minute slot.  Sums keep NULL when every
value of a group is NULL, and NULL keys form groups of their own.

Grouping runs on the integer slot number and the label is derived afterwards,
so the shuffle carries an int instead of a string.  Every mart can be derived
from the detector mart, so a run reads the fact for that one only
(:func:`marts_from_detector_volume`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.slots import congestion_flag, congestion_level, slot_of_label, time_label

DAY_KEYS = (S.REGION, S.SITE, S.DETECTOR, "Date")


def _slot_col(df: DataFrame):
    return F.col("Hour") if "Hour" in df.columns else slot_of_label("Time_Label")


def detector_volume(fact: DataFrame) -> DataFrame:
    """Sum of Volume per region, site, detector, date and slot."""
    agg = fact.groupBy(S.REGION, S.SITE, S.DETECTOR, "Date", _slot_col(fact).alias("slot")).agg(
        F.sum("Volume").alias("Hourly_Volume")
    )
    return agg.select(
        S.REGION, S.SITE, S.DETECTOR, "Date", time_label("slot").alias("Time_Label"), "Hourly_Volume"
    )


def repeated_days(fact: DataFrame) -> DataFrame:
    """The regions, sites, detectors and dates of which the fact has two or more rows for a slot.

    One row per day and task is shuffled: its number of rows and which slots it
    has, as bits.  Rows outside slots 0..95 count as repeated.
    """
    low, high = (F.expr(f"CASE WHEN Hour BETWEEN {first} AND {first + 47} THEN shiftleft(1L, Hour - {first}) END") for first in (0, 48))
    days = fact.groupBy(*DAY_KEYS).agg(F.count("*").alias("n"), F.bit_or(low).alias("low"), F.bit_or(high).alias("high"))
    slots = sum(F.coalesce(F.bit_count(bits), F.lit(0)) for bits in ("low", "high"))
    return days.filter(F.col("n") > slots).select(*DAY_KEYS)


def detector_volume_by_days(fact: DataFrame, repeated: DataFrame) -> DataFrame:
    """:func:`detector_volume` that only moves the rows of ``repeated`` days: any other row is the sum of its own slot.

    ``repeated`` comes from :func:`repeated_days` and is sent to every task.
    """
    days = F.broadcast(repeated.select(*(F.col(c).alias(f"_{c}") for c in DAY_KEYS)))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DAY_KEYS))
    single = fact.join(days, same, "left_anti").select(
        *DAY_KEYS, time_label("Hour").alias("Time_Label"), F.col("Volume").cast("bigint").alias("Hourly_Volume"))
    return single.unionByName(detector_volume(fact.join(days, same, "left_semi")))


def region_volume(fact: DataFrame) -> DataFrame:
    """Sum of Volume per region, date and slot (also valid over the detector mart)."""
    value = "Volume" if "Volume" in fact.columns else "Hourly_Volume"
    agg = fact.groupBy(S.REGION, "Date", _slot_col(fact).alias("slot")).agg(
        F.sum(value).alias("Hourly_Volume")
    )
    return agg.select(S.REGION, "Date", time_label("slot").alias("Time_Label"), "Hourly_Volume")


def region_monthly(fact: DataFrame) -> DataFrame:
    """Sum of Volume per region and calendar month (also valid over other marts)."""
    value = next(c for c in ("Volume", "Hourly_Volume") if c in fact.columns)
    return fact.groupBy(
        S.REGION, F.year("Date").cast("int").alias("Year"), F.month("Date").cast("int").alias("Month")
    ).agg(F.sum(value).alias("Monthly_Volume"))


def congestion_flags(detector_volumes: DataFrame, bands=S.CONGESTION_BANDS) -> DataFrame:
    """The detector mart with a congestion flag and band level per row."""
    return detector_volumes.select(
        *S.DETECTOR_VOLUME_COLUMNS,
        congestion_flag("Hourly_Volume", bands).alias("Congestion_Flag"),
        congestion_level("Hourly_Volume", bands).alias("Congestion_Level"),
    )


def marts_from_detector_volume(detector_volumes: DataFrame, bands=S.CONGESTION_BANDS) -> dict[str, DataFrame]:
    """All four marts from the detector mart (read back from storage when stored)."""
    region = region_volume(detector_volumes)
    return {
        "traffic_gold_region_hourly": region,
        "traffic_gold_detector_hourly": detector_volumes,
        "traffic_gold_region_monthly": region_monthly(detector_volumes),
        "traffic_gold_congestion_flags": congestion_flags(detector_volumes, bands),
    }
