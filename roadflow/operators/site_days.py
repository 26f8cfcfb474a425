"""A site's traffic as a whole: its design hour, and which earlier days were most like a day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.operators.coverage import slot_values

DESIGN_RANK = 30
SIMILAR_DAYS = 3


def site_slots(loaded: DataFrame) -> DataFrame:
    """One row per site and Date with ``volumes``: the sum of its detectors' counts in each slot, NULL where none has one."""
    counts = slot_values(loaded)
    sums = [F.sum(F.col("counts")[i]).alias(f"_v{i}") for i in range(S.SLOTS)]
    return counts.groupBy(S.SITE, "Date").agg(*sums).select(
        S.SITE, "Date", F.array(*(F.col(f"_v{i}") for i in range(S.SLOTS))).alias("volumes"))


def site_design_hour(loaded: DataFrame, rank: int = DESIGN_RANK) -> DataFrame:
    """Each site's ``rank``-th busiest hour with the ratios that lanes and signals are sized by.

    ``k_factor`` is its volume as a share of the mean day volume, and
    ``peak_hour_factor`` tells how evenly its quarter hours are used.  Sites
    with fewer hours have no row.
    """
    slots = site_slots(loaded).select(S.SITE, "Date", F.posexplode("volumes").alias("slot", "volume")).filter("volume IS NOT NULL")
    hours = slots.groupBy(S.SITE, "Date", F.expr("slot div 4").cast("int").alias("clock_hour")).agg(
        F.sum("volume").alias("volume"), F.max("volume").alias("peak"))
    order = Window.partitionBy(S.SITE).orderBy(F.desc("volume"), "Date", "clock_hour")
    days = F.sum("volume").over(Window.partitionBy(S.SITE)) / F.size(F.collect_set("Date").over(Window.partitionBy(S.SITE)))
    ranked = hours.withColumn("rank", F.row_number().over(order)).withColumn("mean_day", days)
    return ranked.filter(F.col("rank") == rank).select(
        S.SITE, F.col("Date").alias("design_date"), "clock_hour", F.col("volume").alias("design_volume"),
        F.try_divide("volume", "mean_day").alias("k_factor"), F.try_divide("volume", F.col("peak") * 4).alias("peak_hour_factor"))


def nearest_earlier(profiles: np.ndarray, many: int) -> list[list[tuple[int, int]]]:
    """For each row of ``profiles``, (row, distance) of the ``many`` earlier rows nearest to it; ties: the later row."""
    found = []
    for k in range(len(profiles)):
        distance = np.abs(profiles[:k] - profiles[k]).sum(axis=1)
        order = np.lexsort((-np.arange(k), distance))[:many]
        found.append([(int(i), int(distance[i])) for i in order])
    return found


def similar_days(loaded: DataFrame, many: int = SIMILAR_DAYS) -> DataFrame:
    """For each site and Date the ``many`` earlier Dates with the least sum of differences over the 96 slots.

    Days are only compared within their site.  A site's days fit one task:
    ten years are 3 MB, compared one day against all earlier ones at a time.
    """
    def compare(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Date")
        dates = days["Date"].tolist()
        near = nearest_earlier(np.stack(days["volumes"]).astype(np.int64), many)
        rows = [(days[S.SITE].iloc[0], dates[k], rank, dates[i], distance)
                for k, found in enumerate(near) for rank, (i, distance) in enumerate(found, 1)]
        return pd.DataFrame(rows, columns=[S.SITE, "Date", "rank", "similar_date", "distance"])

    some = site_slots(loaded).filter(F.exists("volumes", F.isnotnull)).withColumn(
        "volumes", F.transform("volumes", lambda v: F.coalesce(v, F.lit(0))))
    return some.groupBy(S.SITE).applyInPandas(compare, f"{S.SITE} int, Date date, rank int, similar_date date, distance bigint")
