"""Dashboard analyses over the marts: peaks, rankings, trends, profiles and episodes.

Rankings use ``row_number`` over windows partitioned by the group they rank
within (a region, a site, a region-day), whose size is bounded by the slot or
hour count or by the detectors of one site.  Global top-k lists use
``orderBy().limit(k)``, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import is_weekday
from roadflow.functions.slots import (
    array_total,
    clamp,
    clock_hour_of_label,
    slot_of_label,
    time_label,
    total_of,
)


def peak_hours(region_volume: DataFrame, k: int = 1) -> DataFrame:
    """Each region's ``k`` busiest clock hours by volume over all dates."""
    hourly = region_volume.groupBy(S.REGION, clock_hour_of_label("Time_Label").alias("clock_hour")).agg(
        F.sum("Hourly_Volume").cast("bigint").alias("volume")
    )
    order = Window.partitionBy(S.REGION).orderBy(F.col("volume").desc_nulls_last(), F.col("clock_hour"))
    return (
        hourly.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select(S.REGION, "clock_hour", "volume", "rank")
    )


def congested_regions(flags: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` regions with the most congested detector slots."""
    counts = flags.groupBy(S.REGION).agg(F.count_if("Congestion_Flag").cast("bigint").alias("congested_slots"))
    top = counts.orderBy(F.col("congested_slots").desc(), F.col(S.REGION).asc_nulls_last()).limit(k)
    order = Window.orderBy(F.col("congested_slots").desc(), F.col(S.REGION).asc_nulls_last())
    return top.select(S.REGION, "congested_slots", F.row_number().over(order).cast("int").alias("rank"))


def monthly_trend(region_monthly: DataFrame) -> DataFrame:
    """Monthly volume against the same region's previous calendar month."""
    cur = region_monthly.alias("cur")
    prev = region_monthly.select(
        F.col(S.REGION).alias("p_region"),
        F.col("Year").alias("p_year"),
        F.col("Month").alias("p_month"),
        F.col("Monthly_Volume").alias("prev_volume"),
    )
    prev_year = F.when(F.col("Month") == 1, F.col("Year") - 1).otherwise(F.col("Year"))
    prev_month = F.when(F.col("Month") == 1, F.lit(12)).otherwise(F.col("Month") - 1)
    joined = cur.join(
        prev,
        F.col(S.REGION).eqNullSafe(F.col("p_region"))
        & (F.col("p_year") == prev_year)
        & (F.col("p_month") == prev_month),
        "left",
    )
    change = F.col("Monthly_Volume") - F.col("prev_volume")
    return joined.select(
        S.REGION, "Year", "Month", "Monthly_Volume",
        F.col("prev_volume").cast("bigint"),
        change.cast("bigint").alias("change"),
        F.when(F.col("prev_volume") != 0, change.cast("double") / F.col("prev_volume")).alias("change_ratio"),
    )


def busiest_detectors(detector_volume: DataFrame, k: int = 1) -> DataFrame:
    """Each site's ``k`` busiest detectors by total volume."""
    totals = detector_volume.groupBy(S.SITE, S.DETECTOR).agg(
        F.sum("Hourly_Volume").cast("bigint").alias("total_volume")
    )
    order = Window.partitionBy(S.SITE).orderBy(F.col("total_volume").desc_nulls_last(), F.col(S.DETECTOR))
    return (
        totals.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select(S.SITE, S.DETECTOR, "total_volume", "rank")
    )


def congestion_heatmap(flags: DataFrame) -> DataFrame:
    """Congested detector slots per region and time of day, ranked within the region."""
    counts = flags.groupBy(S.REGION, "Time_Label").agg(
        F.count_if("Congestion_Flag").cast("bigint").alias("congested_slots")
    )
    order = Window.partitionBy(S.REGION).orderBy(F.col("congested_slots").desc(), F.col("Time_Label"))
    return counts.withColumn("rank_in_region", F.row_number().over(order).cast("int"))


def top_slots_per_region_day(region_volume: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest quarter-hour slots of each region and day."""
    order = Window.partitionBy(S.REGION, "Date").orderBy(F.col("Hourly_Volume").desc(), F.col("Time_Label"))
    return (
        region_volume.filter(F.col("Hourly_Volume").isNotNull())
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select(S.REGION, "Date", "rank", "Time_Label", "Hourly_Volume")
    )


def weekday_profile(region_volume: DataFrame) -> DataFrame:
    """Mean quarter-hour volume per region, weekday or weekend, and time of day."""
    return region_volume.groupBy(S.REGION, is_weekday("Date").alias("weekday"), "Time_Label").agg(
        F.avg("Hourly_Volume").alias("avg_volume"), F.count("Hourly_Volume").cast("bigint").alias("days")
    )


def region_day_wide(region_slot_sums: DataFrame) -> DataFrame:
    """One row per region and day with its 96 slot volumes as a list.

    ``region_slot_sums`` holds region, Date and the 96 per-slot sums ``sums``
    (see :func:`roadflow.operators.wide.slot_sums`).
    """
    return region_slot_sums.select(
        S.REGION, "Date",
        F.col("sums").cast("array<bigint>").alias("slot_volumes"),
        array_total("sums").alias("day_total"),
    )


def peak_period_volumes(loaded: DataFrame, morning=(28, 35), evening=(64, 71)) -> DataFrame:
    """Morning and evening peak-period volumes per site and day, and which is larger."""
    r = F.col("readings")

    def window_total(first, last):
        return total_of([clamp(r[i]) for i in range(first, last + 1)])

    per_row = loaded.select(
        S.SITE, "Date", window_total(*morning).alias("am"), window_total(*evening).alias("pm")
    )
    totals = per_row.groupBy(S.SITE, "Date").agg(
        F.sum("am").cast("bigint").alias("am_volume"), F.sum("pm").cast("bigint").alias("pm_volume")
    )
    peak = (
        F.when(F.col("am_volume").isNull() | F.col("pm_volume").isNull(), F.lit(None).cast("string"))
        .when(F.col("am_volume") > F.col("pm_volume"), F.lit("AM"))
        .when(F.col("am_volume") < F.col("pm_volume"), F.lit("PM"))
        .otherwise(F.lit("EQUAL"))
    )
    return totals.withColumn("peak", peak)


def clock_hour_volume(loaded: DataFrame) -> DataFrame:
    """Quarter-hour volumes rolled up to clock hours per region, site, detector and day.

    The readings are exploded with their slot and grouped by slot div 4; the
    partial aggregate folds each row's four readings per hour before the shuffle.
    """
    staged = loaded.select(
        S.REGION, S.SITE, S.DETECTOR, "Date", F.posexplode("readings").alias("slot", "x")
    )
    return staged.groupBy(
        S.REGION, S.SITE, S.DETECTOR, "Date", F.floor(F.col("slot") / 4).cast("int").alias("clock_hour")
    ).agg(
        F.sum(clamp("x")).cast("bigint").alias("volume"),
        F.count("x").cast("bigint").alias("slots_reported"),
    )


def congestion_episodes(flags: DataFrame) -> DataFrame:
    """Maximal runs of consecutive congested slots per detector and day."""
    keys = [S.REGION, S.SITE, S.DETECTOR, "Date"]
    congested = flags.filter(F.col("Congestion_Flag")).select(
        *keys, slot_of_label("Time_Label").alias("slot"), "Hourly_Volume"
    )
    order = Window.partitionBy(*keys).orderBy("slot")
    islands = congested.withColumn("island", F.col("slot") - F.row_number().over(order))
    episodes = islands.groupBy(*keys, "island").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.count(F.lit(1)).cast("int").alias("slots"),
        F.max("Hourly_Volume").cast("bigint").alias("peak_volume"),
    )
    return episodes.select(
        *keys,
        time_label("first").alias("start_label"),
        time_label("last").alias("end_label"),
        "slots",
        "peak_volume",
    )


# The same analyses from per-day slot arrays ------------------------------------------------
#
# ``detector_slots`` holds (NM_REGION, site, detector, Date, sums) and
# ``region_slots`` (NM_REGION, Date, sums), where ``sums`` are the 96 slot
# volumes (see :func:`roadflow.operators.wide.slot_sums`).  Counting congested
# slots on these arrays avoids generating one row per detector slot.

def _congested_per_slot(detector_slots: DataFrame, bands=S.CONGESTION_BANDS) -> DataFrame:
    """(NM_REGION, slot, congested_slots): how many detector-days were congested in each of the 96 slots."""
    bound = min(bound for _, bound in bands)
    counts = detector_slots.groupBy(S.REGION).agg(
        *[F.count_if(F.col("sums")[i] > bound).alias(f"_c{i}") for i in range(S.SLOTS)]
    )
    return counts.select(
        S.REGION, F.posexplode(F.array(*[F.col(f"_c{i}") for i in range(S.SLOTS)])).alias("slot", "congested_slots")
    )


def congested_regions_from_slots(detector_slots: DataFrame, k: int = 3, bands=S.CONGESTION_BANDS) -> DataFrame:
    """:func:`congested_regions` from per-detector-day slot arrays."""
    counts = _congested_per_slot(detector_slots, bands).groupBy(S.REGION).agg(
        F.sum("congested_slots").cast("bigint").alias("congested_slots"))
    top = counts.orderBy(F.col("congested_slots").desc(), F.col(S.REGION).asc_nulls_last()).limit(k)
    order = Window.orderBy(F.col("congested_slots").desc(), F.col(S.REGION).asc_nulls_last())
    return top.select(S.REGION, "congested_slots", F.row_number().over(order).cast("int").alias("rank"))


def congestion_heatmap_from_slots(detector_slots: DataFrame, bands=S.CONGESTION_BANDS) -> DataFrame:
    """:func:`congestion_heatmap` from per-detector-day slot arrays."""
    order = Window.partitionBy(S.REGION).orderBy(F.col("congested_slots").desc(), F.col("slot"))
    return _congested_per_slot(detector_slots, bands).select(
        S.REGION,
        time_label("slot").alias("Time_Label"),
        F.col("congested_slots").cast("bigint").alias("congested_slots"),
        F.row_number().over(order).cast("int").alias("rank_in_region"),
    )


def top_slots_from_region_slots(region_slots: DataFrame, k: int = 3) -> DataFrame:
    """:func:`top_slots_per_region_day` from per-region-day slot arrays: each
    row's non-NULL slots sorted by volume (descending), then slot (ascending)."""
    ranked = F.slice(
        F.sort_array(
            F.filter(
                F.transform("sums", lambda v, i: F.struct(v.alias("v"), (-i).alias("neg_slot"))),
                lambda p: p["v"].isNotNull(),
            ),
            asc=False,
        ),
        1,
        k,
    )
    top = region_slots.select(S.REGION, "Date", F.posexplode(ranked).alias("pos", "p"))
    return top.select(
        S.REGION,
        "Date",
        (F.col("pos") + 1).cast("int").alias("rank"),
        time_label(-F.col("p.neg_slot")).alias("Time_Label"),
        F.col("p.v").cast("bigint").alias("Hourly_Volume"),
    )
