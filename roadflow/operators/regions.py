"""Region-level views that use canonical region codes, and weekly trends.

Reported region spellings are mapped to ``region_codes`` through the trimmed,
upper-cased region key.  The code list is a small reference table; it is joined
by broadcast only after its size is checked.  Aggregation happens before the
join wherever the join key is available, so the lookup meets few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import is_weekday
from roadflow.functions.regions import region_key
from roadflow.functions.slots import array_total, congestion_flag, time_label
from roadflow.operators.joins import broadcast_if_small
from roadflow.operators.wide import explode_slots, group_totals, slot_sums


def _codes(region_codes: DataFrame) -> DataFrame:
    return broadcast_if_small(
        region_codes.select(
            F.col("region_code").alias("matched_code"), "region_name", "district"
        )
    )


def region_normalization(loaded: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Each reported region spelling with its canonical code, name and district."""
    counts = loaded.groupBy(S.REGION).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    keyed = counts.withColumn("region_key", region_key(S.REGION))
    joined = keyed.join(_codes(region_codes), F.col("region_key") == F.col("matched_code"), "left")
    return joined.select(S.REGION, "region_key", "matched_code", "region_name", "district", "row_count")


def region_rollup(loaded: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Volume per canonical region, per district and overall in one result."""
    per_region = group_totals(loaded, [S.REGION], "v")
    keyed = per_region.withColumn("region_key", region_key(S.REGION))
    joined = keyed.join(_codes(region_codes), F.col("region_key") == F.col("matched_code"), "left")
    rolled = joined.rollup("district", F.col("matched_code").alias("region_code")).agg(
        F.sum("v").cast("bigint").alias("volume"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "region").otherwise("district")
    parts = rolled.filter(F.col("gid") < 3).select(level.alias("level"), "district", "region_code", "volume")
    # A global aggregate yields its row even over no input, unlike a rollup's grand total.
    overall = joined.agg(F.sum("v").cast("bigint").alias("volume")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("district"),
        F.lit(None).cast("string").alias("region_code"),
        "volume",
    )
    return parts.unionByName(overall)


def region_dashboard_daily(loaded: DataFrame, region_codes: DataFrame, threshold: int = 50) -> DataFrame:
    """Per canonical region and day: volume, peak slot, congested detector slots, detectors."""
    keyed = loaded.withColumn("region_key", region_key(S.REGION))
    per_detector = slot_sums(keyed, ["region_key", "Date", S.SITE, S.DETECTOR])
    detector_day = per_detector.select(
        "region_key", "Date", "sums",
        F.size(F.filter("sums", lambda s: congestion_flag(s, (("", threshold),)))).alias("congested"),
    )
    staged = detector_day.select(
        "region_key", "Date", "congested", *[F.col("sums")[i].alias(f"_s{i}") for i in range(S.SLOTS)]
    )
    per_day = staged.groupBy("region_key", "Date").agg(
        F.sum("congested").cast("bigint").alias("congested_slots"),
        F.count(F.lit(1)).cast("bigint").alias("detectors"),
        *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(S.SLOTS)],
    )
    sums = F.array(*[F.col(f"_s{i}") for i in range(S.SLOTS)])
    # Greatest sum first, then the earlier slot: compare (sum, -slot) pairs.
    best = F.array_max(F.filter(
        F.transform(sums, lambda s, i: F.struct(s.alias("v"), (-i).alias("neg_slot"))),
        lambda p: p["v"].isNotNull(),
    ))
    day = per_day.select(
        "region_key", "Date", "congested_slots", "detectors",
        array_total(sums).alias("total_volume"), best.alias("best"),
    )
    joined = day.join(_codes(region_codes), F.col("region_key") == F.col("matched_code"), "left")
    return joined.select(
        "region_key", "Date", "region_name", "total_volume",
        time_label(-F.col("best.neg_slot")).alias("peak_label"),
        F.col("best.v").cast("bigint").alias("peak_volume"),
        "congested_slots", "detectors",
    )


def week_over_week(loaded: DataFrame) -> DataFrame:
    """Each region's ISO-week volume against the preceding ISO week."""
    week_start = F.date_trunc("week", F.col("Date")).cast("date")
    weekly = group_totals(loaded, [S.REGION, week_start.alias("week_start")], "weekly_volume")
    order = Window.partitionBy(S.REGION).orderBy("week_start")
    prev_start = F.lag("week_start").over(order)
    prev_volume = F.when(prev_start == F.date_sub("week_start", 7), F.lag("weekly_volume").over(order))
    with_prev = weekly.withColumn("prev_volume", prev_volume.cast("bigint"))
    ratio = F.when(
        F.col("prev_volume") != 0,
        (F.col("weekly_volume") - F.col("prev_volume")).cast("double") / F.col("prev_volume"),
    )
    return with_prev.select(
        S.REGION,
        F.year(F.date_add("week_start", 3)).cast("int").alias("iso_year"),
        F.weekofyear("week_start").cast("int").alias("iso_week"),
        "weekly_volume", "prev_volume", ratio.alias("change_ratio"),
    )


def region_peak_shift(loaded: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Busiest clock hour of each canonical region on weekdays and weekends, and its move since last month.

    Regions without a canonical code form one group.  Hours don't wrap at midnight.
    """
    keys = [region_key(S.REGION).alias("region_key"), F.year("Date").alias("Year"), F.month("Date").alias("Month"),
            is_weekday("Date").alias("weekday")]
    slots = explode_slots(slot_sums(loaded, keys), "sums", "v", label=False)
    joined = slots.join(_codes(region_codes), F.col("region_key") == F.col("matched_code"), "left")
    hours = joined.groupBy(
        F.col("matched_code").alias("region_code"), "Year", "Month", "weekday", F.floor(F.col("slot") / 4).alias("hour")
    ).agg(F.sum("v").alias("v"))

    def peak(kind) -> Column:
        # Greatest sum first, then the earlier hour.
        best = F.max(F.when(kind & F.col("v").isNotNull(), F.struct("v", (-F.col("hour")).alias("h"))))
        return (-best["h"]).cast("int")

    peaks = hours.groupBy("region_code", "Year", "Month").agg(
        peak(F.col("weekday")).alias("weekday_peak"), peak(~F.col("weekday")).alias("weekend_peak"))
    order = Window.partitionBy("region_code").orderBy("Year", "Month")
    month = F.col("Year") * 12 + F.col("Month")
    follows = F.lag(month).over(order) == month - 1

    def change(name: str) -> Column:
        return F.when(follows, F.col(name) - F.lag(name).over(order))

    return peaks.select(
        "*", (F.col("weekend_peak") - F.col("weekday_peak")).alias("weekend_shift"),
        change("weekday_peak").alias("weekday_change"), change("weekend_peak").alias("weekend_change"),
    )
