"""Per-detector and per-site daily analyses over loaded rows.

Daily figures are computed on each loaded row's reading array with higher-order
functions (no explode), then grouped; windows run only over the small daily
tables, partitioned by detector or site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import is_weekday
from roadflow.functions.runs import longest_positive_run
from roadflow.functions.slots import clamp
from roadflow.operators.wide import group_totals


def daily_detector_totals(loaded: DataFrame) -> DataFrame:
    """Per (site, detector, Date): rows, clamped volume, and NULL/negative/zero reading counts.

    One pass: the readings are exploded and every figure is an aggregate over
    them (each loaded row contributes exactly 96 readings).
    """
    keys = [S.SITE, S.DETECTOR, "Date"]
    x = F.col("_x")
    staged = loaded.select(*keys, F.explode("readings").alias("_x"))
    return staged.groupBy(*keys).agg(
        (F.count(F.lit(1)) / F.lit(S.SLOTS)).cast("bigint").alias("row_count"),
        F.sum(clamp(x)).cast("bigint").alias("daily_volume"),
        F.count_if(x.isNull()).cast("bigint").alias("null_slots"),
        F.count_if(x < 0).cast("bigint").alias("negative_slots"),
        F.count_if(x == 0).cast("bigint").alias("zero_slots"),
    )


def daily_volumes(loaded: DataFrame, keys=(S.SITE, S.DETECTOR, "Date")) -> DataFrame:
    """Clamped daily volume per ``keys`` (NULL when every reading is NULL)."""
    return group_totals(loaded, list(keys), "daily_volume")


def detector_share(loaded: DataFrame) -> DataFrame:
    """Each detector's share of its site's daily volume."""
    daily = daily_volumes(loaded)
    site_day = Window.partitionBy(S.SITE, "Date")
    with_site = daily.withColumn("site_volume", F.sum("daily_volume").over(site_day).cast("bigint"))
    share = F.when(
        F.col("daily_volume").isNotNull() & F.col("site_volume").isNotNull() & (F.col("site_volume") != 0),
        F.col("daily_volume").cast("double") / F.col("site_volume").cast("double"),
    )
    return with_site.select(S.SITE, S.DETECTOR, "Date", "daily_volume", "site_volume", share.alias("share"))


def rolling_7day_site_volume(loaded: DataFrame, days: int = 7) -> DataFrame:
    """Site daily volume with a trailing total over calendar days Date-6 .. Date."""
    daily = daily_volumes(loaded, (S.SITE, "Date"))
    trailing = (
        Window.partitionBy(S.SITE).orderBy(F.unix_date("Date")).rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        S.SITE, "Date", "daily_volume",
        F.sum("daily_volume").over(trailing).cast("bigint").alias("rolling_7d"),
        F.count("daily_volume").over(trailing).cast("int").alias("days_in_window"),
    )


def daily_outliers(loaded: DataFrame, threshold: float = 3.0, min_days: int = 5) -> DataFrame:
    """Detector-days whose volume lies more than ``threshold`` standard deviations
    from that detector's mean for the same kind of day (weekday or weekend)."""
    daily = daily_volumes(loaded).filter(F.col("daily_volume").isNotNull())
    typed = daily.withColumn(
        "day_type", F.when(is_weekday("Date"), F.lit("weekday")).otherwise(F.lit("weekend"))
    )
    group = Window.partitionBy(S.SITE, S.DETECTOR, "day_type")
    stats = typed.select(
        "*",
        F.avg("daily_volume").over(group).alias("mean_volume"),
        F.stddev_pop("daily_volume").over(group).alias("std_volume"),
        F.count(F.lit(1)).over(group).alias("n"),
    )
    z = F.when(
        (F.col("std_volume") > 0) & (F.col("n") >= min_days),
        (F.col("daily_volume") - F.col("mean_volume")) / F.col("std_volume"),
    )
    return (
        stats.withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select(S.SITE, S.DETECTOR, "Date", "day_type", "daily_volume", "mean_volume", "std_volume", "z")
    )


def stuck_detectors(loaded: DataFrame, min_run: int = 12) -> DataFrame:
    """Detector-days that look faulty: every reading 0, or one positive value held
    for at least ``min_run`` consecutive slots.  Each distinct (site, detector,
    Date, readings) counts once."""
    # Clamping turns negatives into 0, which is not positive, so runs of positive
    # values and "all zero after clamping" (every reading <= 0) need no clamp.
    flagged = loaded.select(
        S.SITE, S.DETECTOR, "Date", "readings",
        F.coalesce(F.forall("readings", lambda x: x <= 0), F.lit(False)).alias("all_zero"),
        longest_positive_run("readings").alias("run"),
    )
    kind = (
        F.when(F.col("all_zero"), F.lit("all_zero"))
        .when(F.col("run.run_length") >= min_run, F.lit("flat_run"))
    )
    # Only the few flagged rows are shuffled to leave out repeated lines.
    faulty = flagged.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return faulty.dropDuplicates([S.SITE, S.DETECTOR, "Date", "readings"]).select(
        S.SITE, S.DETECTOR, "Date", "kind",
        F.when(F.col("all_zero"), F.lit(0)).otherwise(F.col("run.run_start")).cast("int").alias("run_start"),
        F.when(F.col("all_zero"), F.lit(S.SLOTS)).otherwise(F.col("run.run_length")).cast("int").alias("run_length"),
        F.when(F.col("all_zero"), F.lit(0)).otherwise(F.col("run.run_value")).cast("int").alias("run_value"),
    )


def missing_detector_days(loaded: DataFrame) -> DataFrame:
    """Days without a loaded row between a detector's first day and the last loaded day."""
    present = loaded.select(S.SITE, S.DETECTOR, "Date").distinct()
    last_day = loaded.agg(F.max("Date")).first()[0]
    if last_day is None:
        return present.limit(0)
    firsts = present.groupBy(S.SITE, S.DETECTOR).agg(F.min("Date").alias("first_day"))
    calendar = firsts.select(
        S.SITE, S.DETECTOR, F.explode(F.sequence("first_day", F.lit(last_day))).alias("Date")
    )
    return calendar.join(present, [S.SITE, S.DETECTOR, "Date"], "left_anti")


def negative_readings_report(loaded: DataFrame) -> DataFrame:
    """Controller error codes (negative readings) per detector: slots, days, date range."""
    codes = loaded.select(
        S.SITE, S.DETECTOR, "Date", F.explode(F.filter("readings", lambda x: x < 0)).alias("code")
    )
    per_day = codes.groupBy(S.SITE, S.DETECTOR, "code", "Date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(S.SITE, S.DETECTOR, "code").agg(
        F.sum("n").cast("bigint").alias("slots"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )
