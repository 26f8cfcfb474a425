"""Distinct counts, percentiles and heavy hitters over slot volumes.

The approximate forms use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which aggregate partially on every task, so
a region holding most of the rows costs one small sketch per task.  The exact
percentiles count each distinct volume per region first (volumes are bounded
integers, so the histogram is small) and take nearest ranks from a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.regions import region_key
from roadflow.functions.slots import clamp
from roadflow.operators.wide import group_totals
from roadflow.session import cut_lineage, setting

PERCENTILES = (0.5, 0.9, 0.99)
SKETCHES_PER_TASK = 10_000
SKETCH_PRECISION = 14  # 2 ** 14 registers: a standard error of about 0.8 %


def _volumes(loaded: DataFrame, *keys) -> DataFrame:
    """Non-NULL clamped slot volumes, one row per value, with ``keys``."""
    values = loaded.select(*keys, F.explode("readings").alias("v"))
    return values.filter(F.col("v").isNotNull()).select(*keys, clamp("v").alias("v"))


def approx_distinct_detectors(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (site, detector) pairs per region and month."""
    return loaded.groupBy(
        S.REGION, F.year("Date").cast("int").alias("Year"), F.month("Date").cast("int").alias("Month")
    ).agg(
        F.approx_count_distinct(F.struct(S.SITE, S.DETECTOR), rsd).cast("bigint").alias("distinct_detectors")
    )


def approx_volume_percentiles(loaded: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile slot volume per region from quantile sketches.

    ``accuracy`` 1000 bounds the rank error by n/1000, a tenth of the 1% allowed.
    A task keeps a sketch for each region it meets.  By default Spark sorts all
    further readings on disk when a task meets over 128 regions.
    """
    values = _volumes(loaded, S.REGION)
    agg = values.groupBy(S.REGION).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.percentile_approx("v", list(PERCENTILES), accuracy).alias("p"),
    )
    with setting(loaded.sparkSession, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", str(SKETCHES_PER_TASK)):
        agg = cut_lineage(agg)
    return agg.select(
        S.REGION, "n_values", *[F.col("p")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def exact_volume_percentiles(loaded: DataFrame) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile slot volume per region."""
    histogram = _volumes(loaded, S.REGION).groupBy(S.REGION, "v").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(S.REGION).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(S.REGION)
    ranked = histogram.select(
        S.REGION, "v",
        F.sum("c").over(running).alias("cum"),
        F.sum("c").over(whole).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p) - F.lit(1e-9)), F.col("v"))).cast("int").alias(name)
        for p, name in zip(PERCENTILES, ("p50", "p90", "p99"))
    ]
    return ranked.groupBy(S.REGION).agg(F.max("n").cast("bigint").alias("n_values"), *picks)


def approx_top_sites(loaded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sites carrying at least ``min_share`` of all counted traffic, with their share.

    Per-site totals are exact (one partial aggregate per task) and the grand
    total is one number, so the shares are exact estimates.
    """
    per_site = cut_lineage(group_totals(loaded, [S.SITE], "v"))
    total = per_site.agg(F.sum("v")).first()[0] or 0
    if total == 0:
        return per_site.select(S.SITE, F.lit(None).cast("double").alias("share_estimate")).limit(0)
    share = F.col("v").cast("double") / F.lit(float(total))
    return per_site.select(S.SITE, share.alias("share_estimate")).filter(
        F.col("share_estimate") >= F.lit(min_share - 1e-12)
    )


def daily_detector_sketches(loaded: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """One mergeable sketch (``detectors``) of the reporting detectors per region key and Date."""
    detector = F.xxhash64(S.SITE, S.DETECTOR)
    return loaded.groupBy(region_key(S.REGION).alias("region_key"), "Date").agg(
        F.hll_sketch_agg(detector, F.lit(precision)).alias("detectors"))


def distinct_detectors_any_range(sketches: DataFrame) -> DataFrame:
    """Estimated distinct detectors for every range between two Dates of a region key, from its daily sketches alone.

    Every first date meets the later dates of its region key, and a running
    union of their sketches gives all its ranges in one pass.
    """
    key = F.coalesce(F.concat(F.lit("="), "region_key"), F.lit(""))  # NULL is a region of its own
    keyed = sketches.withColumn("key", key)
    starts = keyed.select("key", F.col("Date").alias("from_date"))
    ranges = starts.join(keyed, "key").filter("Date >= from_date")
    upto = Window.partitionBy("key", "from_date").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select(
        "region_key", "from_date", F.col("Date").alias("to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("detectors").over(upto)).cast("bigint").alias("distinct_detectors"))
