"""How the monthly report changed with every delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.slots import readings_array
from roadflow.operators.loading import with_date
from roadflow.operators.wide import group_totals


def region_monthly_revisions(counts: DataFrame, plan: DataFrame) -> DataFrame:
    """Each change of a region's monthly volume, with the file that caused it.

    ``plan`` is the load plan of ``counts``.  A file adds its own sums when it
    loads, and they leave again with the next delivery of the same folder and
    Date.  Running totals of these two events in load order are the reports
    after each file, so no report is computed from the lines again.  A NULL
    volume means that the report had no reading for that region and month.
    """
    file = F.struct(S.ARRIVED_AT, S.SOURCE_FILE)  # in load order
    deliveries = Window.partitionBy("folder", "Date").orderBy(S.ARRIVED_AT, S.SOURCE_FILE)
    loads = plan.filter("accepted").select(
        S.SOURCE_FILE, "Date", file.alias("loaded_by"), F.lead(file).over(deliveries).alias("replaced_by")
    )
    lines = with_date(counts).select(S.SOURCE_FILE, "Date", S.REGION, readings_array().alias("readings"))
    sums = group_totals(lines, [S.SOURCE_FILE, "Date", S.REGION], "volume").filter("volume IS NOT NULL")

    added = F.struct(F.col("loaded_by").alias("file"), F.col("volume").alias("volume"), F.lit(1).alias("parts"))
    removed = F.struct(F.col("replaced_by").alias("file"), (-F.col("volume")).alias("volume"), F.lit(-1).alias("parts"))
    month = [S.REGION, "Year", "Month"]
    changes = (
        sums.join(loads, [S.SOURCE_FILE, "Date"])
        .select(S.REGION, F.year("Date").alias("Year"), F.month("Date").alias("Month"), F.inline(F.array(added, removed)))
        .filter("file IS NOT NULL")
        .groupBy(*month, "file")
        .agg(F.sum("volume").alias("volume"), F.sum("parts").alias("parts"))
    )
    # One row per file that touches the month, however many lines the files have.
    so_far = Window.partitionBy(*month).orderBy("file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = changes.withColumn("new_volume", F.when(F.sum("parts").over(so_far) > 0, F.sum("volume").over(so_far)))
    previous = F.lag("new_volume").over(Window.partitionBy(*month).orderBy("file"))
    return (
        reports.withColumn("previous_volume", previous)
        .filter(~F.col("previous_volume").eqNullSafe(F.col("new_volume")))
        .select(f"file.{S.SOURCE_FILE}", f"file.{S.ARRIVED_AT}", *month, "previous_volume", "new_volume")
    )
