"""Aggregates computed on the 96-slot reading arrays before they are exploded.

A quarter-hour fact row is one element of a loaded row's ``readings`` array, so a
grouped sum of the fact by (keys, slot) equals, per group of loaded rows, the
element-wise sum of their clamped arrays.  Summing 96 array elements in one hash
aggregate touches each loaded row once; exploding first would generate, hash and
shuffle 96 rows per loaded row.  Map-side partial aggregation keeps a key that
holds a large share of the rows from skewing the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.slots import clamp, clamped_elements, time_label


def slot_sums(loaded: DataFrame, keys: Sequence[Column | str], out: str = "sums") -> DataFrame:
    """Group loaded rows by ``keys``; ``out`` holds the 96 per-slot sums of clamped
    readings (NULL where every reading of the slot is NULL)."""
    staged = loaded.select(*keys, F.col("readings").alias("_r"))
    sums = [F.sum(v).alias(f"_s{i}") for i, v in enumerate(clamped_elements("_r"))]
    agg = staged.groupBy(*staged.columns[:-1]).agg(*sums)
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_s")],
        F.array(*[F.col(f"_s{i}") for i in range(S.SLOTS)]).alias(out),
    )


def explode_slots(df: DataFrame, array_col: str, value: str, label: bool = True) -> DataFrame:
    """One row per array element with ``slot`` (0..95), optionally ``Time_Label``, and ``value``."""
    keys = [c for c in df.columns if c != array_col]
    long = df.select(*keys, F.posexplode(array_col).alias("slot", value))
    if label:
        long = long.withColumn("Time_Label", time_label("slot"))
    return long


def group_totals(loaded: DataFrame, keys: Sequence[Column | str], out: str) -> DataFrame:
    """Group loaded rows by ``keys``; ``out`` is the sum of their clamped readings
    (a long, NULL when every reading is NULL).

    The readings are exploded inside the same generated-code stage and summed by
    the partial aggregate, so only one partial sum per group and task is
    shuffled.  (Per-slot sums, or one expression adding 96 readings per row,
    measured two to four times slower.)
    """
    staged = loaded.select(*keys, F.explode("readings").alias("_x"))
    return staged.groupBy(*staged.columns[:-1]).agg(F.sum(clamp("_x")).alias(out))


def detector_volume(loaded: DataFrame) -> DataFrame:
    """Detector mart (region, site, detector, date, slot sums) from loaded rows."""
    sums = slot_sums(loaded, [S.REGION, S.SITE, S.DETECTOR, "Date"])
    long = explode_slots(sums, "sums", "Hourly_Volume")
    return long.select(*S.DETECTOR_VOLUME_COLUMNS)


def region_volume(loaded: DataFrame) -> DataFrame:
    """Region mart (region, date, slot sums) from loaded rows."""
    sums = slot_sums(loaded, [S.REGION, "Date"])
    return explode_slots(sums, "sums", "Hourly_Volume").select(*S.REGION_VOLUME_COLUMNS)


def region_monthly(loaded: DataFrame) -> DataFrame:
    """Monthly mart from loaded rows."""
    keys = [S.REGION, F.year("Date").cast("int").alias("Year"), F.month("Date").cast("int").alias("Month")]
    return group_totals(loaded, keys, "Monthly_Volume")
