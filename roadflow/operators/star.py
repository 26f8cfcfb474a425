"""Star schema: the quarter-hour fact and the four dimensions.

The fact is one row per loaded row and slot, exactly 96 per row, NULL readings
and repeated rows kept.  It is a single narrow pipeline (scan, generate,
project) with no shuffle.  The dimensions are derived from the loaded rows,
which hold the same keys as the fact with 96 times fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import day_name, is_weekday
from roadflow.functions.slots import clamp, detector_id, fact_id, time_label

FACT_KEYS = ("Date", S.SITE, S.DETECTOR, S.REGION)

# A hash can't be compressed: in each row it would take thirty times the space of all other columns.
FACT_RULES = {
    "Fact_ID": f"sha2(concat_ws('-', CAST({S.SITE} AS STRING), date_format(Date, 'yyyy-MM-dd'),"
               f" CAST({S.DETECTOR} AS STRING), CAST(Hour AS STRING)), 256)",
}


def fact(loaded: DataFrame) -> DataFrame:
    """Quarter-hour fact rows from loaded rows (``readings`` array layout).

    ``Volume`` is the slot's reading with negatives set to 0 (NULL kept),
    ``Hour`` the slot number 0..95, ``Time_Label`` its start ``HH:mm`` and
    ``Fact_ID`` the SHA-256 of site, date, detector and slot.
    """
    long = loaded.select(
        S.SITE, "Date", S.DETECTOR, S.REGION,
        F.posexplode("readings").alias("Hour", "reading"),
    )
    return with_labels(long.withColumn("Volume", clamp("reading")))


def with_labels(slots: DataFrame) -> DataFrame:
    """The fact's columns from its keys, ``Hour`` and ``Volume``."""
    return slots.select(
        F.col(S.SITE),
        F.col("Date"),
        F.col(S.DETECTOR),
        F.col(S.REGION),
        F.col("Volume"),
        F.col("Hour").cast("int").alias("Hour"),
        time_label("Hour").alias("Time_Label"),
        fact_id(S.SITE, "Date", S.DETECTOR, "Hour").alias("Fact_ID"),
    )


def dealt_by_day(fact: DataFrame, partitions: int) -> DataFrame:
    """The fact's keys, Hour and Volume, dealt to tasks by ranges of Date, site and detector.

    Hour and Volume travel as one number: rows of the same detector and day then
    differ in a few bytes next to each other, which compress to half the space.
    """
    reading = F.coalesce("Volume", F.lit(-1)).cast("bigint") * 128 + F.col("Hour")  # a stored Volume is never negative
    rows = fact.select(*FACT_KEYS, reading.alias("reading")).repartitionByRange(partitions, "Date", S.SITE, S.DETECTOR)
    volume = F.shiftright("reading", 7).cast("int")
    return rows.select(
        *FACT_KEYS, F.col("reading").bitwiseAND(F.lit(127)).cast("int").alias("Hour"), F.when(volume >= 0, volume).alias("Volume"))


def dim_region(rows: DataFrame) -> DataFrame:
    """Distinct region values exactly as reported; NULL and '' are rows of their own."""
    return rows.select(S.REGION).distinct()


def dim_site(rows: DataFrame) -> DataFrame:
    """Distinct (site, region) pairs; a site seen in two regions has two rows."""
    return rows.select(S.SITE, S.REGION).distinct()


def dim_time(rows: DataFrame) -> DataFrame:
    """Observed dates times the 96 slots, with calendar attributes."""
    dates = rows.select("Date").distinct()
    return dates.select(
        F.col("Date"), F.explode(F.sequence(F.lit(0), F.lit(S.SLOTS - 1))).alias("Hour")
    ).select(
        "Date",
        F.col("Hour").cast("int").alias("Hour"),
        F.year("Date").cast("int").alias("Year"),
        F.month("Date").cast("int").alias("Month"),
        day_name("Date").alias("DayOfWeek"),
        is_weekday("Date").alias("WeekdayFlag"),
    )


def dim_detector(rows: DataFrame) -> DataFrame:
    """Distinct (site, detector) pairs with a stable id and empty lane attributes."""
    pairs = rows.select(S.SITE, S.DETECTOR).distinct()
    return pairs.select(
        S.SITE,
        S.DETECTOR,
        detector_id(S.SITE, S.DETECTOR).alias("Detector_ID"),
        F.lit(None).cast("string").alias("Lane_Type"),
        F.lit(None).cast("string").alias("Movement_Direction"),
        F.lit(None).cast("string").alias("Description"),
    )


def dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions by table name."""
    return {
        "dim_region": dim_region(rows),
        "dim_site": dim_site(rows),
        "dim_time": dim_time(rows),
        "dim_detector": dim_detector(rows),
    }
