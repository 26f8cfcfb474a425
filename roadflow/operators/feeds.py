"""One store of quarter-hour counts from several feeds of the same detectors.

A feed gives one row per detector and day with 96 counts.  Feeds are ranked:
a slot's merged count comes from the first feed that has one, so that later
feeds only fill gaps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import feed_folder, parse_day_first
from roadflow.operators.reconcile import current_messages
from roadflow.session import cut_lineage
from roadflow.sources.changing_files import read_lines

DETECTOR_DAY = [S.SITE, S.DETECTOR, "Date"]
_RANK = 1 << 32  # above every count
_WHOLE = r"^[+-]?[0-9]+$"


def live_days(messages: DataFrame) -> DataFrame:
    """Detector days of live messages, the current reading of each slot placed in ``readings``."""
    start = F.col("interval_start")
    slot = F.floor((F.hour(start) * 60 + F.minute(start)) / S.SLOT_MINUTES)
    placed = current_messages(messages).select(
        F.col("site").alias(S.SITE), F.col("detector").alias(S.DETECTOR), F.to_date(start).alias("Date"),
        slot.alias("slot"), "volume",
    )
    # Missing slots stay NULL, and several readings of one quarter-hour count by the greatest.
    readings = [F.max(F.when(F.col("slot") == i, F.col("volume"))).alias(c) for i, c in enumerate(S.READING_COLUMNS)]
    return placed.groupBy(*DETECTOR_DAY).agg(*readings).select(*DETECTOR_DAY, F.array(*S.READING_COLUMNS).alias("readings"))


def _whole_number(name: str) -> Column:
    text = F.try_element_at("values", F.lit(name))
    return F.when(text.rlike(_WHOLE), text.try_cast("int"))


def file_days(files: DataFrame) -> DataFrame:
    """Detector days of whole CSV files (file_id, source_file, arrived_at, content), bound by header name.

    A file with an invalid date is refused whole.  Of the others, the last to
    arrive counts for each folder and Date.  Lines without a whole-number site
    or detector are left out; readings that are no whole numbers are missing.
    """
    file = F.struct(S.ARRIVED_AT, S.SOURCE_FILE, "file_id")  # in load order
    # A few rows hold much text, so they are dealt to all tasks.  The lines are stored, as dates and readings both need them.
    dealt = files.repartition("file_id").select(file.alias(S.SOURCE_FILE), "content")
    lines = cut_lineage(read_lines(dealt)).select(
        F.col(S.SOURCE_FILE).alias("file"), "values",
        parse_day_first(F.try_element_at("values", F.lit(S.RAW_DATE))).alias("Date"),
    )
    dates = lines.groupBy("file", "Date").agg(F.lit(1).alias("_any"))
    accepted = dates.withColumn("valid", F.every(F.col("Date").isNotNull()).over(Window.partitionBy("file"))).filter("valid")
    last = accepted.groupBy(feed_folder(f"file.{S.SOURCE_FILE}"), "Date").agg(F.max("file").alias("file")).select("file", "Date")
    return lines.join(last, ["file", "Date"], "left_semi").select(
        _whole_number(S.SITE).alias(S.SITE), _whole_number(S.DETECTOR).alias(S.DETECTOR), "Date",
        F.array(*[_whole_number(c) for c in S.READING_COLUMNS]).alias("readings"),
    ).filter(F.col(S.SITE).isNotNull() & F.col(S.DETECTOR).isNotNull())


def merge(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Merge detector days of ``feeds`` (name to rows with ``readings``), ordered from the most to the least trusted.

    One row per detector, Date and slot: the count and the feed it came from,
    both NULL where no feed has one.  Within a feed the greatest reading counts;
    negative ones are error codes and count as missing.
    """
    names = list(feeds)
    rows = None
    for rank, (_, days) in enumerate(feeds.items()):
        ranked = days.select(*DETECTOR_DAY, "readings", F.lit((len(names) - 1 - rank) * _RANK).alias("rank"))
        rows = ranked if rows is None else rows.unionAll(ranked)
    # The greatest sum of rank and count is the first feed's greatest count: one aggregate merges all feeds.
    reading = [F.col("readings")[i] for i in range(S.SLOTS)]
    best = [F.max(F.when(r >= 0, F.col("rank") + r)).alias(c) for r, c in zip(reading, S.READING_COLUMNS)]
    # Dealt by ranges of dates, which the aggregate keeps, so that a store by Date gets few files.
    merged = rows.repartitionByRange("Date", S.SITE, S.DETECTOR).groupBy(*DETECTOR_DAY).agg(*best)
    slots = merged.select(*DETECTOR_DAY, F.posexplode(F.array(*S.READING_COLUMNS)).alias("slot", "best"))
    feed = F.get(F.array(*map(F.lit, reversed(names))), F.shiftright("best", 32).cast("int"))
    return slots.select(*DETECTOR_DAY, "slot", (F.col("best") % _RANK).cast("int").alias("volume"), feed.alias("feed"))


def feed_shares(merged: DataFrame, names: list[str]) -> DataFrame:
    """Per detector and Date of merged counts: the slots taken from each feed, those without a count, and the day's volume."""
    taken = [F.count_if(F.col("feed") == name).cast("int").alias(f"{name}_slots") for name in names]
    return merged.groupBy(*DETECTOR_DAY).agg(
        *taken, F.count_if(F.col("feed").isNull()).cast("int").alias("missing_slots"), F.sum("volume").alias("daily_volume")
    )
