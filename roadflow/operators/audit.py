"""Audits of the delivered files: dates, refusals, lateness, repeats and re-deliveries.

All of them work from the small per-file, per-date summary of
:func:`roadflow.operators.loading.file_dates` where they can, so the wide rows are
read once, by narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import parse_day_first
from roadflow.functions.slots import readings_array
from roadflow.operators.joins import broadcast_if_small
from roadflow.operators.loading import file_manifest
from roadflow.session import cut_lineage


def parse_raw_dates(counts: DataFrame) -> DataFrame:
    """One row per distinct raw date text (NULL included): the date it names when
    valid, and how many rows and files carry it."""
    per_file = counts.groupBy(S.RAW_DATE, S.SOURCE_FILE).agg(F.count(F.lit(1)).alias("n"))
    agg = per_file.groupBy(S.RAW_DATE).agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("file_count")
    )
    parsed = parse_day_first(S.RAW_DATE)
    return agg.select(
        F.col(S.RAW_DATE).alias("raw_date"),
        parsed.alias("parsed_date"),
        parsed.isNotNull().alias("valid"),
        "row_count",
        "file_count",
    )


def refused_files(plan: DataFrame) -> DataFrame:
    """Files holding at least one invalid date, with their size and bad-row count."""
    return (
        file_manifest(plan)
        .filter(F.col("bad_rows") > 0)
        .select(S.SOURCE_FILE, S.ARRIVED_AT, F.col("row_count").cast("bigint"), F.col("bad_rows").cast("bigint"))
    )


def load_dates(plan: DataFrame) -> DataFrame:
    """Dates each accepted file loads, and whether that delivery is the one kept."""
    return plan.filter(F.col("accepted")).select(
        S.SOURCE_FILE, "folder", "Date", F.col("row_count").cast("bigint"), "kept"
    )


def late_files(plan: DataFrame) -> DataFrame:
    """Per delivered file: its date range and how many hours after its last day it arrived."""
    files = plan.groupBy(S.SOURCE_FILE).agg(
        F.first("folder").alias("folder"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.max(S.ARRIVED_AT).alias(S.ARRIVED_AT),
    )
    day_end = F.date_add("last_date", 1).cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", day_end, F.col(S.ARRIVED_AT)).cast("double") / F.lit(3.6e9)
    return files.select(
        S.SOURCE_FILE,
        "folder",
        "first_date",
        "last_date",
        S.ARRIVED_AT,
        hours.alias("hours_late"),
        F.coalesce(hours > 24, F.lit(False)).alias("late"),
        F.col(S.SOURCE_FILE).endswith("_r1.csv").alias("redelivery"),
    )


def duplicate_lines(counts: DataFrame) -> DataFrame:
    """Groups of delivered lines equal in every column (NULL equal to NULL), with their copies.

    Equal lines share (file, site, detector, date text), so those narrow keys are
    counted first and only lines whose key repeats are grouped by every column;
    the wide lines of all other keys are never shuffled.
    """
    key = [S.SOURCE_FILE, S.SITE, S.DETECTOR, S.RAW_DATE]
    repeated = (
        counts.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(*key)
    )
    # Null-safe join: a NULL date text or site still matches its own kind.
    candidates = counts.alias("_c").join(
        broadcast_if_small(cut_lineage(repeated)).alias("_k"),
        [F.col(f"_c.{c}").eqNullSafe(F.col(f"_k.{c}")) for c in key],
        "left_semi",
    )
    groups = candidates.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1).select(
        S.SITE, S.DETECTOR, S.RAW_DATE, S.SOURCE_FILE, F.col("copies").cast("bigint")
    )


def site_region_conflicts(loaded: DataFrame) -> DataFrame:
    """Sites reported under more than one region value (NULL counts as a value)."""
    pairs = loaded.select(S.SITE, S.REGION).distinct()
    per_site = pairs.groupBy(S.SITE).agg(
        F.count(F.lit(1)).cast("int").alias("region_values"),
        F.array_sort(F.collect_set(S.REGION)).alias("regions"),
        F.max(F.col(S.REGION).isNull()).alias("has_null"),
    )
    return per_site.filter(F.col("region_values") > 1)


# Stand-in for a NULL reading when readings are compared as sets of values.
_NULL_READING = -(2**31)


def redelivery_changes(counts_with_date: DataFrame, plan: DataFrame) -> DataFrame:
    """What the last accepted delivery of a (folder, Date) changed against the first.

    For every (folder, Date) held by two or more accepted files, the first
    file's and the last file's distinct lines of that Date are compared per
    (site, detector).  A key only in the last is 'added', only in the first
    'removed'; otherwise its lines differ ('changed') when its set of lines
    differs.  ``changed_slots`` counts slots whose set of readings differs
    (NULL versus a value included) and ``region_changed`` whether the set of
    regions differs; both are NULL unless changed.
    """
    accepted = plan.filter(F.col("accepted"))
    order = Window.partitionBy("folder", "Date").orderBy(F.col(S.ARRIVED_AT), F.col(S.SOURCE_FILE))
    ranked = accepted.select(
        "folder", "Date", S.SOURCE_FILE,
        F.row_number().over(order).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("folder", "Date")).alias("deliveries"),
    ).filter((F.col("deliveries") > 1) & ((F.col("pos") == 1) | (F.col("pos") == F.col("deliveries"))))
    sides = ranked.select(
        "folder", "Date", S.SOURCE_FILE,
        F.when(F.col("pos") == 1, F.lit("first")).otherwise(F.lit("last")).alias("side"),
    )
    lines = (
        counts_with_date.join(broadcast_if_small(sides), [S.SOURCE_FILE, "Date"], "inner")
        .select(
            "folder", "Date", "side", S.SITE, S.DETECTOR,
            F.transform(readings_array(), lambda x: F.coalesce(x, F.lit(_NULL_READING))).alias("r"),
            F.col(S.REGION), F.col(S.ALARMS),
        )
        .distinct()
    )
    keys = ["folder", "Date", S.SITE, S.DETECTOR]
    per_key = lines.groupBy(*keys, "side").agg(
        F.array_sort(F.collect_list(F.struct("r", S.REGION, S.ALARMS))).alias("lines")
    )
    first = per_key.filter(F.col("side") == "first").select(*keys, F.col("lines").alias("a"))
    last = per_key.filter(F.col("side") == "last").select(*keys, F.col("lines").alias("b"))
    both = first.join(last, keys, "full_outer")

    def slot_values(arr, i):
        return F.array_sort(F.array_distinct(F.transform(arr, lambda line: line["r"][i])))

    def regions(arr):
        return F.array_sort(F.array_distinct(
            F.transform(arr, lambda line: F.coalesce(line[S.REGION], F.lit("\u0000null")))
        ))

    slot_diff = F.size(F.filter(
        F.sequence(F.lit(0), F.lit(S.SLOTS - 1)),
        lambda i: ~(slot_values(F.col("a"), i) == slot_values(F.col("b"), i)),
    )).cast("int")
    changed = F.col("a").isNotNull() & F.col("b").isNotNull()
    status = (
        F.when(F.col("a").isNull(), F.lit("added"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    out = both.filter(~F.col("a").eqNullSafe(F.col("b"))).select(
        *keys,
        status.alias("status"),
        F.when(changed, slot_diff).alias("changed_slots"),
        F.when(changed, ~(regions(F.col("a")) == regions(F.col("b")))).alias("region_changed"),
    )
    return out
