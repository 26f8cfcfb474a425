"""Loading rules for delivered daily files.

Files load in order of ``arrived_at``, then ``source_file``.  A file that holds
any invalid date is refused whole.  An accepted file replaces, for every Date it
holds, all earlier loaded rows of that Date from the same feed folder.  So the
final loaded rows are exactly the rows whose (folder, Date) was last delivered
by their own file.

That rule is evaluated declaratively: a small per-file, per-date summary is
computed from three narrow columns, the winning file of each (folder, Date) is
picked with a window over that summary, and the wide rows are semi-joined to the
winners (broadcast when the winner list is of a checked size).  No wide row is
shuffled, and a day or file holding most of the rows causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import feed_folder, parse_day_first
from roadflow.functions.slots import readings_array
from roadflow.operators.joins import broadcast_if_small
from roadflow.session import cut_lineage


def with_date(counts: DataFrame) -> DataFrame:
    """Add ``Date``: the day-first date of ``QT_INTERVAL_COUNT``, NULL when invalid."""
    return counts.withColumn("Date", parse_day_first(S.RAW_DATE))


def file_dates(counts: DataFrame) -> DataFrame:
    """One row per (source_file, Date) delivered, an invalid date being a NULL Date.

    Columns: source_file, Date, folder, arrived_at, row_count (rows of that Date),
    file_rows and bad_rows (rows and invalid-date rows of the whole file),
    accepted (the file holds no invalid date) and kept (accepted, and no later
    accepted file of the same folder holds that Date).
    """
    keyed = counts.select(S.SOURCE_FILE, S.ARRIVED_AT, parse_day_first(S.RAW_DATE).alias("Date"))
    per_date = keyed.groupBy(S.SOURCE_FILE, "Date").agg(
        F.max(S.ARRIVED_AT).alias(S.ARRIVED_AT), F.count(F.lit(1)).alias("row_count")
    )
    per_file = Window.partitionBy(S.SOURCE_FILE)
    summary = (
        per_date.withColumn(S.ARRIVED_AT, F.max(S.ARRIVED_AT).over(per_file))
        .withColumn("file_rows", F.sum("row_count").over(per_file))
        .withColumn(
            "bad_rows",
            F.sum(F.when(F.col("Date").isNull(), F.col("row_count")).otherwise(F.lit(0))).over(per_file),
        )
        .withColumn("folder", feed_folder(S.SOURCE_FILE))
        .withColumn("accepted", F.col("bad_rows") == 0)
    )
    latest_first = Window.partitionBy("folder", "Date", "accepted").orderBy(
        F.col(S.ARRIVED_AT).desc(), F.col(S.SOURCE_FILE).desc()
    )
    return summary.withColumn(
        "kept", F.col("accepted") & (F.row_number().over(latest_first) == 1)
    ).select(
        S.SOURCE_FILE, "Date", "folder", S.ARRIVED_AT, "row_count", "file_rows", "bad_rows",
        "accepted", "kept",
    )


def load_plan(counts: DataFrame) -> DataFrame:
    """:func:`file_dates`, materialized in the checkpoint folder for reuse."""
    return cut_lineage(file_dates(counts))


def file_manifest(plan: DataFrame) -> DataFrame:
    """One row per delivered file: folder, arrived_at, row_count, bad_rows, accepted."""
    return plan.groupBy(S.SOURCE_FILE).agg(
        F.first("folder").alias("folder"),
        F.max(S.ARRIVED_AT).alias(S.ARRIVED_AT),
        F.max("file_rows").alias("row_count"),
        F.max("bad_rows").alias("bad_rows"),
        F.min("accepted").alias("accepted"),
    )


def select_loaded(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Keep the rows whose (source_file, Date) is a winning delivery.

    ``rows`` must carry ``Date``.  Output columns follow the loaded-row layout:
    the input columns with the 96 readings gathered into ``readings`` (slot
    order, NULLs kept), then ``Date``; extra input columns follow at the end.
    """
    kept = rows.join(broadcast_if_small(winners), [S.SOURCE_FILE, "Date"], "left_semi")
    known = set(S.READING_COLUMNS) | set(S.LOADED_COLUMNS)
    extras = [c for c in rows.columns if c not in known]
    return kept.select(
        F.col(S.SITE).cast("int").alias(S.SITE),
        F.col(S.RAW_DATE),
        F.col(S.DETECTOR).cast("int").alias(S.DETECTOR),
        readings_array().alias("readings"),
        F.col(S.REGION),
        F.col(S.ALARMS).cast("int").alias(S.ALARMS),
        F.col(S.SOURCE_FILE),
        F.col(S.ARRIVED_AT),
        F.col("Date"),
        *[F.col(c) for c in extras],
    )


def loaded_rows(counts: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """The final loaded rows of a set of delivered lines (see module docstring).

    Repeated lines are kept and values are unchanged (no clamp, no trimming).
    """
    plan = load_plan(counts) if plan is None else plan
    winners = plan.filter(F.col("kept")).select(S.SOURCE_FILE, "Date")
    return select_loaded(with_date(counts), winners)
