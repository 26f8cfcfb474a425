"""Pipeline runs over a folder of delivered tables, each into a fresh store.

Each function builds the layers it needs from ``detector_counts`` into a new
store under the session's shared checkpoint folder, runs its stage, and
returns the stored result read back.  The store goes with the application.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.operators import feeds, loading, sketches
from roadflow.plans import checks, stages, zorder
from roadflow.plans.store import TableStore
from roadflow.session import new_scratch
from roadflow.sources import changing_files, tables

DETECTOR_SKETCHES = "region_detector_sketches"
MERGED_COUNTS = "merged_counts"
DEFAULT_REFRESH_CUTOFF = dt.datetime(2025, 2, 1)
DEFAULT_BACKFILL = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def new_store(spark: SparkSession) -> TableStore:
    """A new, empty store in the shared scratch space of the cluster."""
    return TableStore(spark, f"{new_scratch(spark)}/store")


def _rebuilt(spark: SparkSession, folder: str) -> TableStore:
    store = new_store(spark)
    stages.full_rebuild(store, tables.detector_counts(spark, folder))
    return store


def ingest_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered file into an empty raw store; the stored loaded rows."""
    store = new_store(spark)
    stages.ingest(store, tables.detector_counts(spark, folder))
    return stages.read_raw(store).select(*S.LOADED_COLUMNS)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then build the star schema; the stored fact."""
    store = new_store(spark)
    stages.ingest(store, tables.detector_counts(spark, folder))
    stages.build_star(store)
    return stages.read_fact(store)


def build_gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load, star schema and marts; the stored congestion mart."""
    return stages.read_mart(_rebuilt(spark, folder), S.MART_TABLES[3])


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain from empty storage; the stored monthly mart."""
    return stages.read_mart(_rebuilt(spark, folder), S.MART_TABLES[2])


# Volume and detectors per lane type, direction, month and kind of day.
LANE_REPORT = """
SELECT d.Lane_Type, d.Movement_Direction, t.Year, t.Month, t.WeekdayFlag,
       sum(f.Volume) AS total_volume,
       count(DISTINCT struct(f.NB_SCATS_SITE, f.NB_DETECTOR)) AS detectors
FROM traffic_silver_fact f
JOIN dim_detector d ON d.NB_SCATS_SITE = f.NB_SCATS_SITE AND d.NB_DETECTOR = f.NB_DETECTOR
JOIN dim_time t ON t.Date = f.Date AND t.Hour = f.Hour
GROUP BY ALL
"""


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain with lane metadata, all tables readable by name in SQL; a report by lane over those names."""
    store = new_store(spark)
    stages.full_rebuild(store, tables.detector_counts(spark, folder), tables.detector_register(spark, folder))
    store.publish([name for layer in S.LAYERS.values() for name in layer])
    return spark.sql(LANE_REPORT)


def load_changing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV files of changing layouts into one table; its columns with their types and fill."""
    return changing_files.load(new_store(spark), tables.delivered_files(spark, folder))


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Store every detector's quarter-hour counts, taken from the daily files, then the live stream, then the
    contractor's files; per detector and day, how many slots each feed gave."""
    store = new_store(spark)
    ranked = {
        "file": loading.loaded_rows(tables.detector_counts(spark, folder)),
        "live": feeds.live_days(tables.detector_stream(spark, folder)),
        "contractor": feeds.file_days(tables.delivered_files(spark, folder)),
    }
    store.write(MERGED_COUNTS, feeds.merge(ranked), ["Date"])
    return feeds.feed_shares(store.read(MERGED_COUNTS), list(ranked))


def daily_refresh(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_REFRESH_CUTOFF) -> DataFrame:
    """Build from files that arrived before ``cutoff``, then refresh with the rest;
    the stored region mart."""
    counts = tables.detector_counts(spark, folder)
    store = new_store(spark)
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")  # no time zone applies
    stages.full_rebuild(store, counts.filter(F.col(S.ARRIVED_AT) < at))
    stages.daily_refresh(store, counts.filter(F.col(S.ARRIVED_AT) >= at))
    return stages.read_mart(store, S.MART_TABLES[0])


def backfill_date_range(
    spark: SparkSession, folder: str, first: dt.date = DEFAULT_BACKFILL[0], last: dt.date = DEFAULT_BACKFILL[1]
) -> DataFrame:
    """Full build, then a rebuild of ``first``..``last``; the detector mart in range."""
    store = _rebuilt(spark, folder)
    stages.backfill(store, first, last)
    mart = stages.read_mart(store, S.MART_TABLES[1])
    return mart.filter(F.col("Date").between(F.lit(first), F.lit(last)))


def fact_layout_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Star schema, then the fact rewritten clustered; the rewritten fact."""
    store = new_store(spark)
    stages.ingest(store, tables.detector_counts(spark, folder))
    stages.build_star(store)
    stages.rewrite_fact_layout(store)
    return stages.read_fact(store)


def zorder_fact(spark: SparkSession, folder: str, least_files: int = 128) -> DataFrame:
    """Star schema, then the fact rewritten in Z-order; how many files a read by one site, slot or date opens."""
    store = new_store(spark)
    stages.ingest(store, tables.detector_counts(spark, folder))
    stages.build_star(store)
    zorder.rewrite_fact(store, least_files=least_files)
    return zorder.files_to_open(store.read(S.FACT_TABLE))


def distinct_detectors_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch of the reporting detectors per region and date, then answer every range of dates from them."""
    store = new_store(spark)
    store.write(DETECTOR_SKETCHES, sketches.daily_detector_sketches(loading.loaded_rows(tables.detector_counts(spark, folder))))
    return sketches.distinct_detectors_any_range(store.read(DETECTOR_SKETCHES))


def reset_layer(spark: SparkSession, folder: str, layer: str = "marts") -> DataFrame:
    """Full build, then drop one layer; which tables existed before the reset."""
    store = _rebuilt(spark, folder)
    dropped = stages.reset_layer(store, layer)
    return spark.createDataFrame(dropped, "table_name string, existed boolean")


def check_tables(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_tables(_rebuilt(spark, folder))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_row_counts(_rebuilt(spark, folder))


def check_distinct_regions(spark: SparkSession, folder: str, expected: int = 2) -> DataFrame:
    return checks.check_distinct_regions(_rebuilt(spark, folder), expected)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_columns(_rebuilt(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.quality_report(_rebuilt(spark, folder))
