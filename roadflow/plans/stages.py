"""The three stages and the runs built from them.

``ingest``        delivered lines -> raw store (refusals, folder-date replacement)
``build_star``    raw store -> fact (partitioned by Date) and four dimensions
``build_marts``   stored fact -> four marts

and the runs ``full_rebuild``, ``daily_refresh``, ``backfill`` and
``rewrite_fact_layout``.  Each stage raises on failure, so a run stops at the
first failed stage.  Writes are idempotent: a stage rerun after a failure
writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.operators import loading, marts, register as lanes, star
from roadflow.operators.joins import BROADCAST_ROW_LIMIT
from roadflow.plans.store import TableStore
from roadflow.session import cut_lineage

LOAD_LOG = "_load_log"
FEED = "feed_folder"
BYTES_PER_TASK = 1 << 20  # stored bytes of the fact, about one a row; a row takes some hundred in memory
RAW_PARTITIONS = ("Date", FEED)


# Raw layer ----------------------------------------------------------------------------

def read_raw(store: TableStore) -> DataFrame:
    """Loaded rows as stored, in the loaded-row column layout."""
    raw = store.read(S.RAW_TABLE)
    extras = [c for c in raw.columns if c not in S.LOADED_COLUMNS and c != FEED]
    return raw.select(*S.LOADED_COLUMNS, *extras)


def ingest(store: TableStore, counts: DataFrame) -> dict:
    """Load delivered lines (any number of files) into the raw store.

    A file holding an invalid date is refused whole and recorded in
    ``refused_files``.  For each (folder, Date), the rows of the latest accepted
    delivery (by arrival time, then file name), among this batch and every file
    loaded before, are what the store keeps; only folder-dates won by a file of
    this batch are rewritten.  Loading the same files again leaves the same
    store.  Returns counts of files accepted, refused and folder-dates replaced.
    """
    spark = store.spark
    if counts.isEmpty():
        return {"accepted_files": 0, "refused_files": 0, "replaced": []}
    plan = loading.load_plan(counts)
    refused = loading.file_manifest(plan).filter(~F.col("accepted")).select(
        S.SOURCE_FILE, "folder", S.ARRIVED_AT, "row_count", "bad_rows"
    )
    candidates = plan.filter(F.col("accepted")).select("folder", "Date", S.SOURCE_FILE, S.ARRIVED_AT, "row_count")
    history = store.read_or_none(LOAD_LOG)
    pool = candidates if history is None else candidates.unionByName(history)
    # A file name that arrived again counts with its latest arrival.
    last = F.max(F.struct(S.ARRIVED_AT, "row_count")).alias("last")
    pool = cut_lineage(pool.groupBy("folder", "Date", S.SOURCE_FILE).agg(last).select("folder", "Date", S.SOURCE_FILE, "last.*"))
    latest = Window.partitionBy("folder", "Date").orderBy(F.col(S.ARRIVED_AT).desc(), F.col(S.SOURCE_FILE).desc())
    best = pool.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
    # A file name that was delivered again later keeps the later delivery's rows.
    here = candidates.select(*(F.col(c).alias(f"_{c}") for c in (S.SOURCE_FILE, "Date", S.ARRIVED_AT))).distinct()
    same = (F.col(S.SOURCE_FILE) == F.col(f"_{S.SOURCE_FILE}")) & (F.col("Date") == F.col("_Date"))
    same = same & F.col(S.ARRIVED_AT).eqNullSafe(F.col(f"_{S.ARRIVED_AT}"))
    winners = cut_lineage(best.join(here, same, "left_semi").select(S.SOURCE_FILE, "Date", "folder"))
    replaced = [(r["folder"], r["Date"]) for r in winners.select("folder", "Date").collect()]
    if replaced or not store.exists(S.RAW_TABLE):
        # With no winner this only creates the (empty) raw table on first use.
        rows = loading.select_loaded(loading.with_date(counts), winners.select(S.SOURCE_FILE, "Date"))
        rows = rows.withColumn(FEED, F.regexp_extract(S.SOURCE_FILE, r"^(.*)/", 1))
        store.overwrite_partitions(S.RAW_TABLE, rows, RAW_PARTITIONS)
    store.write(LOAD_LOG, pool)
    known = store.read_or_none(S.REFUSED_TABLE)
    refused = cut_lineage(refused)
    n_refused = refused.count()
    new = refused if known is None else refused.subtract(known.select(refused.columns))
    if n_refused and not new.isEmpty():
        store.append(S.REFUSED_TABLE, new)
    accepted = candidates.select(S.SOURCE_FILE).distinct().count()
    return {"accepted_files": accepted, "refused_files": n_refused, "replaced": replaced}


def ingest_csv_files(
    store: TableStore,
    files: Iterable[tuple[str, dt.datetime | None]],
    sources: dict[str, str] | None = None,
) -> dict:
    """Read delivered CSV files (path, arrival time) by header and load them.

    Every file is checked for its required columns before anything is loaded.
    Files with different header layouts are read one by one and combined by
    column name.  ``sources`` maps a path to the ``source_file`` name to record
    (by default the path itself).
    """
    from roadflow.sources.csv_files import read_daily_csvs

    combined = read_daily_csvs(store.spark, files, sources)
    if combined is None:
        return {"accepted_files": 0, "refused_files": 0, "replaced": []}
    return ingest(store, combined)


# Star layer ---------------------------------------------------------------------------

def _date_filter(df: DataFrame, dates: Sequence[dt.date] | None) -> DataFrame:
    if dates is None:
        return df
    return df.filter(F.col("Date").isin(list(dates)))


def build_star(store: TableStore, dates: Sequence[dt.date] | None = None, register: DataFrame | None = None) -> None:
    """Write the fact and the four dimensions from the raw store.

    Without ``dates`` every star table is replaced whole.  With ``dates`` only
    the fact partitions of those dates are rewritten (dates no longer loaded
    are emptied), and the dimensions, which are small, are rebuilt whole.
    A dimension write that would change the stored schema is refused.  With a
    ``register`` the detector dimension carries the current lane metadata.
    """
    raw = read_raw(store)
    fact = star.fact(_date_filter(raw, dates))
    if dates is None:
        store.write(S.FACT_TABLE, fact, ("Date",), rules=star.FACT_RULES)
    elif dates:
        if not store.is_partitioned(S.FACT_TABLE, "Date"):  # as in a Z-ordered layout
            store.write(S.FACT_TABLE, read_fact(store), ("Date",), rules=star.FACT_RULES)
        store.replace_partitions(S.FACT_TABLE, fact, "Date", dates)
    dims = star.dimensions(raw)
    if register is not None:
        dims["dim_detector"] = lanes.enrich_dim_detector(dims["dim_detector"], register)
    for name, dim in dims.items():
        store.write(name, dim, keep_schema=True)


# Marts layer --------------------------------------------------------------------------

def mart_partitions(store: TableStore, dates: Sequence[dt.date] | None = None, bytes_each: int = BYTES_PER_TASK) -> int:
    """Partitions for the shuffle of the fact's rows of ``dates``: more for more bytes, at least the session's number."""
    least = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    by_date = dates is not None and store.is_partitioned(S.FACT_TABLE, "Date")
    size = store.bytes_of(S.FACT_TABLE, "Date", dates) if by_date else store.bytes_of(S.FACT_TABLE)
    return max(least, -(-size // bytes_each))


def build_marts(store: TableStore, dates: Sequence[dt.date] | None = None, bands=S.CONGESTION_BANDS) -> None:
    """Write the four marts from the stored fact.

    The fact is aggregated once, into the detector mart; the region mart and the
    congestion mart are derived from the stored detector mart and the monthly
    mart from the stored region mart.  With ``dates`` only those dates'
    partitions are rewritten and the monthly mart (one row per region and
    month) is recomputed for their months from the stored region mart.
    """
    fact = _date_filter(store.read(S.FACT_TABLE), dates)
    repeated = cut_lineage(marts.repeated_days(fact))
    if repeated.count() <= BROADCAST_ROW_LIMIT:
        detector = marts.detector_volume_by_days(fact, repeated)
    else:
        # Most rows have to meet others: range-partitioning on (Date, site,
        # detector) satisfies the aggregation's clustering with one shuffle,
        # balances by sampling, and lets each task write only a few date folders.
        detector = marts.detector_volume(star.dealt_by_day(fact, mart_partitions(store, dates)))
    names = dict(zip(("region", "detector", "monthly", "flags"), S.MART_TABLES))
    if dates is None:
        store.write(names["detector"], detector, ("Date",))
    elif dates:
        store.replace_partitions(names["detector"], detector, "Date", dates)
    stored_detector = _date_filter(store.read(names["detector"]), dates)
    derived = marts.marts_from_detector_volume(stored_detector, bands)
    for key in ("region", "flags"):
        frame = derived[names[key]]
        if dates is None:
            store.write(names[key], frame, ("Date",))
        elif dates:
            store.replace_partitions(names[key], frame, "Date", dates)
    region = store.read(names["region"]).select(*S.REGION_VOLUME_COLUMNS)
    if dates is None:
        store.write(names["monthly"], marts.region_monthly(region))
    elif dates:
        months = sorted({(d.year, d.month) for d in dates})
        touched = F.struct(F.year("Date"), F.month("Date")).isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
        other = ~F.struct("Year", "Month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
        kept = store.read(names["monthly"]).filter(other)
        store.write(names["monthly"], kept.unionByName(marts.region_monthly(region.filter(touched))))


def read_mart(store: TableStore, name: str) -> DataFrame:
    columns = {
        "traffic_gold_region_hourly": S.REGION_VOLUME_COLUMNS,
        "traffic_gold_detector_hourly": S.DETECTOR_VOLUME_COLUMNS,
        "traffic_gold_region_monthly": S.REGION_MONTHLY_COLUMNS,
        "traffic_gold_congestion_flags": S.CONGESTION_COLUMNS,
    }[name]
    return store.read(name).select(*columns)


def read_fact(store: TableStore) -> DataFrame:
    return store.read(S.FACT_TABLE).select(*S.FACT_COLUMNS)


# Runs ---------------------------------------------------------------------------------

def full_rebuild(store: TableStore, counts: DataFrame, register: DataFrame | None = None) -> dict:
    """Raw store, star schema and marts from delivered lines, storage empty or not."""
    summary = ingest(store, counts)
    build_star(store, register=register)
    build_marts(store)
    return summary


def daily_refresh(store: TableStore, new_counts: DataFrame, register: DataFrame | None = None) -> list[dt.date]:
    """Load newly arrived lines, then update the fact and marts for replaced dates only."""
    summary = ingest(store, new_counts)
    dates = sorted({day for _, day in summary["replaced"]})
    if dates:
        build_star(store, dates, register)
        build_marts(store, dates)
    return dates


def backfill(store: TableStore, first: dt.date, last: dt.date, register: DataFrame | None = None) -> list[dt.date]:
    """Rebuild the fact and marts for loaded dates from ``first`` to ``last`` inclusive."""
    raw_dates = read_raw(store).select("Date").filter(F.col("Date").between(first, last)).distinct()
    fact = store.read_or_none(S.FACT_TABLE)
    stored = [] if fact is None else [
        r[0] for r in fact.select("Date").filter(F.col("Date").between(first, last)).distinct().collect()
    ]
    dates = sorted({r[0] for r in raw_dates.collect()} | set(stored))
    if dates:
        build_star(store, dates, register)
        build_marts(store, dates)
    return dates


def rewrite_fact_layout(store: TableStore, partitions: int | None = None) -> str:
    """Rewrite the fact partitioned by Date and clustered by site, detector and slot.

    Range partitioning on (Date, site, detector) samples the keys, so a date or
    site holding most rows is split over several tasks; each task sorts its
    rows, which gives tight Parquet min/max statistics for site filters.  The
    new version replaces the old one only once it is complete.
    """
    fact = read_fact(store)
    n = partitions or mart_partitions(store)
    clustered = star.with_labels(star.dealt_by_day(fact, n)).sortWithinPartitions(
        "Date", S.SITE, S.DETECTOR, "Hour"
    )
    return store.write(S.FACT_TABLE, clustered, ("Date",), rules=star.FACT_RULES)


def reset_layer(store: TableStore, layer: str) -> list[tuple[str, bool]]:
    """Drop the stored tables of one layer (raw, star or marts); others stay."""
    if layer not in S.LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {sorted(S.LAYERS)}")
    dropped = [(name, store.drop(name)) for name in S.LAYERS[layer]]
    if layer == "raw":
        store.drop(LOAD_LOG)  # else the files could not be loaded again; the record of refused files stays
    return dropped
