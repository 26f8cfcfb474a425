"""Z-ordered files, loading in any order, estimates for gaps and detector counts over ranges of dates."""

import datetime as dt
import hashlib
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roadflow import schema as S
from roadflow.operators import filling, loading, sketches, spread, star
from roadflow.plans import queries, stages
from roadflow.plans.store import TableStore
from roadflow.sources import tables


@pytest.fixture(scope="module")
def loaded(spark):
    return queries.loaded(spark, data_dir("sf0.001"))


def delivery(spark, day, base, arrived, name="feed/VSDATA_20250501.csv"):
    """A made-up file of three detectors for one date."""
    rows = [(7, day, d, *[base] * S.SLOTS, "R1", 0, name, arrived) for d in (1, 2, 3)]
    columns = [S.SITE, S.RAW_DATE, S.DETECTOR, *S.READING_COLUMNS, S.REGION, S.ALARMS, S.SOURCE_FILE, S.ARRIVED_AT]
    kinds = dict.fromkeys([S.RAW_DATE, S.REGION, S.SOURCE_FILE], "string") | {S.ARRIVED_AT: "timestamp_ntz"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'int')}" for c in columns))


def test_newest_delivery_wins_in_any_order(spark, scratch):
    versions = [delivery(spark, "01/05/2025", base, dt.datetime(2025, 5, base)) for base in (2, 3, 4)]
    for number, order in enumerate(itertools.permutations(range(3))):
        store = TableStore(spark, f"{scratch}/{number}")
        for k in (*order, order[0]):
            stages.ingest(store, versions[k])
        assert [r["readings"][0] for r in stages.read_raw(store).collect()] == [4] * 3, order


def test_dealing_the_fact_keeps_every_reading(spark):
    day = dt.date(2025, 1, 2)
    rows = [(1, day, 2, None, None, 0), (1, day, 2, "CTY1", 0, 95), (1, day, 3, "CTY1", 2**31 - 1, 95), (1, day, 3, "CTY1", 7, 1), (1, day, 3, "CTY1", 7, 1)]
    fact = spark.createDataFrame(rows, f"{S.SITE} int, Date date, {S.DETECTOR} int, {S.REGION} string, Volume int, Hour int")
    dealt = star.dealt_by_day(fact, 2)
    assert dict(dealt.dtypes) == dict(fact.dtypes)
    assert sorted(dealt.select(*fact.columns).collect(), key=repr) == sorted(fact.collect(), key=repr)


def test_tasks_read_few_files_of_count_lines(spark, scratch):
    spark.range(0, 6_000_000, 1, 12).select(F.rand(1)).write.parquet(f"{scratch}/detector_counts.parquet")  # 12 files of 4 MB
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert tables.detector_counts(spark, scratch).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_mart_tasks_follow_the_dates_built(spark, scratch):
    store = TableStore(spark, scratch)
    days = [delivery(spark, f"{d:02d}/05/2025", 2, dt.datetime(2025, 5, 20), f"feed/{d}.csv") for d in range(1, 9)]
    stages.ingest(store, days[0])
    stages.build_star(store)
    one = stages.mart_partitions(store, [dt.date(2025, 5, 1)], bytes_each=100)
    for more in days[1:]:
        stages.ingest(store, more)
    stages.build_star(store, [dt.date(2025, 5, d) for d in range(2, 9)])
    assert stages.mart_partitions(store, [dt.date(2025, 5, 1)], bytes_each=100) == one < stages.mart_partitions(store, bytes_each=100)


def test_estimates_beat_the_slot_mean(loaded):
    found = filling.hidden_reading_error(loaded).first()
    assert found["hidden"] > 4_000 and found["estimate_error"] < 0.7 * found["mean_error"]


def test_estimates_fill_exactly_the_gaps(spark, loaded):
    gaps = filling.fill_missing_readings(loaded)
    keys = [S.SITE, S.DETECTOR, F.year("Date").alias("Year"), F.month("Date").alias("Month")]
    found = {tuple(r)[:4]: r["n"] for r in gaps.groupBy(*keys).agg(F.count("*").alias("n")).collect()}
    expected = {tuple(r)[:4]: r["expected_slots"] - r["arrived_slots"] for r in queries.detector_uptime(spark, data_dir("sf0.001")).collect()}
    assert found == {k: n for k, n in expected.items() if n}
    assert gaps.select(S.SITE, S.DETECTOR, "Date", "Hour").distinct().count() == gaps.count()
    assert gaps.filter("estimated_volume < 0 OR isnan(estimated_volume) OR estimated_volume IS NULL").isEmpty()


def test_detector_without_readings_has_no_estimate(spark):
    day = dt.date(2025, 5, 1)
    rows = [(1, 1, day, [None] * 95 + [-3]), (1, 2, day, [5] * 95 + [None]), (1, 3, day, [0] * 95 + [None])]
    frame = spark.createDataFrame(rows, f"{S.SITE} int, {S.DETECTOR} int, Date date, readings array<int>")
    found = {(r[S.DETECTOR], r["Hour"]): r["estimated_volume"] for r in filling.fill_missing_readings(frame).collect()}
    assert len(found) == 98 and found[1, 0] is None and found[2, 95] == pytest.approx(5, abs=1) and found[3, 95] == pytest.approx(0, abs=1)


def test_detector_without_gaps_has_no_rows(spark):
    day = dt.date(2025, 5, 1)
    frame = spark.createDataFrame([(1, 1, day, [5] * 96)], f"{S.SITE} int, {S.DETECTOR} int, Date date, readings array<int>")
    assert filling.fill_missing_readings(frame).collect() == []


def test_distinct_detectors_of_ranges(spark, loaded):
    found = sketches.distinct_detectors_any_range(sketches.daily_detector_sketches(loaded)).collect()
    days = {}
    for r in loaded.select(F.upper(F.trim(S.REGION)).alias("region"), "Date", S.SITE, S.DETECTOR).distinct().collect():
        days.setdefault(r["region"], {}).setdefault(r["Date"], set()).add((r[S.SITE], r[S.DETECTOR]))
    assert len(found) == sum(len(d) * (len(d) + 1) // 2 for d in days.values())
    for region, first, last, estimate in found:
        exact = len(set().union(*(seen for day, seen in days[region].items() if first <= day <= last)))
        assert abs(estimate - exact) <= 0.05 * exact


def test_congestion_spread_in_parts(spark):
    # Made-up sites: 2 and 3 follow 1 by one and two slots, over the middle of the day; 4 follows too late, 5 at the same time.
    starts = {1: 47, 2: 48, 3: 49, 4: 50, 5: 47}
    rows = [("R", site, 1, dt.date(2025, 5, d), [60 if slot == at else 5 for slot in range(S.SLOTS)]) for site, at in starts.items() for d in range(1, 7)]
    slots = spark.createDataFrame(rows, f"{S.REGION} string, {S.SITE} int, {S.DETECTOR} int, Date date, sums array<bigint>")
    for sites_each in (1, 100):
        found = spread.congestion_spread(slots, sites_each=sites_each).collect()
        assert {(r["from_site"], r["to_site"]) for r in found} == {(1, 2), (1, 3), (5, 2), (5, 3), (2, 3), (2, 4), (3, 4)}
        assert {tuple(r)[3:] for r in found} == {(6, 6, 1.0)} and {r["region_key"] for r in found} == {"R"}


def test_percentiles_keep_a_sketch_for_each_of_many_regions(spark, monkeypatch):
    name = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before, seen = spark.conf.get(name), []
    monkeypatch.setattr(sketches, "cut_lineage", lambda df: seen.append(int(spark.conf.get(name))) or df)
    frame = spark.createDataFrame([(f"R{n}", [n] * S.SLOTS) for n in range(300)], f"{S.REGION} string, readings array<int>")
    found = sketches.approx_volume_percentiles(frame).collect()
    assert {tuple(r) for r in found} == {(f"R{n}", 96, n, n, n) for n in range(300)}
    assert seen[0] >= 300 and spark.conf.get(name) == before
