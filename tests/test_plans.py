"""Physical plans have the intended shape: no needless shuffles, UDFs or wide scans."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from conftest import data_dir
from roadflow import schema as S
from roadflow import session
from roadflow.operators import loading, marts, star, wide
from roadflow.plans import queries, stages
from roadflow.plans.store import TableStore
from roadflow.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_shuffles_nothing(spark):
    fact = star.fact(queries.loaded(spark, data_dir("sf0.001")))
    plan = physical(fact)
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_slot_marts_run_in_the_jvm_with_one_shuffle(spark):
    plan = physical(queries.region_volume(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_sums_of_larger_tables_are_merged_by_more_tasks(spark, monkeypatch):
    def merging_tasks() -> int:
        plan = physical(queries.detector_volume(spark, data_dir("sf0.001")))
        return max(int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", plan))

    assert merging_tasks() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "MERGE_BYTES", 1_000)  # as if the table were some thousand times as large
    assert merging_tasks() > 50
    monkeypatch.undo()
    assert merging_tasks() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_count_scan_reads_only_needed_columns(spark):
    counts = tables.detector_counts(spark, data_dir("sf0.001"))
    per_region = wide.group_totals(loading.loaded_rows(counts), [S.REGION], "v")
    plan = physical(per_region)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "V00" in line]
    assert scans and all(S.ALARMS not in line and S.ARRIVED_AT not in line for line in scans)


def test_date_range_read_of_stored_fact_prunes_partitions(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest(store, tables.detector_counts(spark, data_dir("sf0.001")))
    stages.build_star(store)
    window = stages.read_fact(store).filter(F.col("Date").between(dt.date(2024, 12, 1), dt.date(2024, 12, 3)))
    plan = physical(window)
    assert "PartitionFilters: [isnotnull(Date" in plan
    assert "2024-12-01" in plan.split("PartitionFilters:", 1)[1].split("]", 1)[0]


def test_marts_move_only_days_with_repeated_slots(spark):
    day = dt.date(2025, 1, 2)
    rows = [("R", 1, d, day, slot, d) for d in (1, 2) for slot in range(S.SLOTS)]
    rows += [("R", 1, 2, day, 95, 4), (None, 1, 3, day, 0, 5), (None, 1, 3, day, 0, None), (None, 1, 4, day, 47, None), (None, 1, 4, day, 48, 1)]
    fact = spark.createDataFrame(rows, f"{S.REGION} string, {S.SITE} int, {S.DETECTOR} int, Date date, Hour int, Volume int")
    repeated = marts.repeated_days(fact)
    assert sorted(r[S.DETECTOR] for r in repeated.collect()) == [2, 3]
    mart = marts.detector_volume_by_days(fact, repeated)
    assert dict(mart.dtypes) == dict(marts.detector_volume(fact).dtypes)
    assert sorted(mart.collect(), key=repr) == sorted(marts.detector_volume(fact).collect(), key=repr)


def test_marts_are_the_same_when_most_days_are_repeated(spark, scratch, monkeypatch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest(store, tables.detector_counts(spark, data_dir("sf0.001")))
    stages.build_star(store)
    found = []
    for limit in (stages.BROADCAST_ROW_LIMIT, -1):
        monkeypatch.setattr(stages, "BROADCAST_ROW_LIMIT", limit)
        stages.build_marts(store)
        found.append(sorted(stages.read_mart(store, S.MART_TABLES[1]).collect(), key=repr))
    assert found[0] == found[1]
