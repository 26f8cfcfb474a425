"""Loading, reloading and rebuilding through the stored layers, on small CSV files built here.

Every file, site, reading and date below is made up for the test, including the
deliberately invalid dates and missing columns.
"""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.plans import stages
from roadflow.plans.store import SchemaChangeError, TableStore

HEADER = [S.SITE, S.RAW_DATE, S.DETECTOR, *S.READING_COLUMNS, S.REGION, S.ALARMS]


def line(site, date, det, region, base=1, **slots):
    readings = [base] * S.SLOTS
    for k, v in slots.items():
        readings[int(k[1:])] = v
    return {S.SITE: site, S.RAW_DATE: date, S.DETECTOR: det, S.REGION: region, S.ALARMS: 0,
            **{c: ("" if r is None else r) for c, r in zip(S.READING_COLUMNS, readings)}}


def write_csv(folder, name, rows, header=HEADER):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        w = csv.DictWriter(f, fieldnames=header, extrasaction="ignore")
        w.writeheader()
        for r in rows:
            w.writerow(r)
    return path


def day_file(folder, name, date, n, regions=("R1", "R2"), base=1):
    rows = [line(100 + i, date, 1 + i % 3, regions[i % len(regions)], base=base) for i in range(n)]
    return write_csv(folder, name, rows)


T0 = dt.datetime(2025, 5, 2, 3, 0)


def hours(h):
    return T0 + dt.timedelta(hours=h)


def test_two_day_files_load_and_count(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    a = day_file(feed, "VSDATA_20250501.csv", "01/05/2025", 25)
    b = day_file(feed, "VSDATA_20250502.csv", "2/5/2025", 32)
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(a, hours(0)), (b, hours(24))])
    raw = stages.read_raw(store)
    per_day = {r["Date"]: (r["n"], r["regions"]) for r in raw.groupBy("Date").agg(
        F.count("*").alias("n"), F.count_distinct(S.REGION).alias("regions")).collect()}
    assert per_day == {dt.date(2025, 5, 1): (25, 2), dt.date(2025, 5, 2): (32, 2)}
    stages.build_star(store)
    fact = stages.read_fact(store)
    assert fact.filter(F.col("Date") == dt.date(2025, 5, 1)).count() == 2400
    assert fact.filter(F.col("Date") == dt.date(2025, 5, 2)).count() == 3072


def test_reload_replaces_only_that_day_and_is_repeatable(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    a = day_file(feed, "VSDATA_20250501.csv", "01/05/2025", 5, base=1)
    b = day_file(feed, "VSDATA_20250502.csv", "02/05/2025", 5, base=1)
    b2 = day_file(feed, "VSDATA_20250502_r1.csv", "02/05/2025", 4, base=7)
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(a, hours(0)), (b, hours(24))])
    stages.ingest_csv_files(store, [(b2, hours(48))])

    def snapshot():
        raw = stages.read_raw(store)
        return sorted((r[S.SOURCE_FILE].rsplit("/", 1)[1], str(r["Date"]), r["readings"][0])
                      for r in raw.select(S.SOURCE_FILE, "Date", "readings").collect())

    first = snapshot()
    assert [x for x in first if x[1] == "2025-05-01"] == [("VSDATA_20250501.csv", "2025-05-01", 1)] * 5
    assert [x for x in first if x[1] == "2025-05-02"] == [("VSDATA_20250502_r1.csv", "2025-05-02", 7)] * 4
    # An older delivery loaded again does not win over the newer one.
    stages.ingest_csv_files(store, [(b, hours(24))])
    assert snapshot() == first
    stages.ingest_csv_files(store, [(a, hours(0)), (b, hours(24)), (b2, hours(48))])
    assert snapshot() == first


def test_header_only_file_changes_nothing(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    a = day_file(feed, "VSDATA_20250501.csv", "01/05/2025", 3)
    empty = write_csv(feed, "VSDATA_20250502.csv", [])
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(a, hours(0))])
    before = stages.read_raw(store).count()
    summary = stages.ingest_csv_files(store, [(empty, hours(24))])
    assert summary["accepted_files"] == 0 and summary["replaced"] == []
    assert stages.read_raw(store).count() == before


def test_file_with_two_dates_fills_two_partitions(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    rows = [line(1, "01/05/2025", 1, "R1"), line(1, "30/04/2025", 1, "R1"), line(2, "01/05/2025", 1, "R1")]
    path = write_csv(feed, "VSDATA_20250501.csv", rows)
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(path, hours(0))])
    raw_path = store.current_path(S.RAW_TABLE)
    assert sorted(d for d in os.listdir(raw_path) if d.startswith("Date=")) == ["Date=2025-04-30", "Date=2025-05-01"]


def test_reordered_and_extra_columns_give_the_same_fact(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    rows = [line(5, "01/05/2025", 2, "R1", base=3, V07=-1, V08=None)]
    plain = write_csv(feed, "a.csv", rows)
    shuffled_header = list(reversed(HEADER)) + ["EXTRA"]
    other = write_csv(feed, "b.csv", [dict(r, EXTRA="x") for r in rows], header=shuffled_header)
    facts = []
    for path in (plain, other):
        store = TableStore(spark, os.path.join(scratch, os.path.basename(path) + "-store"))
        stages.ingest_csv_files(store, [(path, hours(0))])
        stages.build_star(store)
        facts.append(sorted((tuple(r[:-1]) for r in stages.read_fact(store).collect()), key=str))
    assert facts[0] == facts[1]
    assert len(facts[0]) == 96
    assert sum(v[4] is None for v in facts[0]) == 1


@pytest.mark.parametrize("bad_date", ["31/02/2025", ""])
def test_invalid_date_refuses_the_file(spark, scratch, bad_date):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    good = day_file(feed, "VSDATA_20250501.csv", "01/05/2025", 3)
    bad = write_csv(feed, "VSDATA_20250502.csv", [line(1, "02/05/2025", 1, "R1"), line(2, bad_date, 1, "R1")])
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(good, hours(0))])
    summary = stages.ingest_csv_files(store, [(bad, hours(24))])
    assert summary["refused_files"] == 1
    assert stages.read_raw(store).count() == 3
    refused = store.read(S.REFUSED_TABLE).collect()
    assert [(r[S.SOURCE_FILE].endswith("VSDATA_20250502.csv"), r["bad_rows"]) for r in refused] == [(True, 1)]


def test_dimension_schema_change_is_refused(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.write("dim_region", spark.createDataFrame([("R1",)], "NM_REGION string"), keep_schema=True)
    with pytest.raises(SchemaChangeError):
        store.write("dim_region", spark.createDataFrame([(1,)], "NM_REGION int"), keep_schema=True)
    assert store.read("dim_region").collect()[0][0] == "R1"


def test_quoted_empty_region_stays_empty_and_blank_field_is_null(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    path = os.path.join(feed, "VSDATA_20250501.csv")
    with open(path, "w", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
        w.writerow(HEADER)
        w.writerow([1, "01/05/2025", 1, *([2] * 95), None, "", 0])
        w.writerow([2, "01/05/2025", 1, *([2] * 96), None, 0])
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(path, hours(0))])
    rows = {r[S.SITE]: (r[S.REGION], r["readings"][95]) for r in stages.read_raw(store).collect()}
    assert rows == {1: ("", None), 2: (None, 2)}


def test_marts_follow_dates_that_left_and_columns_that_came(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, "2025-01-01", "a"), (2, "2025-01-02", "b")], "n int, day string, v string")
    store.write("t", rows, ("day",))
    store.replace_partitions("t", rows.filter("n = 1").withColumn("extra", F.lit(5)), "day", ["2025-01-01", "2025-01-02"])
    assert [(r["n"], r["v"], r["extra"], str(r["day"])) for r in store.read("t").collect()] == [(1, "a", 5, "2025-01-01")]


def test_worked_example_through_all_layers(spark, scratch):
    """Six rows whose results were worked out by hand: thresholds, codes, NULLs, a repeated line and odd keys."""
    twice = line(200, "03/05/2025", 1, "R2", base=0, V01=30, V67=-9)
    rows = [
        line(100, "01/05/2025", 1, "R1", base=0, V00=-1, V01=50, V02=51, V03=75, V04=76, V05=100, V06=101, V07=None, V95=7),
        line(100, "1/5/2025", 2, "R1", base=0, V01=10, V07=5, V69=120),
        twice, twice,
        line(100, "31/12/2024", 1, "R2", base=0, V00=9),
        line(300, "04/05/2025", 1, None, base=None),
    ]
    store = TableStore(spark, os.path.join(scratch, "store"))
    stages.ingest_csv_files(store, [(write_csv(scratch, "VSDATA.csv", rows), T0)])
    stages.build_star(store)
    stages.build_marts(store)
    store.publish([name for layer in S.LAYERS.values() for name in layer])

    def sql(text):
        return [tuple(r) for r in spark.sql(text).collect()]

    assert sql("""SELECT count(*), count(DISTINCT Fact_ID), count_if(Volume IS NULL), sum(Volume),
                  count(DISTINCT NM_REGION) FROM traffic_silver_fact""") == [(576, 480, 97, 664, 2)]
    assert sql("""SELECT Fact_ID FROM traffic_silver_fact
                  WHERE NB_SCATS_SITE = 100 AND Date = '2025-05-01' AND NB_DETECTOR = 1 AND Hour = 0""") == [
        ("2ac9e305f4091b48d6c0416806f96ffd51f47ce4c1d3c4c40332eb7100dc70e5",)]
    sizes = {name: store.read(name).count() for name in (*S.DIMENSION_TABLES, *S.MART_TABLES)}
    assert list(sizes.values()) == [3, 4, 384, 4, 384, 480, 4, 480]
    assert set(sql("SELECT NM_REGION, Year, Month, Monthly_Volume FROM traffic_gold_region_monthly")) == {
        ("R1", 2025, 5, 595), ("R2", 2025, 5, 60), ("R2", 2024, 12, 9), (None, 2025, 5, None)}
    assert dict(sql("SELECT Congestion_Level, count(*) FROM traffic_gold_congestion_flags GROUP BY ALL")) == {
        "Normal": 473, "Low": 3, "Medium": 2, "High": 2}
    assert sql("SELECT DISTINCT Date, DayOfWeek FROM dim_time ORDER BY Date") == [
        (dt.date(2024, 12, 31), "Tuesday"), (dt.date(2025, 5, 1), "Thursday"),
        (dt.date(2025, 5, 3), "Saturday"), (dt.date(2025, 5, 4), "Sunday")]

    # The names show what later loads and rebuilds store.
    later = write_csv(scratch, "VSDATA_later.csv", [line(400, "05/05/2025", 1, "R3", base=1)])
    stages.ingest_csv_files(store, [(later, hours(24))])
    stages.build_star(store)
    assert sql("SELECT count(*), sum(Volume) FROM traffic_silver_fact") == [(672, 760)]
    assert sql("SELECT count(*) FROM raw_traffic") == [(7,)]
