"""Merging of feeds and the history of the monthly report, on small made-up deliveries."""

import datetime as dt

from roadflow import schema as S
from roadflow.operators import feeds, loading, revisions

DAY = dt.date(2025, 1, 6)
DAYS = "NB_SCATS_SITE int, NB_DETECTOR int, Date date, readings array<int>"


def day(spark, *rows):
    """Detector days whose first slots hold the given readings."""
    return spark.createDataFrame([(1, d, DAY, (list(r) + [None] * S.SLOTS)[: S.SLOTS]) for d, r in rows], DAYS)


def test_later_feeds_only_fill_gaps(spark):
    ranked = {
        "file": day(spark, (1, [5, -1, None, 0]), (1, [7, None, None, None])),  # a repeated line with another reading
        "live": day(spark, (1, [9, 8, -3, 6]), (2, [None])),
        "contractor": day(spark, (1, [9, 9, 4, 9, 3])),
    }
    merged = feeds.merge(ranked)
    slots = {r.slot: (r.volume, r.feed) for r in merged.filter("NB_DETECTOR = 1 AND slot < 6").collect()}
    assert slots == {0: (7, "file"), 1: (8, "live"), 2: (4, "contractor"), 3: (0, "file"), 4: (3, "contractor"), 5: (None, None)}
    shares = {r.NB_DETECTOR: tuple(r)[3:] for r in feeds.feed_shares(merged, list(ranked)).collect()}
    assert shares == {1: (2, 1, 2, 91, 22), 2: (0, 0, 0, 96, None)}


def delivered(spark, *files):
    """Whole CSV files made up for the test: (id, name, hour of arrival, lines of site, date, detector and all readings)."""
    header = ",".join([S.REGION, S.SITE, S.RAW_DATE, S.DETECTOR, *S.READING_COLUMNS])
    rows = [
        (i, name, dt.datetime(2025, 1, 7, hour), "\n".join([header, *(f'"A, ""b""",{s},{d},{n}' + f",{v}" * 96 for s, d, n, v in lines)]))
        for i, name, hour, lines in files
    ]
    return spark.createDataFrame(rows, "file_id bigint, source_file string, arrived_at timestamp_ntz, content string")


def test_contractor_files_are_refused_whole_and_replaced_by_date(spark):
    files = delivered(
        spark,
        (1, "c/a.csv", 1, [(1, "6/1/2025", 1, 10), (1, "6/1/2025", 2, 10)]),
        (2, "c/a.csv", 2, [(1, "06/01/2025", 1, 20), ("x", "06/01/2025", 1, 20), (1, "06/01/2025", "", 20)]),
        (3, "c/b.csv", 3, [(1, "06/01/2025", 1, 30), (1, "31/11/2025", 1, 30)]),
        (4, "d/a.csv", 1, [(2, "06/01/2025", 1, "4.5")]),
        (5, "d/b.csv", 2, []),
    )
    found = {(r.NB_SCATS_SITE, r.NB_DETECTOR): set(r.readings) for r in feeds.file_days(files).collect()}
    assert found == {(1, 1): {20}, (2, 1): {None}}
    assert feeds.file_days(files.limit(0)).count() == 0


def test_each_change_of_the_report_names_its_file(spark):
    def line(file, hour, date, region, reading):
        return (1, date, 1, *[reading] * S.SLOTS, region, file, dt.datetime(2025, 1, 7, hour))

    columns = ", ".join(f"{c} int" for c in S.READING_COLUMNS)
    schema = f"{S.SITE} int, {S.RAW_DATE} string, {S.DETECTOR} int, {columns}, {S.REGION} string, {S.SOURCE_FILE} string, {S.ARRIVED_AT} timestamp_ntz"
    counts = spark.createDataFrame(
        [
            line("f/a.csv", 1, "6/1/2025", "A", 1),
            line("f/b.csv", 2, "7/1/2025", "A", None),  # no reading: the report stays as it is
            line("f/c.csv", 3, "7/1/2025", "A", 0),
            line("f/d.csv", 4, "6/1/2025", None, 2),  # the day moves to another region
            line("f/e.csv", 5, "bad", "A", 9),
            line("f/f.csv", 6, "7/1/2025", "A", -1),  # a volume of 0, as before
            line("f/g.csv", 7, "7/1/2025", "A", None),
        ],
        schema,
    )
    found = revisions.region_monthly_revisions(counts, loading.load_plan(counts))
    rows = [(r.source_file, r.NM_REGION, r.previous_volume, r.new_volume) for r in found.orderBy("arrived_at", "NM_REGION").collect()]
    assert rows == [
        ("f/a.csv", "A", None, 96), ("f/d.csv", None, None, 192), ("f/d.csv", "A", 96, 0), ("f/g.csv", "A", 0, None),
    ]
