"""Live jobs stopped and restarted between deliveries give the final state.

All messages below are made up for the test: re-sent messages, exact repeats,
corrections, late arrivals, negative and NULL volumes.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadflow.plans.store import TableStore
from roadflow.streaming import live

SCHEMA = (
    "message_id bigint, site int, detector int, region string, interval_start timestamp_ntz, "
    "volume int, received_at timestamp_ntz"
)
T = dt.datetime(2025, 2, 10, 8, 0)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


# (message_id, site, detector, region, slot start, volume, received)
DELIVERIES = [
    [
        (1, 10, 1, "r1", at(0), 40, at(16)),
        (2, 10, 1, "r1", at(15), 120, at(31)),
        (3, 10, 2, " R1", at(0), -1, at(17)),
        (4, 11, 1, None, at(0), None, at(20)),
    ],
    [
        (1, 10, 1, "r1", at(0), 40, at(40)),      # re-sent later, same content
        (2, 10, 1, "r1", at(15), 120, at(31)),    # exact repeat
        (5, 10, 1, "r1", at(15), 60, at(50)),     # on-time correction of slot 08:15
        (6, 10, 2, " R1", at(15), 90, at(15 + 200)),  # late: more than 2 h 15 min after start
    ],
    [
        (7, 10, 1, "r1", at(0), 80, at(3000)),    # late correction: live marts ignore it
        (8, 12, 3, "R2", at(-1200), 77, at(-1190)),  # on time, but read long after newer slots
    ],
]


def brute_latest(rows, on_time_only=False):
    out = {}
    for r in rows:
        if on_time_only and r[6] > r[4] + dt.timedelta(minutes=135):
            continue
        key = (r[1], r[2], r[4])
        if key not in out or (r[6], r[0]) > (out[key][6], out[key][0]):
            out[key] = r
    return out


def clamp(v):
    return None if v is None else max(v, 0)


def run_in_rounds(spark, scratch, start):
    source = os.path.join(scratch, "messages")
    os.makedirs(source)
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    seen = []
    for i, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        seen.extend(rows)
        stream = live.read_message_stream(spark, os.path.join(source, "*"), files_per_trigger=1)
        query = start(stream, store, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return store, seen


def test_slot_readings_survive_restarts(spark, scratch):
    store, seen = run_in_rounds(spark, scratch, live.start_slot_readings)
    got = {(r["site"], r["detector"], r["interval_start"]): r for r in live.read_slot_readings(store).collect()}
    want = brute_latest(seen)
    assert got.keys() == want.keys()
    for key, r in want.items():
        row = got[key]
        ids = {m[0] for m in seen if (m[1], m[2], m[4]) == key}
        assert (row["message_id"], row["received_at"], row["raw_volume"]) == (r[0], r[6], r[5])
        assert row["volume"] == clamp(r[5])
        assert row["messages"] == len(ids)


def test_live_marts_and_alerts_survive_restarts(spark, scratch):
    store, seen = run_in_rounds(spark, scratch, live.start_live_marts)
    current = brute_latest(seen, on_time_only=True)
    want = {}
    for r in current.values():
        key = (None if r[3] is None else r[3].strip().upper(), r[4].replace(minute=0))
        vol, n = want.get(key, (None, 0))
        v = clamp(r[5])
        want[key] = (vol if v is None else (vol or 0) + v, n + 1)
    got = {(r["region_key"], r["window_start"]): (r["volume"], r["slots"]) for r in live.read_region_hourly(store).collect()}
    assert got == want
    alerts = {(r["site"], r["detector"], r["interval_start"]): (r["volume"], r["level"])
              for r in live.read_alerts(store).collect()}
    expected = {}
    for key, r in current.items():
        v = clamp(r[5])
        if v is not None and v > 50:
            expected[key] = (v, "High" if v > 100 else "Medium" if v > 75 else "Low")
    # Slot 08:15 of detector 1 was High (120) until its on-time correction to 60.
    assert expected[(10, 1, at(15))] == (60, "Low")
    assert alerts == expected


def test_hour_revisions_survive_restarts(spark, scratch):
    store, _ = run_in_rounds(spark, scratch, live.start_hour_revisions)
    got = {(r["region_key"], r["window_start"]): tuple(r)[2:] for r in live.read_hour_revisions(store).collect()}
    # All on-time messages of 08:00 came before its close at 09:05: 40 + 120, then 120 corrected to 60.
    assert got == {
        ("R1", at(0)): (100, 100, 0, 0), (None, at(0)): (0, 0, 0, 0), ("R2", at(-1200)): (77, 77, 0, 0)}


def test_hour_revisions_count_changes_after_the_close(spark):
    rows = [(1, 10, 1, "r1", at(0), 40, at(16)), (2, 10, 1, "r1", at(0), 50, at(70)), (3, 10, 2, "r1", at(0), 10, at(70)),
            (4, 10, 2, "r2", at(0), 10, at(80)), (5, 10, 1, "r1", at(0), 50, at(90))]
    history = spark.createDataFrame(rows, SCHEMA).withColumn("day", F.to_date("interval_start"))
    got = {r["region_key"]: (r["closing_volume"], r["final_volume"], r["revisions"], r["total_change"])
           for r in live.hour_revisions(history).collect()}
    # R1: 40 at the close, 60 at 09:10, 50 at 09:20 when a detector moves to R2; the last message changes nothing.
    assert got == {"R1": (40, 50, 2, 30), "R2": (0, 10, 1, 10)}


def test_late_quarantine_is_exactly_once_across_restarts(spark, scratch):
    store, seen = run_in_rounds(spark, scratch, live.start_late_quarantine)
    got = sorted((r["message_id"], r["minutes_late"]) for r in live.read_late_messages(store).collect())
    want = sorted(
        (r[0], (r[6] - (r[4] + dt.timedelta(minutes=15))).total_seconds() / 60)
        for r in seen if r[6] > r[4] + dt.timedelta(minutes=135)
    )
    assert got == want
