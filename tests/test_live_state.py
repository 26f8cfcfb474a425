"""Live results don't depend on the order or the batches in which rows arrive, nor on restarts.

All messages and register entries are made up for the test, with repeats, re-sent
and late messages, corrections and entries that arrive after their readings.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from roadflow.plans.store import TableStore
from roadflow.streaming import episodes, lanes, live, resends

MESSAGES = "message_id bigint, site int, detector int, interval_start timestamp_ntz, volume int, received_at timestamp_ntz"
REGISTER = "register_id bigint, site int, detector int, lane_type string, updated_at timestamp_ntz"
T = dt.datetime(2025, 2, 10, 22, 0)


def minutes(n):
    return dt.timedelta(minutes=n)


def made_up_messages():
    rng = random.Random(8)
    rows = []
    for detector in (1, 2, 3):
        for slot in range(24):
            start = T + minutes(15 * slot)
            volume = rng.choice([20, 60, 60, 90, 130, None, -1])
            rows.append((len(rows), 5, detector, start, volume, start + minutes(rng.choice([16, 17, 40, 134, 300]))))
    for row in rng.sample(rows, 20):
        rows.append((*row[:5], row[5] + minutes(rng.choice([0, 3, 50]))))
        rows.append((len(rows), *row[1:4], rng.choice([10, 70]), row[5] + minutes(2)))
    return sorted(rows, key=lambda r: r[5])


ENTRIES = [(1, 5, 1, " Bus ", T - minutes(9999)), (2, 5, 1, "Through", T + minutes(90)), (3, 5, 1, "Left  Turn", T + minutes(90)),
           (4, 5, 2, None, T - minutes(5)), (5, 5, 2, "shared", T + minutes(200))]


def deliver(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def results(spark, folder, deliveries):
    """All live results after every delivery (messages, register entries), with a restart between them."""
    store = TableStore(spark, f"{folder}/store")
    empty = ([], [])
    for rows, entries in [empty, *deliveries]:
        deliver(spark, folder, "messages", MESSAGES, rows)
        deliver(spark, folder, "register", REGISTER, entries)
        messages = live.read_message_stream(spark, f"{folder}/messages")
        register = live.read_message_stream(spark, f"{folder}/register")
        run(episodes.start_congestion_episodes(messages, store, f"{folder}/progress-1"))
        run(resends.start_arrivals(messages, store, f"{folder}/progress-2"))
        run(lanes.start_lane_volume(messages, register, store, f"{folder}/progress-3"))
        closings = episodes.read_closings(store)
        assert closings.count() == closings.select(*episodes.EPISODE).distinct().count()
    found = (episodes.read_episodes(store), resends.resend_bursts(store.read(resends.ARRIVALS)), lanes.read_lane_volume(store))
    return store, [sorted(map(tuple, f.collect()), key=str) for f in found]


@pytest.fixture(scope="module")
def at_once(spark, tmp_path_factory):
    return results(spark, str(tmp_path_factory.mktemp("once")), [(made_up_messages(), ENTRIES)])[1]


def test_batches_in_order_close_each_episode_once(spark, tmp_path, at_once):
    rows = made_up_messages()
    store, found = results(spark, str(tmp_path), [(rows[:40], []), (rows[40:80], ENTRIES[2:]), (rows[80:], ENTRIES[:2])])
    assert found == at_once
    over = {tuple(r)[:6] for r in episodes.read_closings(store).select(*episodes.EPISODE, "episode_end", "slots", "peak_volume").collect()}
    assert over == {e[:6] for e in found[0] if e[6]} and over
    assert episodes.read_closings(store).select("batch").distinct().count() > 1


def test_batches_in_any_order(spark, tmp_path, at_once):
    rows = made_up_messages()
    random.Random(3).shuffle(rows)
    assert results(spark, str(tmp_path), [(rows[:70], ENTRIES[3:]), (rows[70:], ENTRIES[:3])])[1] == at_once


def test_episode_over_midnight_and_burst(at_once):
    assert any(start.date() < end.date() and slots > 1 for _, _, start, end, slots, _, _ in at_once[0])
    assert sum(b[3] for b in at_once[1]) > 0 and {row[0] for row in at_once[2]} == {"bus", "left turn", "shared", None}
