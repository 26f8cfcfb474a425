"""Live jobs over a folder of delivered tables, run to the end of the stream.

Each function reads ``detector_stream`` as a stream, runs its streaming query
into a fresh store (checkpoint included) until every available row is
processed, and returns the final state read back from the store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import reconcile
from roadflow.plans.runs import new_store
from roadflow.sources import tables
from roadflow.streaming import episodes, lanes, live, resends


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return live.read_message_stream(spark, tables.table_path(folder, tables.STREAM))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_slot_readings(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(live.start_slot_readings(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "slots")))
    return live.read_slot_readings(store)


def stream_region_hourly(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    messages = _messages(spark, folder)
    _run(live.start_late_quarantine(messages, store, os.path.join(store.root, "_checkpoints", "late")))
    _run(live.start_live_marts(messages, store, os.path.join(store.root, "_checkpoints", "marts")))
    return live.read_region_hourly(store)


def stream_region_hourly_revisions(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(live.start_hour_revisions(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "revisions")))
    return live.read_hour_revisions(store)


def stream_congestion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(live.start_live_marts(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "marts")))
    return live.read_alerts(store)


def stream_congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(episodes.start_congestion_episodes(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "episodes")))
    return episodes.read_episodes(store)


def stream_lane_volume(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    register = live.read_message_stream(spark, tables.table_path(folder, tables.REGISTER))
    _run(lanes.start_lane_volume(_messages(spark, folder), register, store, os.path.join(store.root, "_checkpoints", "lanes")))
    return lanes.read_lane_volume(store)


def stream_resend_bursts(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(resends.start_arrivals(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "arrivals")))
    return resends.resend_bursts(store.read(resends.ARRIVALS))


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(live.start_late_quarantine(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "late")))
    return live.read_late_messages(store)


def stream_silent_detectors(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark)
    _run(live.start_last_seen(_messages(spark, folder), store, os.path.join(store.root, "_checkpoints", "seen")))
    return live.silent_detectors(store.read(live.LAST_SEEN))


def stream_batch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    from roadflow.plans import queries

    return reconcile.stream_batch_reconcile(tables.detector_stream(spark, folder), queries.loaded(spark, folder))
