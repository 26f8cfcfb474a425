"""Column functions checked against plain-Python versions on small built rows."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions.dates import parse_day_first
from roadflow.functions.runs import _runs
from roadflow.functions.slots import array_total, clamp, congestion_level, fact_id, time_label


def brute_run(values):
    best = (None, 0, None)
    i = 0
    while i < len(values):
        v = values[i]
        if v is None or v <= 0:
            i += 1
            continue
        j = i
        while j + 1 < len(values) and values[j + 1] == v:
            j += 1
        if j - i + 1 > best[1]:
            best = (i, j - i + 1, v)
        i = j + 1
    return best


readings = st.lists(st.one_of(st.none(), st.integers(-3, 4)), min_size=1, max_size=30)


@settings(max_examples=300, deadline=None)
@given(st.lists(readings.filter(lambda r: len(r) == 12), min_size=1, max_size=8))
def test_runs_match_brute_force(rows):
    matrix = np.array([[np.nan if v is None else v for v in r] for r in rows], dtype=float)
    start, length, value = _runs(matrix)
    for i, r in enumerate(rows):
        s, n, v = brute_run(r)
        assert length[i] == n
        if n:
            assert (start[i], value[i]) == (s, v)


def test_day_first_dates(spark):
    texts = ["1/5/2025", "01/05/2025", "31/11/2024", "30/02/2025", "00/01/2025", "12/31/2024",
             "2025-01-01", " 1/5/2025", "", "1/5/20251", "29/02/2024", None]
    want = [dt.date(2025, 5, 1), dt.date(2025, 5, 1), None, None, None, None,
            None, None, None, None, dt.date(2024, 2, 29), None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_day_first("t")).collect()] == want


def test_slot_expressions(spark):
    df = spark.createDataFrame([(0, -1), (69, 50), (95, None), (7, 101)], "slot int, v int")
    rows = df.select(time_label("slot"), clamp("v"), congestion_level(clamp("v"))).collect()
    assert [tuple(r) for r in rows] == [
        ("00:00", 0, "Normal"), ("17:15", 50, "Normal"), ("23:45", None, "Normal"), ("01:45", 101, "High")
    ]


def test_fact_id_and_array_total(spark):
    df = spark.createDataFrame([(100, dt.date(2025, 5, 1), 1, 0)], "s int, d date, det int, h int")
    assert df.select(fact_id("s", "d", "det", "h")).first()[0] == (
        "2ac9e305f4091b48d6c0416806f96ffd51f47ce4c1d3c4c40332eb7100dc70e5"
    )
    arrays = spark.createDataFrame([([1, None, 2],), ([None, None],), ([],)], "a array<int>")
    assert [r[0] for r in arrays.select(array_total("a")).collect()] == [3, None, None]
    assert arrays.select(F.sum(array_total("a"))).first()[0] == 3
