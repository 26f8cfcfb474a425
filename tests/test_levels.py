"""Levels of short series equal the best of all cuts."""

import datetime as dt
import itertools
import random
import statistics

from roadflow import schema as S
from roadflow.operators import levels


def brute_force(values, least):
    """Starts of the cheapest cut: every set of changes is tried, with fewer and then earlier changes first."""
    steps = [abs(a - b) for a, b in zip(values, values[1:])]
    price = 5 * max(1, statistics.median(steps)) if steps else 5
    best = None
    for many in range(len(values) // least if len(values) >= least else 1):
        for changes in itertools.combinations(range(1, len(values)), many):
            edges = [0, *changes, len(values)]
            if many and min(b - a for a, b in zip(edges, edges[1:])) < least:
                continue
            cost = many * price + sum(
                abs(v - statistics.median(values[a:b])) for a, b in zip(edges, edges[1:]) for v in values[a:b])
            if best is None or cost < best[0]:
                best = (cost, [0, *changes])
    return best[1]


def test_cuts_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        least = rng.choice([1, 2, 3, 5])
        values = []
        while len(values) < rng.choice([1, 4, 9, 12]):
            values += [rng.randrange(0, 60, 6) + rng.randrange(3)] * rng.randint(1, 2) if least < 5 else [rng.randrange(0, 200, 40) + rng.randrange(4)]
        assert levels.level_starts(values, least) == brute_force(values, least), (values, least)


def test_levels_of_a_detector(spark):
    # Made-up readings: 100 a slot for two weeks, then 40; a weekend, a day with a gap and a repeated row change nothing.
    first = dt.date(2025, 1, 6)
    rows = [(1, 2, first + dt.timedelta(k), [100 if k < 14 else 40] * S.SLOTS) for k in range(28)]
    rows[3] = (*rows[3][:3], [100] * 95 + [None])
    loaded = spark.createDataFrame(rows + rows[:1], f"{S.SITE} int, {S.DETECTOR} int, Date date, readings array<int>")
    found = [tuple(r) for r in levels.detector_levels(loaded).orderBy("first_date").collect()]
    assert found == [(1, 2, first, dt.date(2025, 1, 17), 9, 9600.0, None), (1, 2, dt.date(2025, 1, 20), dt.date(2025, 1, 31), 10, 3840.0, -5760.0)]
    assert levels.detector_levels(loaded.limit(0)).count() == 0
