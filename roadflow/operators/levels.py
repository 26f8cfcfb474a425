"""Lasting changes in how much traffic a detector counts.

A detector's complete weekdays are cut into levels, each described by its
median.  The cut with the least total misfit plus a price per change is found
exactly, by dynamic programming over the days at which a level can end.  One
detector's days are few, so each series is solved whole inside one task.
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.dates import is_weekday
from roadflow.functions.slots import array_total
from roadflow.operators.coverage import slot_counts

LEAST_DAYS = 5
PRICE_IN_STEPS = 5


def misfits_from(values: list[int]) -> list[int]:
    """Sum of absolute differences from their median, for the first 1, 2, ... of ``values``."""
    ordered: list[int] = []
    low = high = 0  # sums of the smaller and the larger half; an odd middle value belongs to the smaller
    found = []
    for value in values:
        half = (len(ordered) + 1) // 2
        middle = ordered[half - 1] if ordered else value
        insort(ordered, value)
        if value <= middle:
            low += value
            if half == (len(ordered) + 1) // 2 and len(ordered) > 1:
                low, high = low - ordered[half], high + ordered[half]
        else:
            high += value
            if half < (len(ordered) + 1) // 2:
                low, high = low + ordered[half], high - ordered[half]
        found.append(high - low + (ordered[(len(ordered) - 1) // 2] if len(ordered) % 2 else 0))
    return found


def level_starts(values: list[int], least: int = LEAST_DAYS, price_in_steps: int = PRICE_IN_STEPS) -> list[int]:
    """Where each level starts in the cut of least cost.

    A change costs ``price_in_steps`` times the median difference between
    successive values (at least 1).  Equal costs go to fewer changes, then to
    the earlier first change that differs.
    """
    if len(values) < 2 * least:
        return [0]
    step = max(1.0, float(np.median(np.abs(np.diff(values)))))
    price = round(2 * price_in_steps * step)  # costs are doubled, which keeps them whole
    best: list[tuple[int, int, tuple[int, ...]] | None] = [(0, 0, ())] + [None] * len(values)
    for start in range(len(values) - least + 1):
        if best[start] is None:
            continue
        cost, levels, starts = best[start]
        cost, starts = cost + (price if start else 0), (*starts, start)
        for length, misfit in enumerate(misfits_from(values[start:]), 1):
            if length >= least:
                found = (cost + 2 * misfit, levels + 1, starts)
                end = start + length
                if best[end] is None or found < best[end]:
                    best[end] = found
    return list(best[-1][2])


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("Date")
    volumes = days["volume"].tolist()
    starts = level_starts(volumes)
    ends = [*starts[1:], len(volumes)]
    medians = [float(np.median(volumes[a:b])) for a, b in zip(starts, ends)]
    return pd.DataFrame({
        S.SITE: days[S.SITE].iloc[0], S.DETECTOR: days[S.DETECTOR].iloc[0],
        "first_date": days["Date"].iloc[starts].to_numpy(), "last_date": days["Date"].iloc[[e - 1 for e in ends]].to_numpy(),
        "days": [b - a for a, b in zip(starts, ends)], "median_volume": medians,
        "change": [None, *(b - a for a, b in zip(medians, medians[1:]))],
    })


def detector_levels(loaded: DataFrame) -> DataFrame:
    """One row per level of each detector: its days, median volume and change from the level before."""
    days = slot_counts(loaded).filter((F.size("counts") == S.SLOTS) & is_weekday("Date")).select(
        S.SITE, S.DETECTOR, "Date", array_total("counts").alias("volume"))
    return days.groupBy(S.SITE, S.DETECTOR).applyInPandas(
        _levels, f"{S.SITE} int, {S.DETECTOR} int, first_date date, last_date date, days int, median_volume double, change double")
