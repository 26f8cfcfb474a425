"""Estimates for quarter-hour readings that never arrived.

A detector's counts form a matrix of days and slots with gaps.  It is
approximated by few factors: each day is a mix of a few daily shapes that the
detector's other days have in common.  Starting from the mean profile of the
same day of the week, alternating ridge regressions fit the shapes and mixes to
the known readings, and the product fills the gaps.  A detector's days are few,
so each matrix is solved inside one task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.operators.coverage import slot_values

FACTORS = 3
SWEEPS = 4
DAY_PULL = 30.0  # known readings that a day's mix needs to count as much as the usual mix
SHAPE_PULL = 8.0
PROFILE_PULL = 2.0
SPIKE = 6.0  # readings so many typical deviations away from their slot's median are taken as faults


def without_spikes(counts: np.ndarray) -> np.ndarray:
    """``counts`` (days x slots, NaN where missing) with far-off readings drawn back towards their slot's median."""
    with np.errstate(all="ignore"):
        known = ~np.isnan(counts)
        some = known.any(axis=0)
        middle, spread = np.zeros(counts.shape[1]), np.zeros(counts.shape[1])
        middle[some] = np.nanmedian(counts[:, some], axis=0)
        spread[some] = np.nanmedian(np.abs(counts[:, some] - middle[some]), axis=0)
    reach = SPIKE * np.maximum(1.5 * spread, np.sqrt(middle) + 1)
    return np.clip(counts, middle - reach, middle + reach)


def weekday_profiles(counts: np.ndarray, weekday: np.ndarray) -> np.ndarray:
    """Expected counts of each day: its weekday's mean profile, drawn to those of similar days where it has few readings."""
    def mean_of(rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        part = counts[rows]
        known = ~np.isnan(part)
        return (np.where(known, part, 0).sum(axis=0) + PROFILE_PULL * prior) / (known.sum(axis=0) + PROFILE_PULL)

    overall = mean_of(np.ones(len(counts), bool), np.full(counts.shape[1], np.nanmean(counts)))
    expected = np.empty_like(counts)
    for weekend in (False, True):
        kind = (weekday >= 5) == weekend
        shared = mean_of(kind, overall)
        for day in np.unique(weekday[kind]):
            expected[weekday == day] = mean_of(weekday == day, shared)
    return expected


def _ridge(target: np.ndarray, known: np.ndarray, factors: np.ndarray, pull: float) -> np.ndarray:
    """For each row of ``target``, the weights of ``factors`` (columns x factors) that fit its known values, drawn to 0."""
    weighted = known.astype(float)
    gram = np.einsum("rc,cf,cg->rfg", weighted, factors, factors) + pull * np.eye(factors.shape[1])
    return np.linalg.solve(gram, (np.where(known, target, 0) @ factors)[..., None])[..., 0]


def completed(counts: np.ndarray, weekday: np.ndarray, factors: int = FACTORS, sweeps: int = SWEEPS) -> np.ndarray:
    """Estimates for every cell of ``counts`` (days x slots, NaN where missing); all NaN without any reading."""
    known = ~np.isnan(counts)
    if not known.any():
        return np.full(counts.shape, np.nan)
    cleaned = without_spikes(counts)
    expected = weekday_profiles(cleaned, weekday)
    noise = np.sqrt(expected.mean(axis=0) + 1)  # counts vary by about their root
    rest = (cleaned - expected) / noise
    # The first shape scales the whole day; the others start as smooth waves over it.
    slots = np.arange(counts.shape[1]) / counts.shape[1]
    shapes = np.stack([expected.mean(axis=0) / noise, *(np.cos(np.pi * k * slots) for k in range(1, factors))], axis=1)
    shapes /= np.sqrt((shapes**2).mean(axis=0)) + 1e-9
    for _ in range(sweeps):
        mix = _ridge(rest, known, shapes, DAY_PULL)
        # What the present shapes leave over, so that the penalty draws to them and not to 0.
        shapes = _ridge((rest - mix @ shapes.T).T, known.T, mix, SHAPE_PULL) + shapes
    mix = _ridge(rest, known, shapes, DAY_PULL)
    return np.maximum(expected + mix @ shapes.T * noise, 0.0)


def _matrix(days: pd.DataFrame, last_day: dt.date) -> tuple[list[dt.date], np.ndarray]:
    """All days from the first one to ``last_day``, and their counts as a matrix."""
    first = days["Date"].min()
    dates = [first + dt.timedelta(k) for k in range((last_day - first).days + 1)]
    counts = np.full((len(dates), S.SLOTS), np.nan)
    for date, values in zip(days["Date"], days["counts"]):
        counts[(date - first).days] = np.array(values, float)
    return dates, counts


def fill_missing_readings(loaded: DataFrame) -> DataFrame:
    """An estimate for each reading expected of a detector that has not arrived, also on days without any row.

    Readings are expected from a detector's first loaded day to the last day
    loaded for any.  A detector without a single reading gets NULL estimates.
    """
    last_day = loaded.agg(F.max("Date")).first()[0]

    def fill(days: pd.DataFrame) -> pd.DataFrame:
        dates, counts = _matrix(days, last_day)
        found = completed(counts, np.array([d.weekday() for d in dates]))
        day, slot = np.nonzero(np.isnan(counts))
        gaps = pd.DataFrame({
            S.SITE: days[S.SITE].iloc[0], S.DETECTOR: days[S.DETECTOR].iloc[0], "Date": [dates[d] for d in day],
            "Hour": slot, "estimated_volume": found[day, slot]}).replace({np.nan: None})
        return gaps.astype({"Date": object})  # without gaps the empty column would be one of numbers

    return slot_values(loaded).groupBy(S.SITE, S.DETECTOR).applyInPandas(
        fill, f"{S.SITE} int, {S.DETECTOR} int, Date date, Hour int, estimated_volume double")


def hidden_reading_error(loaded: DataFrame, share: float = 0.1, seed: int = 1) -> DataFrame:
    """Mean absolute error on known readings hidden from the fit, overall.

    ``mean_error`` is that of each detector's mean count in the same slot over
    its remaining days.  Run it after changes of the data or the parameters.
    """
    def measure(days: pd.DataFrame) -> pd.DataFrame:
        dates, counts = _matrix(days, days["Date"].max())
        site, detector = int(days[S.SITE].iloc[0]), int(days[S.DETECTOR].iloc[0])
        hidden = (np.random.default_rng([seed, site & 0xFFFFFFFF, detector & 0xFFFFFFFF]).random(counts.shape) < share) & ~np.isnan(counts)
        left = np.where(hidden, np.nan, counts)
        sums, many = np.nansum(left, axis=0), (~np.isnan(left)).sum(axis=0)
        plain = np.broadcast_to(sums / np.maximum(many, 1), counts.shape)
        known = hidden & (many > 0)
        found = completed(left, np.array([d.weekday() for d in dates]))
        return pd.DataFrame({
            "n": [int(known.sum())], "fit": [float(np.abs(found - counts)[known].sum())], "mean": [float(np.abs(plain - counts)[known].sum())]})

    errors = slot_values(loaded).groupBy(S.SITE, S.DETECTOR).applyInPandas(measure, "n long, fit double, mean double")
    return errors.agg(
        F.sum("n").alias("hidden"), (F.sum("fit") / F.sum("n")).alias("estimate_error"), (F.sum("mean") / F.sum("n")).alias("mean_error"))
