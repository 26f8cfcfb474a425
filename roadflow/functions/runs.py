"""Longest run of one repeated positive reading, vectorized over Arrow batches.

Spark's higher-order functions can express the scan, but they are interpreted
per element.  This Pandas UDF receives a batch of reading arrays, stacks them
into a matrix and walks the 96 slots once with numpy operations over all rows
of the batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark import cloudpickle

RUN_TYPE = "run_start int, run_length int, run_value int"

# Ship this module's code with each task, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _runs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: start, length and value of the earliest longest run of equal
    values above 0 (NaN is a missing reading and breaks runs)."""
    n, width = matrix.shape
    positive = np.nan_to_num(matrix, nan=0.0) > 0
    length = np.zeros((n, width), dtype=np.int32)
    if width:
        length[:, 0] = positive[:, 0]
    for j in range(1, width):
        same = positive[:, j] & positive[:, j - 1] & (matrix[:, j] == matrix[:, j - 1])
        length[:, j] = np.where(same, length[:, j - 1] + 1, positive[:, j].astype(np.int32))
    if width == 0:
        zeros = np.zeros(n, dtype=np.int32)
        return zeros - 1, zeros, zeros
    end = np.argmax(length, axis=1)  # first slot reaching the longest length
    best = length[np.arange(n), end]
    start = end - best + 1
    value = matrix[np.arange(n), end]
    return start, best, value


def _longest_run_batch(readings: pd.Series) -> pd.DataFrame:
    if len(readings) == 0:
        return pd.DataFrame({"run_start": [], "run_length": [], "run_value": []})
    sizes = readings.map(lambda a: 0 if a is None else len(a))
    width = int(sizes.max())
    matrix = np.full((len(readings), width), np.nan)
    for i, a in enumerate(readings.values):
        if a is not None and len(a):
            matrix[i, : len(a)] = a
    start, length, value = _runs(matrix)
    has_run = length > 0
    return pd.DataFrame({
        "run_start": pd.Series(start, dtype="Int32").where(has_run, pd.NA),
        "run_length": pd.Series(length, dtype="Int32"),
        "run_value": pd.Series(np.nan_to_num(value).astype(np.int64), dtype="Int32").where(has_run, pd.NA),
    })


def longest_positive_run(readings: Column | str) -> Column:
    """Struct(run_start, run_length, run_value) of the longest run of one value above
    0 in an ``array<int>`` (earliest among equally long runs).  Negative readings
    and NULLs break runs.  Without any positive reading the length is 0 and the
    start and value are NULL."""
    col = F.col(readings) if isinstance(readings, str) else readings
    return F.pandas_udf(_longest_run_batch, RUN_TYPE)(col)
