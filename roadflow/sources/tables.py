"""Readers for the delivered tables kept as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import tune, tune_merging

COUNTS = "detector_counts"
STREAM = "detector_stream"
REGISTER = "detector_register"
REGION_CODES = "region_codes"
CAPACITY = "detector_capacity"
FILES = "delivered_files"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def detector_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delivered daily count files, with their file and arrival time.

    The lines carry 96 reading columns, so the session is tuned for wide rows
    first (see :func:`roadflow.session.tune`), and for the size of the table.
    """
    tune(spark)
    tune_merging(spark, table_path(folder, COUNTS))
    return read_table(spark, folder, COUNTS)


def detector_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-slot readings in arrival order."""
    return read_table(spark, folder, STREAM)


def detector_register(spark: SparkSession, folder: str) -> DataFrame:
    """All registered versions of each detector's lane metadata."""
    return read_table(spark, folder, REGISTER)


def region_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical region codes with names and districts."""
    return read_table(spark, folder, REGION_CODES)


def detector_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Rated lane capacities, each valid from its day until the next."""
    return read_table(spark, folder, CAPACITY)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files, the whole text of each in one row."""
    return read_table(spark, folder, FILES)
