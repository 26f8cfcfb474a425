"""Detector register: version history, current entries and lane enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.regions import lane_key
from roadflow.operators.wide import group_totals

_CONTENT = ["site", "detector", "lane_type", "movement_direction", "description", "updated_at"]


def register_history(register: DataFrame) -> DataFrame:
    """Versions per detector with validity intervals; entries repeated with a new
    id count once (smallest id kept)."""
    versions = register.groupBy(*_CONTENT).agg(F.min("register_id").alias("register_id"))
    order = Window.partitionBy("site", "detector").orderBy("updated_at", "register_id")
    nxt = F.lead("updated_at").over(order)
    return versions.select(
        "register_id", "site", "detector", "lane_type", "movement_direction", "description",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.row_number().over(order).cast("int").alias("version_no"),
        F.lead("register_id").over(order).isNull().alias("is_current"),
    )


def current_entries(register: DataFrame) -> DataFrame:
    """Each detector's latest register row (ties to the larger register_id)."""
    order = Window.partitionBy("site", "detector").orderBy(F.col("updated_at").desc(), F.col("register_id").desc())
    return register.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")


def enrich_dim_detector(dim_detector: DataFrame, register: DataFrame) -> DataFrame:
    """Fill the detector dimension's lane attributes from each detector's current entry."""
    current = current_entries(register).select(
        F.col("site").alias(S.SITE),
        F.col("detector").alias(S.DETECTOR),
        F.col("lane_type").alias("_lane"),
        F.col("movement_direction").alias("_direction"),
        F.col("description").alias("_description"),
    )
    joined = dim_detector.join(current, [S.SITE, S.DETECTOR], "left")
    return joined.select(
        S.SITE, S.DETECTOR, "Detector_ID",
        F.col("_lane").alias("Lane_Type"),
        F.col("_direction").alias("Movement_Direction"),
        F.col("_description").alias("Description"),
    )


def detector_volume_by_lane(loaded: DataFrame, register: DataFrame) -> DataFrame:
    """Detectors and clamped volume per normalized lane type of the current entry."""
    per_detector = group_totals(loaded, [S.SITE, S.DETECTOR], "v")
    current = current_entries(register).select(
        F.col("site").alias(S.SITE), F.col("detector").alias(S.DETECTOR), lane_key("lane_type").alias("lane_key")
    )
    joined = per_detector.join(current, [S.SITE, S.DETECTOR], "left")
    return joined.groupBy("lane_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("detectors"), F.sum("v").cast("bigint").alias("total_volume")
    )
