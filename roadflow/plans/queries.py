"""Query jobs over a folder of delivered tables.

Each function takes a session and the folder holding the tables
(``detector_counts.parquet`` and friends) and returns a DataFrame computed from
the whole tables.  They compose the operators: delivered lines, the load plan,
loaded rows, and marts computed on the loaded rows' reading arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import schema as S
from roadflow.operators import (
    audit,
    capacity,
    coverage,
    detectors,
    filling,
    insights,
    levels,
    loading,
    marts,
    regions,
    register,
    revisions,
    site_days,
    sketches,
    spread,
    star,
    wide,
)
from roadflow.sources import tables


def counts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.detector_counts(spark, folder)


def plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file and date: acceptance and which delivery is kept."""
    return loading.load_plan(counts(spark, folder))


def loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The final loaded rows of every delivered file."""
    return loading.loaded_rows(counts(spark, folder))


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter-hour fact over all loaded rows."""
    return star.fact(loaded(spark, folder))


# Loading audits -----------------------------------------------------------------

def parse_raw_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.parse_raw_dates(counts(spark, folder))


def refused_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.refused_files(plan(spark, folder))


def load_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_dates(plan(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_files(plan(spark, folder))


def region_monthly_revisions(spark: SparkSession, folder: str) -> DataFrame:
    delivered = counts(spark, folder)
    return revisions.region_monthly_revisions(delivered, loading.load_plan(delivered))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_lines(counts(spark, folder))


def site_region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.site_region_conflicts(loaded(spark, folder))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    c = counts(spark, folder)
    return audit.redelivery_changes(loading.with_date(c), loading.load_plan(c))


# Star schema ----------------------------------------------------------------------

def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_region(loaded(spark, folder))


def dim_site(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_site(loaded(spark, folder))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_time(loaded(spark, folder))


def dim_detector(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_detector(loaded(spark, folder))


def enrich_dim_detector(spark: SparkSession, folder: str) -> DataFrame:
    dims = star.dim_detector(loaded(spark, folder))
    return register.enrich_dim_detector(dims, tables.detector_register(spark, folder))


def register_history(spark: SparkSession, folder: str) -> DataFrame:
    return register.register_history(tables.detector_register(spark, folder))


# Marts ------------------------------------------------------------------------------

def region_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per region, date and quarter-hour slot."""
    return wide.region_volume(loaded(spark, folder))


def detector_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per region, site, detector, date and quarter-hour slot."""
    return wide.detector_volume(loaded(spark, folder))


def region_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles per region and calendar month."""
    return wide.region_monthly(loaded(spark, folder))


def congestion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Detector slot volumes with congestion flag and level."""
    return marts.congestion_flags(detector_volume(spark, folder))


# Dashboard analyses -------------------------------------------------------------

def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return insights.peak_hours(region_volume(spark, folder))


def _detector_slots(spark: SparkSession, folder: str) -> DataFrame:
    return wide.slot_sums(loaded(spark, folder), [S.REGION, S.SITE, S.DETECTOR, "Date"])


def congested_regions(spark: SparkSession, folder: str) -> DataFrame:
    return insights.congested_regions_from_slots(_detector_slots(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_trend(region_monthly(spark, folder))


def busiest_detectors(spark: SparkSession, folder: str) -> DataFrame:
    totals = wide.group_totals(loaded(spark, folder), [S.SITE, S.DETECTOR], "Hourly_Volume")
    return insights.busiest_detectors(totals)


def congestion_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return insights.congestion_heatmap_from_slots(_detector_slots(spark, folder))


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return insights.congestion_episodes(congestion_flags(spark, folder))


def top_slots_per_region_day(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_slots_from_region_slots(wide.slot_sums(loaded(spark, folder), [S.REGION, "Date"]))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.weekday_profile(region_volume(spark, folder))


def region_day_wide(spark: SparkSession, folder: str) -> DataFrame:
    return insights.region_day_wide(wide.slot_sums(loaded(spark, folder), [S.REGION, "Date"]))


def peak_period_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return insights.peak_period_volumes(loaded(spark, folder))


def clock_hour_volume(spark: SparkSession, folder: str) -> DataFrame:
    return insights.clock_hour_volume(loaded(spark, folder))


# Regions ------------------------------------------------------------------------------

def region_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_normalization(loaded(spark, folder), tables.region_codes(spark, folder))


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_rollup(loaded(spark, folder), tables.region_codes(spark, folder))


def region_dashboard_daily(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_dashboard_daily(loaded(spark, folder), tables.region_codes(spark, folder))


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return regions.week_over_week(loaded(spark, folder))


def region_peak_shift(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_peak_shift(loaded(spark, folder), tables.region_codes(spark, folder))


# Detectors ---------------------------------------------------------------------------

def daily_detector_totals(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.daily_detector_totals(loaded(spark, folder))


def detector_share(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.detector_share(loaded(spark, folder))


def rolling_7day_site_volume(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.rolling_7day_site_volume(loaded(spark, folder))


def daily_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.daily_outliers(loaded(spark, folder))


def stuck_detectors(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.stuck_detectors(loaded(spark, folder))


def missing_detector_days(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.missing_detector_days(loaded(spark, folder))


def negative_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    return detectors.negative_readings_report(loaded(spark, folder))


def detector_volume_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    return register.detector_volume_by_lane(loaded(spark, folder), tables.detector_register(spark, folder))


def average_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.average_daily_traffic(loaded(spark, folder))


def detector_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.detector_uptime(loaded(spark, folder))


def detector_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.detector_utilisation(loaded(spark, folder), tables.detector_capacity(spark, folder))


def detector_levels(spark: SparkSession, folder: str) -> DataFrame:
    return levels.detector_levels(loaded(spark, folder))


def fill_missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    return filling.fill_missing_readings(loaded(spark, folder))


# Sites -------------------------------------------------------------------------------

def site_design_hour(spark: SparkSession, folder: str) -> DataFrame:
    return site_days.site_design_hour(loaded(spark, folder))


def similar_days(spark: SparkSession, folder: str) -> DataFrame:
    return site_days.similar_days(loaded(spark, folder))


def congestion_spread(spark: SparkSession, folder: str) -> DataFrame:
    return spread.congestion_spread(_detector_slots(spark, folder))


# Sketches -----------------------------------------------------------------------------

def approx_distinct_detectors(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_detectors(loaded(spark, folder))


def approx_volume_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_volume_percentiles(loaded(spark, folder))


def exact_volume_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.exact_volume_percentiles(loaded(spark, folder))


def approx_top_sites(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_sites(loaded(spark, folder))


# Models ------------------------------------------------------------------------------
