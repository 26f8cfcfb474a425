"""How congestion spreads: sites that regularly become congested soon after another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schema as S
from roadflow.functions.regions import region_key
from roadflow.functions.slots import congestion_flag
from roadflow.session import cut_lineage

LEAST_DATES = 5
LEAST_SHARE = 0.5
WITHIN_SLOTS = 2  # 30 minutes
SITES_EACH = 2048


def onsets(detector_slots: DataFrame) -> DataFrame:
    """(region_key, site, Date, slot) of each slot in which a site becomes congested.

    ``detector_slots`` has the 96 slot volumes (``sums``) of each reported
    region, site, detector and Date.
    """
    slots = detector_slots.select(region_key(S.REGION).alias("region_key"), S.SITE, "Date", F.posexplode("sums").alias("slot", "volume"))
    congested = slots.filter(congestion_flag("volume")).select("region_key", S.SITE, "Date", "slot").distinct()
    before = F.lag("slot").over(Window.partitionBy("region_key", S.SITE, "Date").orderBy("slot"))
    return congested.withColumn("before", before).filter("before IS NULL OR before < slot - 1").drop("before")


def _slot_bits(own: bool, first: int) -> Column:
    """Slots ``first`` to ``first`` + 47 as bits: those of onsets, or those soon after one."""
    side = "at = slot" if own else "at > slot"
    return F.expr(f"coalesce(bit_or(CASE WHEN {side} AND at BETWEEN {first} AND {first + 47} THEN shiftleft(1L, at - {first}) END), 0L)")


def _compare(least_dates: int, least_share: float):
    """For two sets of sites with a row per site and date: the pairs whose second site follows the first often enough."""

    def pairs(earlier, later):
        import numpy as np
        import pandas as pd

        dates, at = np.unique(np.concatenate([earlier["day"], later["day"]]), return_inverse=True)
        sites, column = np.unique(later["site"], return_inverse=True)
        low, high = (np.zeros((len(dates), len(sites)), "int64") for _ in range(2))
        low[at[len(earlier):], column] = later["low"]
        high[at[len(earlier):], column] = later["high"]
        found = []
        for site, rows in earlier.groupby("site").indices.items():
            after_low, after_high = (earlier[c].to_numpy()[rows][:, None] for c in ("after_low", "after_high"))
            days = at[rows]
            followed = np.count_nonzero((low[days] & after_low) | (high[days] & after_high), axis=0)
            enough = (followed >= max(least_dates, 1)) & (followed / len(rows) >= least_share) & (sites != site)
            found.append(pd.DataFrame({"from_site": site, "to_site": sites[enough], "from_dates": len(rows), "spread_dates": followed[enough]}))
        result = pd.concat(found) if found and len(later) else pd.DataFrame(columns=["from_site", "to_site", "from_dates", "spread_dates"])
        result.insert(0, "key", earlier["key"].iloc[0] if len(earlier) else "")
        return result

    return pairs


def congestion_spread(
    detector_slots: DataFrame, least_dates: int = LEAST_DATES, least_share: float = LEAST_SHARE, within: int = WITHIN_SLOTS,
    sites_each: int = SITES_EACH,
) -> DataFrame:
    """Ordered pairs of sites of a region where the second becomes congested within ``within`` slots after the first.

    Sites with an onset on too few dates can't be in a pair and are left out
    before sites meet.  The number of pairs grows with the square of a region's
    sites, so a site's onsets of a date are kept as bits and two sites are compared
    by one operation per date.  Large regions are cut into parts of about
    ``sites_each`` sites, and each two parts are compared by a task of their own.
    """
    starts = cut_lineage(onsets(detector_slots))
    key = F.coalesce(F.concat(F.lit("="), "region_key"), F.lit(""))  # NULL is a region of its own
    near = starts.select(
        key.alias("key"), F.col(S.SITE).alias("site"), F.unix_date("Date").alias("day"), "slot",
        F.explode(F.sequence("slot", F.col("slot") + within)).alias("at"))
    days = cut_lineage(near.groupBy("key", "site", "day").agg(
        _slot_bits(True, 0).alias("low"), _slot_bits(True, 48).alias("high"),
        _slot_bits(False, 0).alias("after_low"), _slot_bits(False, 48).alias("after_high")))
    often = days.groupBy("key", "site").count().filter(F.col("count") >= least_dates)
    parts = often.groupBy("key").agg(F.ceil(F.count("*") / sites_each).cast("int").alias("parts"))
    dealt = days.join(often, ["key", "site"]).join(parts, "key").withColumn("part", F.expr("pmod(hash(site), parts)"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    shared = [F.col(c).alias(c) for c in ("key", "site", "day")]  # columns of their own on each side
    earlier = dealt.select(*shared, F.col("part").alias("first"), other.alias("second"), "after_low", "after_high")
    later = dealt.select(*shared, other.alias("first"), F.col("part").alias("second"), "low", "high")
    meeting = ["key", "first", "second"]
    pairs = earlier.groupBy(*meeting).cogroup(later.groupBy(*meeting)).applyInPandas(
        _compare(least_dates, least_share), "key string, from_site int, to_site int, from_dates bigint, spread_dates bigint")
    return pairs.select(
        F.expr("CASE WHEN key != '' THEN substring(key, 2) END").alias("region_key"), "from_site", "to_site", "from_dates", "spread_dates",
        (F.col("spread_dates") / F.col("from_dates")).alias("share"))
