"""Tiered per-minute tariffs.

A tariff has an unlock price and tiers (start s, interval i, rate r): from
minute s the rider pays r for every started interval of i minutes, up to the
minute before the next tier's start e. For a ride of d whole minutes:

    last   = d for the plan's final tier, otherwise min(d, e - 1)
    charge = 0 if d <= s, otherwise ceil((last - s + 1) / max(i, 1)) * r
    fare   = unlock price + sum of charges

The count is inclusive, so a 4-minute ride at 1.99 + 0.99/min costs 6.94.
A plan without tiers carries no rows here and so prices rides at 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plan_tiers(plans: DataFrame) -> DataFrame:
    """One row per plan and tier with the tier's end; tierless plans vanish.

    ``plans`` needs plan_id, unlock_price and per_min_pricing. Tiers of a plan
    are ordered by start (nulls last), then interval and rate, so unsorted
    tier lists are handled and ties resolve the same way every run.
    """
    exploded = plans.select("plan_id", "unlock_price",
                            F.explode("per_min_pricing").alias("tier"))
    ordered = Window.partitionBy("plan_id").orderBy(
        F.col("tier_start").asc_nulls_last(),
        F.col("tier_interval").asc_nulls_last(),
        F.col("tier_rate").asc_nulls_last())
    return (exploded
            .select("plan_id", "unlock_price",
                    F.col("tier.start").alias("tier_start"),
                    F.col("tier.interval").alias("tier_interval"),
                    F.col("tier.rate").alias("tier_rate"))
            .withColumn("tier_end", F.lead("tier_start").over(ordered)))


def tier_charge(duration: Column, start: Column, interval: Column, rate: Column,
                end: Column) -> Column:
    """Charge of one tier for a ride of ``duration`` whole minutes (double)."""
    last = F.least(duration, F.coalesce(end - F.lit(1), duration))
    units = F.ceil((last - start + F.lit(1)).cast("double")
                   / F.greatest(interval, F.lit(1)).cast("double"))
    return (F.when(duration > start, units.cast("double") * rate)
            .otherwise(F.lit(0.0)))


def quote_fares(plans: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Fare of a ride of every length from 1 to ``max_minutes`` under every plan.

    Returns plan_id, duration_min, fare_pln. Plans with a null or empty tier
    list cost 0.0, unlock included.
    """
    durations = plans.select(
        F.col("plan_id").alias("_plan"),
        F.explode(F.sequence(F.lit(1).cast("bigint"),
                             F.lit(max_minutes).cast("bigint"))).alias("duration_min"))
    tiers = plan_tiers(plans)
    charged = (durations
               .join(tiers, durations["_plan"].eqNullSafe(tiers["plan_id"]), how="left")
               .withColumn("_charge", tier_charge(F.col("duration_min"), F.col("tier_start"),
                                                  F.col("tier_interval"), F.col("tier_rate"),
                                                  F.col("tier_end"))))
    return (charged.groupBy("_plan", "duration_min")
            .agg(F.min("unlock_price").alias("_unlock"), F.sum("_charge").alias("_charges"))
            .select(F.col("_plan").alias("plan_id"), "duration_min",
                    (F.coalesce(F.col("_unlock"), F.lit(0.0))
                     + F.coalesce(F.col("_charges"), F.lit(0.0))).alias("fare_pln")))
