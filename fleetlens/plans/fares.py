"""Fares by what was known at departure: the plan a vehicle last reported, and the tariff then in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import LOCAL_TZ, floor_hour, instant_to_local
from fleetlens.operators.pricing import tier_charge
from fleetlens.operators.sequences import day_chunk, running_max_before
from fleetlens.plans.gold import plan_price_lists
from fleetlens.sources.warehouse import kept


def tariff_versions(plan_polls: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per plan, ``versions``: what each document says of it, oldest first; of documents fetched together only the last by name."""
    entries = (plan_polls.dropDuplicates(["poll_file"])
               .select("poll_file", "fetched_at", F.posexplode("data.plans").alias("place", "plan"))
               .groupBy("plan.plan_id", "fetched_at")
               .agg(F.max_by("plan", F.struct("poll_file", -F.col("place"))).alias("plan"))
               .withColumn("version", F.concat_ws(" ", F.unix_micros("fetched_at").cast("string"), "plan_id")))
    # Every version is priced like a plan of its own.
    prices = plan_price_lists(entries.select(F.col("version").alias("plan_id"), F.col("plan.price").alias("unlock_price"), "plan.per_min_pricing"))
    version = F.struct(instant_to_local("fetched_at", tz).alias("since"), "fetched_at", "unlock_price", "tiers")
    return (entries.where("plan_id is not null").join(prices.withColumnRenamed("plan_id", "version"), "version", "left")
            .groupBy("plan_id").agg(F.sort_array(F.collect_list(version)).alias("versions")))


def telling_reports(snapshots: DataFrame) -> DataFrame:
    """Reports (vehicle_id, at, plan) that are enough to know each vehicle's last reported plan at any time.

    In an hour in which a vehicle names a single plan, its first report tells as much as all of them. Of the few other
    hours every report counts, and of those at the same time the least plan.
    """
    named = (snapshots.where("vehicle_id is not null and measured_at is not null and pricing_plan_id is not null")
             .select("vehicle_id", floor_hour("measured_at").alias("hour"), F.col("measured_at").alias("at"), F.col("pricing_plan_id").alias("plan")))
    hours = kept(named.groupBy("vehicle_id", "hour", "plan").agg(F.min("at").alias("at"))
                 .groupBy("vehicle_id", "hour").agg(F.count("*").alias("plans"), F.min("at").alias("at"), F.min("plan").alias("plan")))
    # Kept on their own, so that the join planner knows how few they are and needn't shuffle the reports.
    mixed = kept(hours.where("plans > 1").select("vehicle_id", "hour"))
    every = named.join(mixed, ["vehicle_id", "hour"], "left_semi").groupBy("vehicle_id", "at").agg(F.min("plan").alias("plan"))
    return hours.where("plans = 1").select("vehicle_id", "at", "plan").unionByName(every)


def last_reported_plans(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``trips`` with ``pricing_plan_id``: the last plan that the vehicle reported up to its departure.

    Reports and departures are one sequence for each vehicle, cut into days; a day takes over the last
    report of the days before, so no vehicle's history is one task.
    """
    reports = telling_reports(snapshots).select("vehicle_id", "at", F.lit(0).alias("departs"), F.struct("at", "plan").alias("report"))
    known = trips.where("vehicle_id is not null")
    rows = reports.unionByName(known.select("*", F.col("departed_at").alias("at"), F.lit(1).alias("departs")), allowMissingColumns=True)
    found = running_max_before(rows, "vehicle_id", day_chunk("at"), [F.col("at"), F.col("departs")], F.col("report"), "last").where("departs = 1")
    return (found.select(*trips.columns, F.col("last.plan").alias("pricing_plan_id"))
            .unionByName(trips.where("vehicle_id is null").withColumn("pricing_plan_id", F.lit(None).cast("string"))))


def fares_as_of_departure(trips: DataFrame, snapshots: DataFrame, plan_polls: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every ride with its plan, the fetch time of the tariff in force at departure, and the fare under it."""
    priced = last_reported_plans(trips, snapshots).join(
        tariff_versions(plan_polls, tz).withColumnRenamed("plan_id", "pricing_plan_id"), "pricing_plan_id", "left")
    tariff = F.element_at(F.filter("versions", lambda v: v["since"] <= F.col("departed_at")), -1)
    priced = priced.withColumn("tariff", F.when(F.exists("versions", lambda v: v["since"] <= F.col("departed_at")), tariff))
    charges = F.aggregate("tariff.tiers", F.lit(0.0), lambda sum_, t: sum_ + F.coalesce(
        tier_charge(F.col("duration_min"), t["tier_start"], t["tier_interval"], t["tier_rate"], t["tier_end"]), F.lit(0.0)))
    return priced.select(
        "vehicle_id", "departed_at", "duration_min", "pricing_plan_id", F.col("tariff.fetched_at").alias("tariff_fetched_at"),
        F.coalesce(F.coalesce("tariff.unlock_price", F.lit(0.0)) + charges, F.lit(0.0)).alias("fare_pln"))
