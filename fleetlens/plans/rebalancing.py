"""Van moves that bring a vehicle to every empty hub."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import distances_m
from fleetlens.operators.assignment import least_total_pairs
from fleetlens.operators.latest import latest_per_key


def hub_stocks(station_status_polls: DataFrame, stations: DataFrame) -> DataFrame:
    """(system_id, station_id, latitude, longitude, stock) of the installed hubs with a position, by their last report."""
    reports = (station_status_polls.select("system_id", "fetched_at", F.inline("data.stations")).where("num_bikes_available is not null")
               .select("station_id", "system_id", "fetched_at", "last_reported", "is_installed", F.col("num_bikes_available").alias("stock")))
    last = latest_per_key(reports, ["station_id"], ["last_reported", "fetched_at", -F.col("stock")], ["is_installed", "system_id"])
    placed = stations.where("latitude is not null and longitude is not null").select("station_id", "latitude", "longitude")
    return last.where("is_installed").join(placed, "station_id").select("system_id", "station_id", "latitude", "longitude", "stock")


def _moves(hubs: pd.DataFrame) -> pd.DataFrame:
    hubs = hubs.sort_values("station_id")
    empty, giving = hubs[hubs["stock"] == 0], hubs[hubs["stock"] > 1]
    # A hub is listed once for each vehicle that it can give; never more often than vehicles are needed.
    giving = giving.loc[giving.index.repeat(np.minimum(giving["stock"] - 1, len(empty)))]
    far = distances_m(*empty[["latitude", "longitude"]].to_numpy().reshape(-1, 2).T, *giving[["latitude", "longitude"]].to_numpy().reshape(-1, 2).T)
    to, of = least_total_pairs(far) if far.size else (np.zeros(0, int),) * 2
    return pd.DataFrame({"system_id": hubs["system_id"].iloc[0], "from_station_id": giving["station_id"].to_numpy()[of],
                         "to_station_id": empty["station_id"].to_numpy()[to], "distance_m": far[to, of]})


def rebalancing_plan(stocks: DataFrame) -> DataFrame:
    """One row for each vehicle to move: as many empty hubs as possible get one, over the least total distance.

    Hubs keep at least one vehicle. Each system is planned by itself, from one row for each of its hubs.
    """
    useful = stocks.where("stock = 0 or stock > 1")
    return useful.groupBy("system_id").applyInPandas(_moves, "system_id string, from_station_id string, to_station_id string, distance_m double")
