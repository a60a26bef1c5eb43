"""Rides of the devices behind shared vehicle ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import LOCAL_TZ, epoch_to_local
from fleetlens.plans.silver import TRIP_COLUMNS, fct_vehicle_trips

_MARK = "\n"


def device_rides(device_reports: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The rides of each device, by the rules that ``fct_vehicle_trips`` applies to a vehicle."""
    name = F.concat_ws(_MARK, "system_id", F.col("device").cast("string"), "bike_id")
    rides = fct_vehicle_trips(device_reports.select(
        name.alias("vehicle_id"), epoch_to_local("last_reported", tz).alias("measured_at"), "lat", "lon", "is_disabled", "is_reserved"))
    parts = F.split("vehicle_id", _MARK, 3)
    return rides.select(parts[0].alias("system_id"), parts[2].alias("vehicle_id"), parts[1].cast("long").alias("device"), *TRIP_COLUMNS[1:])
