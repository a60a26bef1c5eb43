"""Column-level helpers: clocks, distances and spatial cells."""

from fleetlens.functions.clock import (
    LOCAL_TZ,
    epoch_to_instant,
    epoch_to_local,
    floor_hour,
    minute_boundaries,
    seconds_between,
    utc_hour_instant,
)
from fleetlens.functions.geo import EARTH_RADIUS_M, haversine_m

__all__ = [
    "EARTH_RADIUS_M",
    "LOCAL_TZ",
    "epoch_to_instant",
    "epoch_to_local",
    "floor_hour",
    "haversine_m",
    "minute_boundaries",
    "seconds_between",
    "utc_hour_instant",
]
