"""Operational analytics over rides, hubs and tariffs.

Rebalancing (empty spells, net flows, turnover, fill ratios), fleet usage
(daily use, dwell, idle vehicles, last positions, density grid), pricing
(fare quotes, revenue per plan, tariff history) and hub catalogue history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import floor_hour, seconds_between
from fleetlens.functions.geo import cube_cell, grid_cell, haversine_m, neighbour_cells
from fleetlens.operators.history import validity_intervals
from fleetlens.operators.latest import latest_per_key
from fleetlens.operators.pricing import quote_fares
from fleetlens.operators.sequences import day_chunk, running_sum_before, with_previous
from fleetlens.operators.spatial import SNAP_RADIUS_M, hub_cells, snap_points
from fleetlens.operators.tracks import vehicle_key
from fleetlens.plans.bronze import capacity_total

IDLE_WINDOW_HOURS = 24
"""A vehicle with no ride started within this many hours of the data's end is idle."""
LOW_BATTERY = 0.2
"""Battery fraction below which a vehicle goes on the swap list."""
TOP_FLOWS = 10
"""Number of hub pairs kept per day in the strongest-flows report."""
GRID_LAT_CELLS_PER_DEGREE = 200
"""Density grid rows per degree of latitude (0.005 degree cells)."""
GRID_LON_CELLS_PER_DEGREE = 100
"""Density grid columns per degree of longitude (0.01 degree cells)."""


def fare_quote_table(plans: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Fare of a ride of 1..``max_minutes`` minutes under every current tariff."""
    return quote_fares(plans, max_minutes)


def station_empty_spells(bronze_station: DataFrame) -> DataFrame:
    """Runs of consecutive empty reports per hub, with the first report after each run.

    Reports are distinct (station, instant, availability), so stale repeats
    count once. A run of empty reports is keyed by the number of non-empty
    reports before it; the non-empty report with the same key is the one
    right after the run, which closes it.
    """
    reports = (bronze_station
               .select("station_id", "reported_at_utc", "num_bikes_available")
               .where(F.col("station_id").isNotNull() & F.col("reported_at_utc").isNotNull()
                      & F.col("num_bikes_available").isNotNull())
               .distinct())
    empty = F.col("num_bikes_available") == 0
    order = [F.col("reported_at_utc"), F.col("num_bikes_available")]
    keyed = running_sum_before(reports, "station_id", day_chunk("reported_at_utc"), order,
                               F.when(empty, 0).otherwise(1), "_run")
    return (keyed.groupBy("station_id", "_run")
            .agg(F.count_if(empty).alias("reports"),
                 F.min(F.when(empty, F.col("reported_at_utc"))).alias("spell_start"),
                 F.min(F.when(~empty, F.col("reported_at_utc"))).alias("spell_end"))
            .where(F.col("reports") > 0)
            .select("station_id", "spell_start", "spell_end", "reports"))


def _both_ends(rides: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two rows for each ride, its start and its end, in one pass over the rides."""
    def end(hub: str, at: str, lat: str, lon: str, departs: bool) -> Column:
        return F.struct(F.col(hub).alias("station_id"), F.col(at).alias("at"), F.col(lat).alias("lat"),
                        F.col(lon).alias("lon"), F.lit(int(departs)).alias("_dep"),
                        F.lit(int(not departs)).alias("_arr"))

    ends = F.array(end("start_station_id", "departed_at", "start_lat", "start_lon", True),
                   end("end_station_id", "arrived_at", "end_lat", "end_lon", False))
    return rides.select(*(keep or []), F.explode(ends).alias("_end")).select(*(keep or []), "_end.*")


def _trip_ends(snapped: DataFrame, by_date: bool) -> DataFrame:
    bucket = F.col("at").cast("date").alias("dt") if by_date else floor_hour("at").alias("hour")
    return (_both_ends(snapped).where(F.col("station_id").isNotNull())
            .select("station_id", bucket, "_dep", "_arr"))


def hub_net_flow_hourly(snapped: DataFrame) -> DataFrame:
    """Per hub and hour: departures (by departure hour), arrivals (by arrival hour), net inflow."""
    return (_trip_ends(snapped, by_date=False)
            .groupBy("station_id", "hour")
            .agg(F.sum("_dep").cast("bigint").alias("departures"),
                 F.sum("_arr").cast("bigint").alias("arrivals"))
            .withColumn("net_inflow", F.col("arrivals") - F.col("departures")))


def station_turnover_daily(snapped: DataFrame, station_snapshots: DataFrame) -> DataFrame:
    """Per hub and local day: rides out, rides in, polls, mean availability, empty share."""
    ends = (_trip_ends(snapped, by_date=True)
            .withColumn("_poll", F.lit(0))
            .withColumn("_bikes", F.lit(None).cast("bigint"))
            .withColumn("_empty", F.lit(None).cast("double")))
    bikes = F.col("num_bikes_available")
    polls = station_snapshots.select(
        "station_id", "dt", F.lit(0).alias("_dep"), F.lit(0).alias("_arr"),
        F.lit(1).alias("_poll"), bikes.alias("_bikes"),
        F.when(bikes == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("_empty"))
    return (ends.unionByName(polls)
            .groupBy("station_id", "dt")
            .agg(F.sum("_dep").cast("bigint").alias("departures"),
                 F.sum("_arr").cast("bigint").alias("arrivals"),
                 F.sum("_poll").cast("bigint").alias("polls"),
                 F.avg("_bikes").alias("avg_bikes_available"),
                 F.avg("_empty").alias("empty_share")))


def vehicle_daily_usage(enriched: DataFrame) -> DataFrame:
    """Per vehicle and local day of departure: rides, minutes, distance and revenue."""
    return (enriched
            .groupBy("vehicle_id", F.col("departed_at").cast("date").alias("dt"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.sum("duration_min").cast("bigint").alias("ride_minutes"),
                 F.sum("distance_m").alias("distance_m"),
                 F.sum("fare_pln").alias("revenue_pln")))


def vehicle_last_position(vehicle_reports: DataFrame) -> DataFrame:
    """Newest report of every vehicle id; late entries never win over newer reports."""
    rows = vehicle_reports.where(F.col("bike_id").isNotNull()
                                 & F.col("last_reported").isNotNull())
    latest = latest_per_key(
        rows.select("bike_id", "last_reported", "fetched_at", "lat", "lon",
                    "current_fuel_percent", "is_disabled", "is_reserved"),
        ["bike_id"], ["last_reported", "fetched_at", "lat", "lon"],
        tie_break=["current_fuel_percent", "is_disabled", "is_reserved"])
    return latest.select(F.col("bike_id").alias("vehicle_id"),
                         F.timestamp_seconds("last_reported").alias("last_reported_utc"),
                         "lat", "lon", "current_fuel_percent", "is_disabled", "is_reserved")


def idle_vehicles(snapshots: DataFrame, trips: DataFrame,
                  window_hours: int = IDLE_WINDOW_HOURS) -> DataFrame:
    """Vehicles with no ride started in the last ``window_hours`` of the data.

    The data's end is a scalar subquery (the greatest measured_at), so no
    table is joined to a one-row frame.
    """
    end = snapshots.agg(F.max("measured_at")).scalar()
    cutoff = end - F.make_dt_interval(hours=F.lit(window_hours))
    seen = (snapshots.where(F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id").agg(F.max("measured_at").alias("last_seen")))
    rode = (trips.where(F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id").agg(F.max("departed_at").alias("last_departure")))
    return (seen.join(rode, on="vehicle_id", how="left")
            .where(F.col("last_departure").isNull() | (F.col("last_departure") <= cutoff))
            .select("vehicle_id", "last_departure", "last_seen"))


def low_battery_vehicles_by_hub(last_position: DataFrame, stations: DataFrame,
                                low_battery: float = LOW_BATTERY,
                                radius_m: float = SNAP_RADIUS_M) -> DataFrame:
    """Vehicles whose newest report is under ``low_battery``, with the nearest hub in reach."""
    low = last_position.where(F.col("current_fuel_percent").isNotNull()
                              & (F.col("current_fuel_percent") < F.lit(low_battery)))
    cells = hub_cells(stations, radius_m)
    return (snap_points(low, cells, "lat", "lon", "station_id", radius_m)
            .select("vehicle_id", "current_fuel_percent", "is_disabled", "lat", "lon",
                    "station_id"))


def station_capacity_utilization(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly fill ratio: mean available vehicles over declared capacity (null at 0)."""
    hubs = stations.select("station_id", "capacity")
    return (utilization.join(hubs, on="station_id", how="inner")
            .select("station_id", "hour", "capacity", "avg_bikes_available",
                    F.try_divide(F.col("avg_bikes_available"),
                                 F.col("capacity").cast("double")).alias("fill_ratio")))


def od_top_flows_daily(od_flows: DataFrame, k: int = TOP_FLOWS) -> DataFrame:
    """The ``k`` strongest hub pairs of each local day, ranked 1..k."""
    daily = (od_flows
             .groupBy(F.col("hour").cast("date").alias("day"), "start_station_id",
                      "end_station_id")
             .agg(F.sum("trips_count").cast("bigint").alias("trips")))
    order = Window.partitionBy("day").orderBy(F.col("trips").desc(),
                                              F.col("start_station_id").asc_nulls_last(),
                                              F.col("end_station_id").asc_nulls_last())
    return (daily.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("day", "rank", "start_station_id", "end_station_id", "trips"))


def revenue_by_plan_daily(priced_ride_plans: DataFrame) -> DataFrame:
    """Rides and revenue per matched plan and local day of departure."""
    return (priced_ride_plans
            .groupBy("pricing_plan_id", F.col("departed_at").cast("date").alias("dt"))
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("fare_pln").alias("revenue_pln")))


def vehicle_density_grid_hourly(snapshots: DataFrame) -> DataFrame:
    """Rentable supply per hour on a fixed 0.005 x 0.01 degree grid."""
    rentable = snapshots.where((F.col("is_disabled") == F.lit(False))
                               & (F.col("is_reserved") == F.lit(False))
                               & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (rentable
            .groupBy(floor_hour("measured_at").alias("hour"),
                     grid_cell("lat", GRID_LAT_CELLS_PER_DEGREE).alias("cell_lat"),
                     grid_cell("lon", GRID_LON_CELLS_PER_DEGREE).alias("cell_lon"))
            .agg(F.count_distinct("vehicle_id").alias("vehicles"),
                 F.count(F.lit(1)).alias("reports")))


def unsnapped_trip_ends_hourly(snapped: DataFrame) -> DataFrame:
    """Per departure hour: rides, and rides whose start, end or both reach no hub."""
    start_off = F.col("start_station_id").isNull()
    end_off = F.col("end_station_id").isNull()
    return (snapped
            .groupBy(floor_hour("departed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(start_off).alias("start_unsnapped"),
                 F.count_if(end_off).alias("end_unsnapped"),
                 F.count_if(start_off & end_off).alias("both_unsnapped")))


def vehicle_dwell_between_rides(trips: DataFrame) -> DataFrame:
    """Idle wall-clock seconds between consecutive rides of each vehicle.

    Rides are ordered per vehicle by departure, arrival and start position;
    the predecessor comes from a day-chunked window, so a shared id with very
    many rides is never one task.
    """
    order = [F.col(c).asc_nulls_last() for c in
             ("departed_at", "arrived_at", "start_lat", "start_lon")]
    keyed = trips.withColumn("_vk", vehicle_key(F.col("vehicle_id")))
    paired = with_previous(keyed, "_vk", day_chunk("departed_at"), order, ["arrived_at"])
    return (paired.where(F.col("_has_previous"))
            .select("vehicle_id", "departed_at", "previous_arrived_at",
                    seconds_between("previous_arrived_at", "departed_at").alias("dwell_seconds")))


def station_history_scd2(station_info_polls: DataFrame) -> DataFrame:
    """Validity intervals of every hub's name, position and capacity per system."""
    versions = (station_info_polls
                .select("system_id", "poll_file", F.explode("data.stations").alias("s"))
                .select("system_id", "poll_file",
                        F.col("s.station_id").alias("station_id"),
                        F.col("s.name").alias("station_name"),
                        F.col("s.lat").alias("latitude"),
                        F.col("s.lon").alias("longitude"),
                        capacity_total(F.col("s.vehicle_capacity")).alias("capacity")))
    snapshots = station_info_polls.select("system_id", "poll_file", "fetched_at")
    return validity_intervals(versions, snapshots, scope=["system_id"], key=["station_id"],
                              version_cols=["station_name", "latitude", "longitude", "capacity"],
                              time_col="fetched_at", id_col="poll_file")


def plan_price_history(plan_polls: DataFrame) -> DataFrame:
    """Validity intervals of every tariff version (name, currency, unlock, tiers)."""
    versions = (plan_polls
                .select(F.lit("all").alias("_scope"), "poll_file",
                        F.explode("data.plans").alias("p"))
                .select("_scope", "poll_file",
                        F.col("p.plan_id").alias("plan_id"),
                        F.col("p.name").alias("plan_name"),
                        F.col("p.currency").alias("currency"),
                        F.col("p.price").alias("unlock_price"),
                        F.col("p.per_min_pricing").alias("per_min_pricing")))
    snapshots = plan_polls.select(F.lit("all").alias("_scope"), "poll_file", "fetched_at")
    return validity_intervals(versions, snapshots, scope=["_scope"], key=["plan_id"],
                              version_cols=["plan_name", "currency", "unlock_price",
                                            "per_min_pricing"],
                              time_col="fetched_at", id_col="poll_file")


def approx_distinct_vehicles_hourly(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per local hour and type: exact rows and a HyperLogLog++ estimate of distinct vehicles."""
    return (snapshots
            .groupBy(floor_hour("measured_at").alias("hour"), "vehicle_type_id")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.approx_count_distinct("vehicle_id", rsd).alias("approx_distinct_vehicles")))


def approx_trip_quantiles_by_hour_of_day(enriched: DataFrame, accuracy: int = 10_000
                                         ) -> DataFrame:
    """Approximate median and 90th percentile of ride duration and distance per hour of day."""
    def q(col: str, p: float):
        return F.percentile_approx(F.col(col).cast("double"), p, accuracy)
    return (enriched
            .groupBy(F.hour("departed_at").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 q("duration_min", 0.5).alias("p50_duration_min"),
                 q("duration_min", 0.9).alias("p90_duration_min"),
                 q("distance_m", 0.5).alias("p50_distance_m"),
                 q("distance_m", 0.9).alias("p90_distance_m")))


CANDIDATE_CELLS_PER_DEGREE = (500, 300)
"""Grid for clustering stray ride ends: 0.002 x 0.0033 degrees, about 220 m square at 50 N."""
CANDIDATE_MIN_ENDS = 5
"""Fewest stray ride ends in a cell for it to be proposed as a hub site."""
CANDIDATE_SEARCH_M = 2_000.0
"""Radius within which the nearest existing hub of a candidate is reported."""


def _around(cells: DataFrame) -> DataFrame:
    """Every cell listed under itself (``own``) and under its eight neighbours."""
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    others = [c for c in cells.columns if c not in ("cell_lat", "cell_lon")]
    return (cells.withColumn("_step", F.explode(steps))
            .select((F.col("cell_lat") + F.col("_step.i")).alias("cell_lat"),
                    (F.col("cell_lon") + F.col("_step.j")).alias("cell_lon"),
                    ((F.col("_step.i") == 0) & (F.col("_step.j") == 0)).alias("own"), *others))


def new_hub_candidates(snapped: DataFrame, stations: DataFrame,
                       min_ends: int = CANDIDATE_MIN_ENDS) -> DataFrame:
    """Proposed hub sites: places dense with ride ends that no hub catches.

    Ride starts and ends with a position but no hub within the snap radius are counted
    on a fixed grid. A cell stands for itself and its eight neighbours, so a busy spot on
    a cell border counts whole. It is proposed when these hold at least ``min_ends`` ends
    and no neighbour stands for more; equal ones go to the busier, then the greater cell.
    Returned are the mean position of the ends, departures, arrivals, distinct vehicles
    (an estimate, exact for small numbers) and the nearest existing hub within 2 km.
    Ordered by demand. Sites two cells apart may share ends.
    """
    lat_cells, lon_cells = CANDIDATE_CELLS_PER_DEGREE
    stray = _both_ends(snapped, ["vehicle_id"]).where("station_id is null and lat is not null and lon is not null")
    counted = (stray.groupBy(grid_cell("lat", lat_cells).alias("cell_lat"), grid_cell("lon", lon_cells).alias("cell_lon"))
               .agg(F.count("*").alias("n"), F.sum("_dep").alias("dep"), F.sum("_arr").alias("arr"),
                    F.sum("lat").alias("lat"), F.sum("lon").alias("lon"), F.hll_sketch_agg("vehicle_id").alias("ids")))
    summed = (_around(counted).groupBy("cell_lat", "cell_lon")
              .agg(F.sum("n").alias("ride_ends"), F.sum(F.when(F.col("own"), F.col("n"))).alias("n"),
                   F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"),
                   F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("vehicles"),
                   (F.sum("lat") / F.sum("n")).alias("candidate_lat"), (F.sum("lon") / F.sum("n")).alias("candidate_lon"))
              .where((F.col("ride_ends") >= min_ends) & F.col("n").isNotNull())
              .withColumn("rank", F.struct("ride_ends", "n", "cell_lat", "cell_lon")))
    site = F.struct("rank", "ride_ends", "departures", "arrivals", "vehicles", "candidate_lat", "candidate_lon")
    cells = (_around(summed).groupBy("cell_lat", "cell_lon")
             .agg(F.max("rank").alias("best"), F.max(F.when(F.col("own"), site)).alias("site"))
             .where("site.rank = best").select("cell_lat", "cell_lon", "site.*").drop("rank"))
    index = hub_cells(stations, CANDIDATE_SEARCH_M)
    located = snap_points(cells, index, "candidate_lat", "candidate_lon", "nearest_hub_id",
                          CANDIDATE_SEARCH_M)
    hubs = stations.select(F.col("station_id").alias("nearest_hub_id"),
                           F.col("latitude").alias("_hlat"), F.col("longitude").alias("_hlon"))
    return (located.join(hubs, "nearest_hub_id", "left")
            .withColumn("nearest_hub_m",
                        haversine_m("candidate_lat", "candidate_lon", "_hlat", "_hlon"))
            .select("cell_lat", "cell_lon", "candidate_lat", "candidate_lon", "ride_ends",
                    "departures", "arrivals", "vehicles", "nearest_hub_id", "nearest_hub_m")
            .orderBy(F.col("ride_ends").desc(), "cell_lat", "cell_lon"))


def vehicle_battery_drain(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per vehicle and local day of departure: battery used while riding, per kilometre.

    A ride's battery use is the mean battery reading of its vehicle at the
    departure instant minus the mean reading at the arrival instant (readings
    at one instant are averaged, since a shared id can report several). Rides
    without both readings count as rides and distance but not as battery use.
    ``battery_used_per_km`` divides the battery used by the kilometres of the
    rides that have both readings; a steadily rising value flags a wearing
    battery. Only the readings at a ride's start or end are grouped.
    """
    ends = trips.select("vehicle_id", F.explode(F.array("departed_at", "arrived_at")).alias("measured_at")).distinct()
    readings = (snapshots.where(F.col("current_fuel_percent").isNotNull())
                .join(ends, ["vehicle_id", "measured_at"], "left_semi")
                .groupBy("vehicle_id", "measured_at")
                .agg(F.avg("current_fuel_percent").alias("_fuel")))
    at_start = readings.select(F.col("vehicle_id").alias("_sv"), F.col("measured_at").alias("_st"),
                               F.col("_fuel").alias("_start_fuel"))
    at_end = readings.select(F.col("vehicle_id").alias("_ev"), F.col("measured_at").alias("_et"),
                             F.col("_fuel").alias("_end_fuel"))
    rides = (trips
             .join(at_start, (trips["vehicle_id"] == at_start["_sv"])
                   & (trips["departed_at"] == at_start["_st"]), "left")
             .join(at_end, (trips["vehicle_id"] == at_end["_ev"])
                   & (trips["arrived_at"] == at_end["_et"]), "left")
             .withColumn("_used", F.col("_start_fuel") - F.col("_end_fuel")))
    known = F.col("_used").isNotNull()
    daily = (rides
             .groupBy("vehicle_id", F.col("departed_at").cast("date").alias("dt"))
             .agg(F.count(F.lit(1)).alias("rides"),
                  (F.sum("distance_m") / F.lit(1000.0)).alias("ridden_km"),
                  F.count_if(known).alias("rides_with_battery"),
                  F.sum("_used").alias("battery_used"),
                  (F.sum(F.when(known, F.col("distance_m"))) / F.lit(1000.0)).alias("_known_km")))
    return daily.select("vehicle_id", "dt", "rides", "ridden_km", "rides_with_battery",
                        "battery_used",
                        F.try_divide(F.col("battery_used"), F.col("_known_km"))
                        .alias("battery_used_per_km"))


REBALANCE_EMPTY_SHARE = 0.5
"""A hub-hour with at least this share of empty polls needs vehicles."""
REBALANCE_SPARE_VEHICLES = 5
"""A hub-hour whose fewest available vehicles is at least this can give some away."""
REBALANCE_RADIUS_M = 1_000.0
"""Largest distance between a hub in need and the hub that supplies it."""


def hub_rebalancing_moves(utilization: DataFrame, stations: DataFrame,
                          empty_share: float = REBALANCE_EMPTY_SHARE,
                          spare: int = REBALANCE_SPARE_VEHICLES,
                          radius_m: float = REBALANCE_RADIUS_M) -> DataFrame:
    """Rebalancing work list: for every hub-hour that ran mostly empty, the nearest donor hub.

    A donor is a hub within ``radius_m`` that never had fewer than ``spare``
    vehicles in the same hour. Donors are indexed by (hour, cube cell) as in
    hub snapping, so each hub in need searches only the donors of its own
    hour and neighbourhood (ties go to the smaller station id). Hub-hours
    without a donor in reach are kept with a null donor: they need a van.
    """
    located = (utilization.join(stations.select("station_id", "latitude", "longitude"),
                                "station_id", "inner")
               .where(F.col("hour").isNotNull()))
    needy = located.where(F.col("empty_share") >= F.lit(empty_share))
    donors = (located.where(F.col("min_bikes_available") >= F.lit(spare))
              .select("hour", "station_id", "latitude", "longitude",
                      F.col("min_bikes_available").alias("spare_vehicles")))
    donor_cells = (donors
                   .select("hour", F.explode(neighbour_cells("latitude", "longitude", radius_m))
                           .alias("_cell"),
                           F.struct("station_id", "latitude", "longitude").alias("hub"))
                   .groupBy("hour", "_cell").agg(F.collect_list("hub").alias("_donors")))
    keyed = needy.withColumn("_cell", cube_cell("latitude", "longitude", radius_m))
    matched = keyed.join(donor_cells, ["hour", "_cell"], "left")
    near = F.filter(
        F.transform(F.col("_donors"), lambda h: F.struct(
            haversine_m(F.col("latitude"), F.col("longitude"), h["latitude"], h["longitude"])
            .alias("distance_m"), h["station_id"].alias("donor_station_id"))),
        lambda c: (c["distance_m"] < F.lit(radius_m))
        & (c["donor_station_id"] != F.col("station_id")))
    best = F.array_min(near)
    moves = matched.select("hour", "station_id", "empty_share",
                           best["donor_station_id"].alias("donor_station_id"),
                           best["distance_m"].alias("distance_m"))
    spare_of = donors.select("hour", F.col("station_id").alias("donor_station_id"),
                             "spare_vehicles")
    return moves.join(spare_of, ["hour", "donor_station_id"], "left").select(
        "hour", "station_id", "empty_share", "donor_station_id", "spare_vehicles", "distance_m")


def vehicle_state_history(vehicle_reports: DataFrame) -> DataFrame:
    """Each vehicle's runs of one service state: disabled, reserved or rentable.

    Equal reports of one instant count once. A run ends where the vehicle's next one
    begins; the latest is open. Rows are ordered per vehicle and hour, so that an id
    shared by many devices is never one task.
    """
    state = F.when(F.col("is_disabled"), "disabled").when(F.col("is_reserved"), "reserved").otherwise("rentable")
    reports = (vehicle_reports.where("bike_id is not null and last_reported is not null "
                                     "and is_disabled is not null and is_reserved is not null")
               .select(F.col("bike_id").alias("vehicle_id"), "last_reported", state.alias("state")).distinct())
    hour, order = F.floor(F.col("last_reported") / 3600), [F.col("last_reported"), F.col("state")]
    changed = with_previous(reports, "vehicle_id", hour, order, ["state"]).withColumn(
        "_new", (~F.col("_has_previous") | (F.col("state") != F.col("previous_state"))).cast("int"))
    numbered = running_sum_before(changed, "vehicle_id", hour, order, F.col("_new"), "_earlier")
    runs = (numbered.withColumn("_run", F.col("_earlier") + F.col("_new"))
            .groupBy("vehicle_id", "_run", "state")
            .agg(F.min("last_reported").alias("start"), F.count("*").alias("reports")))
    # Read backwards, the run before each one is the vehicle's next.
    closed = with_previous(runs, "vehicle_id", -F.floor(F.col("start") / 3600), [F.col("_run").desc()], ["start"])
    return closed.select("vehicle_id", "state", F.timestamp_seconds("start").alias("valid_from"),
                         F.timestamp_seconds("previous_start").alias("valid_to"), "reports")


def unmet_demand_by_hub(utilization: DataFrame, net_flow: DataFrame) -> DataFrame:
    """Rides each hub loses while empty: its departures per stocked hour times its empty hours.

    Null for hubs that were always empty, since no rate is known; 0 for those that never were.
    """
    hours = (utilization.where("station_id is not null and hour is not null")
             .join(net_flow.select("station_id", "hour", "departures"), ["station_id", "hour"], "left")
             .groupBy("station_id")
             .agg(F.count("*").alias("hours"), F.sum("empty_share").alias("empty_hours"),
                  F.coalesce(F.sum("departures"), F.lit(0)).cast("bigint").alias("departures")))
    lost = F.try_divide(F.col("departures").cast("double"), F.col("hours") - F.col("empty_hours")) * F.col("empty_hours")
    return hours.withColumn("lost_rides", lost)
