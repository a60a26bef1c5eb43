"""Physical plans: no Python UDF, no cross or nested-loop join, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from fleetlens import jobs

READING = """
build_all data_quality_checks driest_stations duplicate_poll_files fare_quote_table
feed_freshness fleet_battery_trend fleet_size_hourly gps_outliers hub_net_flow_hourly
hub_rebalancing_moves idle_vehicles implausible_fast_trips latest_utilization
low_battery_vehicles_by_hub missing_polls new_hub_candidates od_top_flows_daily
out_of_order_reports plan_price_history report_staleness_hourly revenue_by_hour
revenue_by_hour_of_day revenue_by_plan_daily shared_vehicle_ids station_board station_by_name
station_capacity_utilization station_empty_spells station_history station_history_scd2
station_names station_turnover_daily trip_key_duplicates trip_summary
unsnapped_trip_ends_hourly vehicle_battery_drain vehicle_daily_usage
vehicle_density_grid_hourly vehicle_dwell_between_rides vehicle_last_position
vehicle_trips_utc_clock vehicle_type_catalog
""".split()
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READING)
def test_no_python_udf_and_no_cross_join(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [word for word in FORBIDDEN if word in text]


def test_ride_reconstruction_reads_only_the_columns_it_needs(spark, data_dir):
    from fleetlens.plans.pipeline import FleetPipeline
    text = plan_text(FleetPipeline(spark, os.path.join(data_dir, "sf0.001")).fct_vehicle_trips)
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans
    for line in scans:
        for unused in ("poll_file", "vehicle_type_id", "current_range_meters", "system_id"):
            assert unused not in line


def test_hub_filter_reaches_the_scan(spark, data_dir):
    from fleetlens.plans.pipeline import FleetPipeline
    root = os.path.join(data_dir, "sf0.001")
    reports = FleetPipeline(spark, root).landing.vehicle_reports()
    text = plan_text(reports.where("bike_id = 'x'").select("lat"))
    assert "PushedFilters: [IsNotNull(bike_id), EqualTo(bike_id,x)]" in text


def test_ride_reconstruction_shares_its_track_shuffle(spark, data_dir):
    from fleetlens.plans.pipeline import FleetPipeline
    rides = FleetPipeline(spark, os.path.join(data_dir, "sf0.001")).fct_vehicle_trips
    rides.collect()
    text = plan_text(rides)
    assert "isFinalPlan=true" in text
    # Reports are read and shuffled once; only the ends of hours are shuffled again.
    final = text.split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert final.count("ShuffleQueryStage") == 2
    assert text.count("Exchange hashpartitioning") <= 5


def test_ride_reconstruction_leaves_out_parked_vehicles_after_one_pass(spark, data_dir):
    from fleetlens.plans.pipeline import FleetPipeline
    rides = FleetPipeline(spark, os.path.join(data_dir, "sf0.001")).fct_vehicle_trips
    steps = re.findall(r"^[ :+*()\d-]*(Window|Filter|Scan|FileScan)\b", rides._jdf.queryExecution().sparkPlan().toString(), re.M)
    first = len(steps) - 1 - steps[::-1].index("Window")
    assert steps[first - 1] == "Filter"


def test_reports_over_built_tables_scan_only_the_mart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs.mart_trips_enriched(spark, root)
    for report in (jobs.trip_summary, jobs.revenue_by_hour, jobs.revenue_by_hour_of_day):
        text = plan_text(report(spark, root, built=True))
        assert "mart_trips_enriched" in text and "vehicle_reports" not in text
        assert report(spark, root, built=True).count() == report(spark, root).count()


def test_battery_drain_rebuilds_rides_once(spark, data_dir):
    text = plan_text(jobs.vehicle_battery_drain(spark, os.path.join(data_dir, "sf0.001")))
    assert "vehicle_reports" in text
    assert "Window" not in text
