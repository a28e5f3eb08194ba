"""Plan shape: partition pruning, one scan per aggregation, pushed filters and no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

from farelight.config import Workspace
from farelight.operators import analysis, cleaning
from farelight.plans import tables, trips
from farelight.plans.batch import clean_periods
from farelight.sources import clean_store
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_of_one_year_prunes_partitions(spark, workdir):
    ws = Workspace(workdir)
    clean_periods(tables.trip_records(spark, data_dir("sf0.001")), ws)
    plan = _plan(clean_store.scan_clean_year(spark, ws.clean, 2024))
    assert "PartitionFilters: [isnotnull(src_year" in plan and "(src_year#" in plan and "= 2024)]" in plan


def test_year_documents_scan_trips_once(spark):
    clean = cleaning.clean_trips(tables.trip_records(spark, data_dir("sf0.001")))
    plan = _plan(analysis.year_analysis(clean, "t"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Expand" in plan


def test_validity_filters_reach_the_scan(spark):
    plan = _plan(trips.clean_trips(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for f in ("IsNotNull(pickup_datetime)", "IsNotNull(DOLocationID)", "GreaterThan(trip_miles,0.0)",
              "LessThan(base_passenger_fare,1000.0)"):
        assert f in pushed


def test_aggregations_prune_columns(spark):
    plan = _plan(trips.hourly_patterns(spark, data_dir("sf0.001")))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "hvfhs_license_num" not in schema and "originating_base_num" not in schema


def test_no_python_udfs(spark):
    for name in ("clean_trips", "monthly_metrics", "day_of_week_patterns", "conformed_history_summary"):
        plan = _plan(getattr(trips, name)(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
