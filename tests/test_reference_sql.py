"""Each query against its DuckDB reference SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from farelight.plans import batch, dashboard, landing, trips
from farelight.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ("trip_records", "legacy_trips", "landing_files", "analysis_docs")
PLAN_MODULES = (trips, landing, dashboard, batch)


def _plan(name: str):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = _plan(name)(spark, path)
    columns, expected = _duck(path, REFERENCE_SQL[name])
    assert df.columns == list(columns)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
