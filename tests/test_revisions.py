"""Changed documents, shifted demand and merged files, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from farelight.operators import breaks, cleaning, revisions
from farelight.sources import clean_store, compaction
from tests.rows import frame, row


def test_changes_between_versions(spark):
    at = [dt.datetime(2024, 1, day) for day in range(1, 7)]
    docs = [("a", at[0], '{"n": 1, "s": "x", "list": [1, {"k": null}], "e": {}, "a/b~": true}'),
            ("a", at[1], "{'n': 7}"), ("a", at[1], None), ("a", at[2], '{"n": 1} 2'),
            ("a", at[3], '{"s": "\\u0078", "n": 5, "n": 1.0, "list": [10e-1, {}], "e": [], "a/b~": "true"}'),
            ("a", at[3], '{"s": "\\u0078", "n": 5, "n": 1.0, "list": [10e-1, {}], "e": [], "a/b~": "true"}'),
            ("a", at[4], '{"big": 12345678901234567890.10, "null": null}'),
            ("a", at[5], '{"big": 12345678901234567890.1}'),
            ("b", at[0], '{"only": 1}')]
    rows = revisions.document_changes(spark.createDataFrame(docs, "doc_key string, written_at timestamp_ntz, body string")).collect()
    assert {tuple(r) for r in rows} == {
        ("a", at[3], "/list/1/k", "removed", "null", None), ("a", at[3], "/list/1", "added", None, "{}"),
        ("a", at[3], "/e", "changed", "{}", "[]"), ("a", at[3], "/a~1b~0", "changed", "true", '"true"'),
        ("a", at[4], "/s", "removed", '"x"', None), ("a", at[4], "/n", "removed", "1", None), ("a", at[4], "/list/0", "removed", "1", None),
        ("a", at[4], "/list/1", "removed", "{}", None), ("a", at[4], "/e", "removed", "[]", None), ("a", at[4], "/a~1b~0", "removed", '"true"', None),
        ("a", at[4], "/big", "added", None, "12345678901234567890.1"), ("a", at[4], "/null", "added", None, "null"),
        ("a", at[5], "/null", "removed", "null", None)}
    assert len(rows) == 13


def every_cut(daily: np.ndarray, least: int) -> list[int]:
    """The best cuts among all there are."""
    days = len(daily)
    price = 3 * max(np.mean(np.diff(daily) ** 2) / 2, 1 / least) * math.log(days)
    found = []
    for count in range(days // least):
        for cuts in itertools.combinations(range(least, days), count):
            parts = np.split(daily, cuts)
            if min(map(len, parts)) >= least:
                found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * count, 6), count, cuts))
    return list(min(found)[2])


@pytest.mark.parametrize("seed", range(20))
def test_level_shifts_are_the_best_of_all(monkeypatch, seed):
    monkeypatch.setattr(breaks, "LEAST_DAYS", 4)
    random = np.random.default_rng(seed)
    daily = np.repeat(random.integers(0, 9, 5), 4).astype(float) + random.integers(0, 2, 20)
    assert breaks.level_shifts(daily) == every_cut(daily, 4)
    assert breaks.level_shifts(np.full(20, 3.0)) == []


def test_demand_breaks_of_zones(spark):
    trips = []
    for day in range(91):  # January to March 2024
        at = dt.datetime(2024, 1, 1, 12) + dt.timedelta(day)
        for zone, count in ((1, 2), (2, 1 if day < 40 else 6)):
            trips += [row(PULocationID=zone, pickup_datetime=at, dropoff_datetime=at + dt.timedelta(minutes=9), src_month=at.month)] * count
    trips.append(row(pickup_datetime=dt.datetime(2023, 12, 31, 23), src_month=1))
    found = breaks.demand_breaks(cleaning.clean_trips(frame(spark, trips))).collect()
    assert [tuple(r) for r in found] == [(2, dt.date(2024, 2, 10), 1.0, 6.0)]
    assert breaks.demand_breaks(cleaning.clean_trips(frame(spark, []))).count() == 0


def test_merged_files_are_written_by_a_task_each(spark, workdir):
    trips = [row(src_month=month, trip_miles=1.0 + at) for month in range(1, 13) for at in range(4)]
    clean_store.write_clean(cleaning.clean_trips(frame(spark, trips)).repartition(4), f"{workdir}/clean")
    compaction.compact_months(spark, f"{workdir}/clean", f"{workdir}/copies")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{workdir}/clean").select("path").collect()
    tasks = {r.path.rsplit("/", 1)[1].split("-")[1] for r in files}  # a file's name begins with its task's number
    assert len(files) == len(tasks) == 12


def test_merging_files_keeps_rows_even_if_interrupted(spark, workdir, monkeypatch):
    trips = [row(src_month=month, trip_miles=1.0 + at % 50) for month in (1, 2) for at in range(200)] + [row(src_month=3)]
    root, copies = f"{workdir}/clean", f"{workdir}/copies"
    clean_store.write_clean(cleaning.clean_trips(frame(spark, trips)).repartition(6), root)
    rows = lambda: sorted(map(str, clean_store.scan_clean(spark, root).collect()))
    names = lambda: {r.path for r in spark.read.format("binaryFile").load(root).select("path").collect()}
    before = rows()

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # a complete copy, not put in place
        patch.setattr(compaction, "_put_in_place", stopped)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_months(spark, root, copies)
    clean_store.empty_months(spark, root, [(2024, 1)])  # as if it stopped while it replaced the first month
    compaction.finish_interrupted(spark, root, copies)
    assert rows() == before

    clean_store.write_clean(clean_store.scan_clean(spark, root).where("src_month = 2").repartition(5), root)
    found = {r.src_month: (r.trips, r.files_before, r.files_after) for r in compaction.compact_months(spark, root, copies).collect()}
    assert found == {1: (200, 1, 1), 2: (200, 5, 1), 3: (1, 1, 1)}
    files = names()
    compaction.compact_months(spark, root, copies)
    assert rows() == before and names() == files
