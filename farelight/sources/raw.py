"""Readers of raw trips that conform drifting file schemas to the canonical trip types.

Monthly files change schema over time: zone ids were ``int`` and later
``bigint``, ``airport_fee`` was an all-null ``int`` before it became
``double``, and columns appear (``cbd_congestion_fee``) or are missing
(``tips``).  A single read of mixed files fails, and so does ``mergeSchema``
(it does not widen ``int`` to ``bigint``).  Each schema version is therefore
read on its own, cast to the canonical types (widening only, values
unchanged) and unioned by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelight.schema import RAW_TRIP_SCHEMA, SOURCE_FILE, SRC_MONTH, SRC_YEAR

# Boolean columns telling, per row, whether its source had the optional column.
TIPS_MARKER = "_source_has_tips"
SHARED_MARKER = "_source_has_shared_flag"

# Both layouts of monthly files: .../{YYYY}/{MM}.parquet and .../src_year={YYYY}/src_month={M}/...
_PERIOD_IN_PATH = r"/(?:src_year=)?([0-9]{4})/(?:src_month=)?([0-9]{1,2})(?:\.parquet|/)"
_FILE_IN_PATH = r"((?:[^/]+/){2}[0-9]{4}/[0-9]{1,2}\.parquet)"


def _path_part(path: Column, pattern: str, group: int) -> Column:
    """Group ``group`` of ``pattern`` in ``path``, null when it does not match."""
    return F.nullif(F.regexp_extract(path, pattern, group), F.lit(""))


def period_from_path(path: Column) -> tuple[Column, Column, Column]:
    """Source year, month and monthly file (``.../{YYYY}/{MM}.parquet``) of a file path."""
    return (_path_part(path, _PERIOD_IN_PATH, 1).cast("int"),
            _path_part(path, _PERIOD_IN_PATH, 2).cast("int"),
            F.coalesce(_path_part(path, _FILE_IN_PATH, 1), path))


def conform_trips(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA,
                  add_missing: bool = True) -> DataFrame:
    """Cast known columns to ``schema``'s types, in its order; other columns follow unchanged.

    With ``add_missing``, a canonical column the frame lacks becomes a typed
    null column; without it, the column stays absent (so measures that need
    it are left out downstream).
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif add_missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extras)


def with_source_period(df: DataFrame) -> DataFrame:
    """Fill ``src_year``, ``src_month`` and ``source_file`` from each row's file path when absent.

    Raw files are laid out as ``.../{YYYY}/{MM}.parquet``; the period of the
    file, not the pickup time, decides where a row belongs.
    """
    year, month, source = period_from_path(F.col("_metadata.file_path"))
    missing = {}
    if SRC_YEAR not in df.columns:
        missing[SRC_YEAR] = year
    if SRC_MONTH not in df.columns:
        missing[SRC_MONTH] = month
    if SOURCE_FILE not in df.columns:
        missing[SOURCE_FILE] = source
    return df.withColumns(missing) if missing else df


def read_trip_files(spark: SparkSession, path: str, add_missing: bool = True) -> DataFrame:
    """Read one schema version of raw trips (a file, a folder or a glob) with canonical types."""
    return conform_trips(with_source_period(spark.read.parquet(path)), add_missing=add_missing)


def scan_raw(spark: SparkSession, paths: Sequence[str | Sequence[str]],
             periods: Sequence[tuple[int, int]] | None = None, mark_sources: bool = False,
             file_column: str | None = None) -> DataFrame:
    """Raw trips of several schema versions as one frame with the canonical columns.

    Each entry of ``paths`` is one schema version: a path, or a list of paths
    that share a schema.  Versions are read one by one and unioned by name; a column a version lacks
    is null in its rows.  ``periods`` keeps only those (year, month) files,
    a filter that reaches the scan.  ``mark_sources`` adds boolean marker
    columns saying whether a row's source had ``tips`` and
    ``shared_request_flag``, so summaries can tell "never recorded" from zero.
    ``file_column`` adds a column of that name with the path of each row's file.
    """
    frames = []
    for p in paths:
        df = spark.read.parquet(*([p] if isinstance(p, str) else p))
        if file_column:
            df = df.withColumn(file_column, F.col("_metadata.file_path"))
        df = with_source_period(df)
        if mark_sources:
            df = df.withColumns({TIPS_MARKER: F.lit("tips" in df.columns),
                                 SHARED_MARKER: F.lit("shared_request_flag" in df.columns)})
        frames.append(conform_trips(df))
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if periods:
        out = out.where(period_filter(periods))
    return out


def monthly_file_path(root: str, dataset: str, year: int, month: int) -> str:
    """Path of one monthly raw file: ``{root}/raw-data/{dataset}/{YYYY}/{MM}.parquet``."""
    return f"{root.rstrip('/')}/raw-data/{dataset}/{int(year):04d}/{int(month):02d}.parquet"


def scan_raw_months(spark: SparkSession, root: str, periods: Sequence[tuple[int, int]],
                    dataset: str = "fhvhv") -> DataFrame:
    """Raw trips of the given months, reading only their files (each file is its own schema version).

    A missing or unreadable file raises, so a caller cleaning months one by one
    can mark that month failed and go on with the others.
    """
    paths = [monthly_file_path(root, dataset, y, m) for y, m in periods]
    return scan_raw(spark, group_by_schema(spark, paths))


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> tuple[dict[str, str], dict[str, str]]:
    """The schema of each file whose footer can be read, and the error of each other one."""
    def footer(path: str) -> tuple[str | None, str | None]:
        try:
            return spark.read.parquet(path).schema.json(), None
        except Exception as err:  # whatever is wrong with one file must not stop the others
            return None, f"{type(err).__name__}: {err}"

    with ThreadPoolExecutor(8) as pool:
        found = dict(zip(paths, pool.map(footer, paths)))
    return {p: s for p, (s, _) in found.items() if s is not None}, {p: e for p, (_, e) in found.items() if e is not None}


def same_schema(schemas: dict[str, str]) -> list[list[str]]:
    """Files grouped by their schema, so each group is one scan."""
    groups: dict[str, list[str]] = {}
    for path, schema in schemas.items():
        groups.setdefault(schema, []).append(path)
    return list(groups.values())


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """``paths`` grouped by file schema (one footer read per path); one that can't be read raises."""
    schemas, errors = file_schemas(spark, paths)
    if errors:
        raise OSError("; ".join(f"{path}: {error}" for path, error in errors.items()))
    return same_schema(schemas)


def period_filter(periods: Sequence[tuple[int, int]]) -> Column:
    """Rows whose source period is one of ``periods``."""
    cond = None
    for year, month in periods:
        one = (F.col(SRC_YEAR) == F.lit(year)) & (F.col(SRC_MONTH) == F.lit(month))
        cond = one if cond is None else cond | one
    return cond if cond is not None else F.lit(False)


def period_range_filter(first: tuple[int, int], last: tuple[int, int]) -> Column:
    """Rows whose source period lies between ``first`` and ``last`` inclusive."""
    y, m = F.col(SRC_YEAR), F.col(SRC_MONTH)
    after = (y > F.lit(first[0])) | ((y == F.lit(first[0])) & (m >= F.lit(first[1])))
    before = (y < F.lit(last[0])) | ((y == F.lit(last[0])) & (m <= F.lit(last[1])))
    return after & before
