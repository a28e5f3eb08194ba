"""Reference SQL (DuckDB) stating what the queries compute, for testing them.

Each constant is one DuckDB query over views named after the input tables
(``trip_records``, ``legacy_trips``, ``landing_files``, ``analysis_docs``).
They are written independently of the Spark jobs: plain filters, CASE
expressions and GROUP BY.  Rounding to two decimals uses
``format('{:.2f}', x)`` (exact binary value, ties to even), and means are
exact sums of 1/10000 units divided once, as the jobs compute them.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"CAST(format('{{:.2f}}', ({x})) AS DOUBLE)"


def _units(col: str, units: int = 10000) -> str:
    return f"CAST(floor(({col}) * {units}.0 + 0.5) AS BIGINT)"


def _mean(col: str, units: int = 10000, n: str = "count(*)") -> str:
    return f"(CAST(sum({_units(col, units)}) AS DOUBLE) / ({n} * {units}.0))"


def _total(col: str) -> str:
    return f"(CAST(sum({_units(col)}) AS DOUBLE) / 10000.0)"


def _fill(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END)"


_SECONDS = "(epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000)"
_STEP1 = ("(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL "
          "AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)")
_STEP2 = "coalesce(pickup_datetime < dropoff_datetime, false)"
_STEP3 = ("coalesce(trip_miles > 0 AND trip_miles < 500 AND NOT isnan(trip_miles) "
          "AND base_passenger_fare >= 0 AND base_passenger_fare < 1000 AND NOT isnan(base_passenger_fare), false)")
_VALID = f"({_STEP1} AND {_STEP2} AND {_STEP3})"

_MONEY = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay")
_FLAGS = ("shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag", "wav_match_flag")
_RAW_COLUMNS = (
    "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
    "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "trip_time", "base_passenger_fare", *_MONEY, *_FLAGS, "cbd_congestion_fee",
    "src_year", "src_month", "source_file",
)


def _clean_select(table: str, present: tuple[str, ...] = _RAW_COLUMNS) -> str:
    cols = []
    for c in _RAW_COLUMNS:
        if c in _MONEY:
            cols.append(f"{_fill(c)} AS {c}" if c in present else None)
        elif c in _FLAGS:
            cols.append(f"coalesce({c} = 'Y', false) AS {c}" if c in present else None)
        elif c in ("PULocationID", "DOLocationID"):
            cols.append(f"CAST({c} AS BIGINT) AS {c}")
        elif c in present:
            cols.append(c)
    parts = [_fill(c) for c in ("tolls", "sales_tax", "congestion_surcharge", "airport_fee", "tips") if c in present]
    total = " + ".join(["base_passenger_fare", *parts])
    cols.append(f"{_SECONDS} / 60.0 AS trip_duration_minutes")
    cols.append(f"{total} AS total_amount")
    return f"SELECT {', '.join(c for c in cols if c)} FROM {table} WHERE {_VALID}"


_CLEAN = f"WITH clean AS ({_clean_select('trip_records')}) "


def _summary(tips: bool = True, shared: bool = True) -> str:
    out = [
        "count(*) AS total_trips",
        f"{_r2(_total('base_passenger_fare'))} AS total_revenue",
        f"{_r2(_mean('base_passenger_fare'))} AS avg_fare",
        f"{_r2(_mean('trip_miles'))} AS avg_distance",
        f"{_r2(_mean('trip_duration_minutes', 60))} AS avg_duration",
    ]
    if tips:
        out += [f"{_r2(_total('tips'))} AS total_tips", f"{_r2(_mean('tips'))} AS avg_tips"]
    if shared:
        out += ["count(*) FILTER (WHERE shared_request_flag) AS shared_trips",
                f"{_r2('(count(*) FILTER (WHERE shared_request_flag))::DOUBLE / count(*) * 100')} "
                "AS shared_trip_rate"]
    return ", ".join(out)


def _pattern() -> str:
    return (f"count(*) AS total_trips, {_r2(_mean('base_passenger_fare'))} AS avg_fare, "
            f"{_r2(_mean('trip_miles'))} AS avg_distance")


_DAY_NAME = ("(['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'])"
             "[dayofweek(pickup_datetime) + 1]")

CLEAN_TRIPS_SQL = _clean_select("trip_records")

REJECTED_TRIPS_SQL = (
    f"SELECT {', '.join(_RAW_COLUMNS)}, CASE WHEN NOT {_STEP1} THEN 'critical_null' "
    f"WHEN NOT {_STEP2} THEN 'time_order' ELSE 'value_range' END AS reject_reason "
    f"FROM trip_records WHERE NOT {_VALID}"
)

_QUALITY_COUNTS = (
    "count(*) AS original_records",
    f"count(*) FILTER (WHERE {_STEP1}) AS after_null_check",
    f"count(*) FILTER (WHERE {_STEP1} AND {_STEP2}) AS after_time_check",
    f"count(*) FILTER (WHERE {_VALID}) AS after_range_check",
)

CLEANING_FUNNEL_SQL = (
    f"SELECT src_year, src_month, {', '.join(_QUALITY_COUNTS)}, "
    f"count(*) FILTER (WHERE {_VALID}) AS clean_records "
    "FROM trip_records GROUP BY src_year, src_month ORDER BY src_year, src_month"
)

QUALITY_SCORE_SQL = (
    "SELECT src_year, src_month, count(*) AS original_records, "
    f"count(*) FILTER (WHERE {_VALID}) AS clean_records, "
    f"count(*) - count(*) FILTER (WHERE {_VALID}) AS removed_records, "
    f"{_r2(f'(count(*) FILTER (WHERE {_VALID}))::DOUBLE / count(*) * 100')} AS quality_score_percent "
    "FROM trip_records GROUP BY src_year, src_month ORDER BY src_year, src_month"
)


def _stat_mean(expr: str, units: int = 10000) -> str:
    n = f"count(*) FILTER (WHERE {_VALID})"
    s = f"sum(CASE WHEN {_VALID} THEN CAST(floor(({expr}) * {units}.0 + 0.5) AS BIGINT) END)"
    return f"coalesce({_r2(f'CAST({s} AS DOUBLE) / ({n} * {units}.0)')}, 0.0)"


QUALITY_STATISTICS_SQL = (
    "SELECT src_year, src_month, "
    f"count(*) FILTER (WHERE {_VALID}) AS total_trips, "
    f"{_stat_mean('trip_miles')} AS avg_trip_miles, "
    f"{_stat_mean(_SECONDS + ' / 60.0', 60)} AS avg_trip_duration_min, "
    f"{_stat_mean('base_passenger_fare')} AS avg_fare_usd, "
    f"{_stat_mean(_fill('tips'))} AS avg_tips_usd, "
    "coalesce(" + _r2(f"CAST(sum(CASE WHEN {_VALID} THEN {_units('base_passenger_fare')} END) AS DOUBLE) / 10000.0")
    + ", 0.0) AS total_revenue_usd "
    "FROM trip_records GROUP BY src_year, src_month ORDER BY src_year, src_month"
)

TRIP_SUMMARY_BY_YEAR_SQL = (
    _CLEAN + f"SELECT {_summary()}, src_year AS year FROM clean GROUP BY src_year ORDER BY year"
)

TRIP_SUMMARY_BY_MONTH_SQL = (
    _CLEAN + f"SELECT {_summary()}, src_year AS year, src_month AS month FROM clean "
    "GROUP BY src_year, src_month ORDER BY year, month"
)

TRIP_SUMMARY_OVERALL_SQL = _CLEAN + f"SELECT {_summary()} FROM clean"

_LEGACY_PRESENT = tuple(c for c in _RAW_COLUMNS if c not in ("tips", "shared_request_flag", "cbd_congestion_fee"))

LEGACY_TRIP_SUMMARY_SQL = (
    f"WITH clean AS ({_clean_select('legacy_trips', _LEGACY_PRESENT)}) "
    f"SELECT src_year AS year, {_summary(False, False)} FROM clean GROUP BY src_year ORDER BY year"
)

CONFORMED_HISTORY_SUMMARY_SQL = (
    "WITH raw AS (SELECT " + ", ".join(_RAW_COLUMNS) + ", true AS has_tips FROM trip_records "
    "UNION ALL BY NAME SELECT *, false AS has_tips FROM legacy_trips), "
    f"clean AS (SELECT *, {_SECONDS} / 60.0 AS trip_duration_minutes, {_fill('tips')} AS tips_filled, "
    "coalesce(shared_request_flag = 'Y', false) AS shared FROM raw WHERE " + _VALID + ") "
    "SELECT count(*) AS total_trips, "
    f"{_r2(_total('base_passenger_fare'))} AS total_revenue, "
    f"{_r2(_mean('base_passenger_fare'))} AS avg_fare, "
    f"{_r2(_mean('trip_miles'))} AS avg_distance, "
    f"{_r2(_mean('trip_duration_minutes', 60))} AS avg_duration, "
    f"CASE WHEN bool_or(has_tips) THEN {_r2(_total('tips_filled'))} END AS total_tips, "
    f"CASE WHEN bool_or(has_tips) THEN {_r2(_mean('tips_filled'))} END AS avg_tips, "
    "CASE WHEN bool_or(has_tips) THEN count(*) FILTER (WHERE shared) END AS shared_trips, "
    "CASE WHEN bool_or(has_tips) THEN "
    + _r2("(count(*) FILTER (WHERE shared))::DOUBLE / count(*) * 100") + " END AS shared_trip_rate, "
    "src_year AS year FROM clean GROUP BY src_year ORDER BY year"
)

MONTHLY_METRICS_SQL = (
    _CLEAN + f"SELECT src_year AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, {_summary()} "
    "FROM clean GROUP BY src_year, month(pickup_datetime) ORDER BY year, month"
)

HOURLY_PATTERNS_SQL = (
    _CLEAN + f"SELECT src_year AS year, CAST(hour(pickup_datetime) AS INTEGER) AS hour, {_pattern()} "
    "FROM clean GROUP BY src_year, hour(pickup_datetime) ORDER BY year, hour"
)

DAY_OF_WEEK_PATTERNS_SQL = (
    _CLEAN + "SELECT src_year AS year, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week, "
    f"{_DAY_NAME} AS day_name, {_pattern()} "
    "FROM clean GROUP BY src_year, dayofweek(pickup_datetime) ORDER BY year, day_of_week"
)

HOURLY_PATTERNS_BY_MONTH_SQL = (
    _CLEAN + "SELECT src_year AS year, src_month AS month, CAST(hour(pickup_datetime) AS INTEGER) AS hour, "
    f"{_pattern()} FROM clean GROUP BY src_year, src_month, hour(pickup_datetime) ORDER BY year, month, hour"
)

DAY_OF_WEEK_PATTERNS_BY_MONTH_SQL = (
    _CLEAN + "SELECT src_year AS year, src_month AS month, "
    "CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week, "
    f"{_DAY_NAME} AS day_name, {_pattern()} FROM clean "
    "GROUP BY src_year, src_month, dayofweek(pickup_datetime) ORDER BY year, month, day_of_week"
)

PEAK_HOURS_FROM_TRIPS_SQL = (
    f"WITH h AS ({HOURLY_PATTERNS_SQL}) "
    "SELECT year, CAST(rank AS INTEGER) AS rank, hour, total_trips, avg_fare FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_trips DESC, hour) AS rank FROM h) "
    "WHERE rank <= 5 ORDER BY year, rank"
)

WEEKDAY_VS_WEEKEND_FROM_TRIPS_SQL = (
    f"WITH d AS ({DAY_OF_WEEK_PATTERNS_SQL}) "
    "SELECT year, CASE WHEN day_of_week IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day_class, "
    "CAST(sum(total_trips) AS BIGINT) AS total_trips, avg(total_trips * avg_fare) AS avg_daily_revenue "
    "FROM d GROUP BY ALL ORDER BY year, day_class"
)

OVERALL_KPIS_FROM_TRIPS_SQL = (
    f"WITH y AS ({TRIP_SUMMARY_BY_YEAR_SQL}) "
    "SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue, "
    "count(*) AS total_years, CASE WHEN sum(total_trips) = 0 THEN 0.0 "
    "ELSE sum(total_revenue) / sum(total_trips) END AS avg_fare FROM y"
)

SCAN_RAW_CONFORMED_SQL = (
    "SELECT " + ", ".join(
        f"CAST({c} AS BIGINT) AS {c}" if c in ("PULocationID", "DOLocationID")
        else f"CAST({c} AS DOUBLE) AS {c}" if c == "airport_fee" else c for c in _RAW_COLUMNS)
    + " FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM legacy_trips)"
)

# ---- landing --------------------------------------------------------------------

_EXPECTED = (
    "SELECT 'fhvhv' AS dataset, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, "
    "printf('raw-data/fhvhv/%04d/%02d.parquet', y, m) AS path "
    "FROM range(2021, 2026) t(y), range(1, 13) u(m)"
)

LANDING_AUDIT_SQL = (
    f"WITH e AS ({_EXPECTED}) SELECT e.dataset, e.year, e.month, e.path, l.length, "
    "CASE WHEN l.path IS NULL THEN 'missing' WHEN l.length >= 1000000 THEN 'valid' ELSE 'too_small' END AS state, "
    "(l.path IS NULL OR l.length < 1000000) AS needs_fetch "
    "FROM e LEFT JOIN landing_files l ON e.path = l.path ORDER BY e.year, e.month"
)

FETCH_BATCHES_SQL = (
    f"WITH a AS ({LANDING_AUDIT_SQL}), t AS (SELECT dataset, year, month, path, "
    "row_number() OVER (ORDER BY year, month) AS position FROM a WHERE needs_fetch) "
    "SELECT dataset, year, month, path, CAST(position AS BIGINT) AS position, "
    "CAST((position - 1) // 5 + 1 AS BIGINT) AS batch FROM t ORDER BY position"
)

# ---- stored documents -------------------------------------------------------------

_CURRENT = (
    "SELECT doc_key, arg_max(written_at, written_at) AS written_at, arg_max(body, written_at) AS body "
    "FROM analysis_docs GROUP BY doc_key"
)

CURRENT_DOCUMENTS_SQL = (
    f"WITH c AS ({_CURRENT}) SELECT doc_key, CASE "
    "WHEN regexp_full_match(doc_key, 'analysis-results/by-year/[0-9]{4}_analysis\\.json') THEN 'year' "
    "WHEN regexp_full_match(doc_key, 'analysis-results/monthly/[0-9]{4}-[0-9]{2}_analysis\\.json') THEN 'month' "
    "WHEN doc_key = 'analysis-results/index.json' THEN 'index' "
    "WHEN regexp_full_match(doc_key, 'quality-reports/[^/]+/[0-9]{4}-[0-9]{2}\\.json') THEN 'quality' "
    "ELSE 'other' END AS kind, written_at, "
    "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed, body FROM c ORDER BY doc_key"
)

_SUMMARY_JSON = (
    ("total_trips", "BIGINT"), ("total_revenue", "DOUBLE"), ("avg_fare", "DOUBLE"),
    ("avg_distance", "DOUBLE"), ("avg_duration", "DOUBLE"), ("total_tips", "DOUBLE"),
    ("avg_tips", "DOUBLE"), ("shared_trips", "BIGINT"), ("shared_trip_rate", "DOUBLE"),
)


def _field(obj: str, name: str, kind: str, alias: str | None = None) -> str:
    """A JSON field as ``kind`` when its JSON type fits, else null."""
    path = f"'$.{name}'"
    alias = alias or name
    if kind == "BIGINT" or kind == "INTEGER":
        cond = f"json_type({obj}, {path}) IN ('UBIGINT', 'BIGINT')"
    elif kind == "DOUBLE":
        cond = f"json_type({obj}, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    else:
        cond = f"json_type({obj}, {path}) = 'VARCHAR'"
    value = f"{obj} ->> {path}"
    return f"CASE WHEN {cond} THEN TRY_CAST({value} AS {kind}) END AS {alias}"


_INDEX_ROWS = (
    f"WITH c AS ({_CURRENT}), i AS (SELECT CAST(body AS JSON) AS j FROM c "
    "WHERE doc_key = 'analysis-results/index.json' AND json_valid(body)), "
    "e AS (SELECT unnest(CAST(j -> '$.yearly_summaries' AS JSON[])) AS s, "
    "CASE WHEN json_type(j, '$.total_years') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.total_years' AS BIGINT) END "
    "AS total_years FROM i) "
    "SELECT " + ", ".join(_field("s", n, k) for n, k in _SUMMARY_JSON) + ", "
    + _field("s", "year", "INTEGER") + ", total_years FROM e"
)

READ_INDEX_SQL = _INDEX_ROWS + " ORDER BY year"

OVERALL_KPIS_SQL = (
    f"WITH r AS ({_INDEX_ROWS}) SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, "
    "sum(total_revenue) AS total_revenue, first(total_years) AS total_years, "
    "CASE WHEN sum(total_trips) = 0 THEN 0.0 ELSE sum(total_revenue) / sum(total_trips) END AS avg_fare "
    "FROM r GROUP BY total_years"
)

FLAT_MONTHLY_TREND_SQL = (
    f"WITH r AS ({_INDEX_ROWS}) SELECT year, CAST(m AS INTEGER) AS month, "
    "CAST(total_trips // 12 AS BIGINT) AS trips, total_revenue / 12 AS revenue, "
    "printf('%04d-%02d', year, m) AS year_month FROM r, range(1, 13) t(m) ORDER BY year, month"
)

AVAILABLE_YEARS_SQL = (
    f"WITH r AS ({_INDEX_ROWS}), y AS (SELECT DISTINCT year FROM r WHERE year IS NOT NULL) "
    "SELECT year, year = (SELECT max(year) FROM y) AS is_default FROM y ORDER BY year"
)

_YEAR_DOCS = (
    f"WITH c AS ({_CURRENT}), "
    "d AS (SELECT CAST(regexp_extract(doc_key, 'by-year/([0-9]{4})_', 1) AS INTEGER) AS key_year, "
    "CAST(body AS JSON) AS j FROM c WHERE regexp_full_match(doc_key, "
    "'analysis-results/by-year/[0-9]{4}_analysis\\.json') AND json_valid(body)) "
)

_DASHBOARD_HOURS = (
    f"{_YEAR_DOCS}, idx AS ({_INDEX_ROWS.replace('WITH c AS', 'WITH c2 AS').replace('FROM c ', 'FROM c2 ')}), "
    "listed AS (SELECT DISTINCT year FROM idx WHERE year IS NOT NULL), "
    "h AS (SELECT key_year AS year, unnest(CAST(j -> '$.hourly_patterns' AS JSON[])) AS e "
    "FROM d JOIN listed ON d.key_year = listed.year) "
)

PEAK_HOURS_SQL = (
    _DASHBOARD_HOURS + ", hp AS (SELECT year, "
    + ", ".join(_field("e", n, k) for n, k in (("hour", "INTEGER"), ("total_trips", "BIGINT"), ("avg_fare", "DOUBLE")))
    + " FROM h) SELECT year, CAST(rank AS INTEGER) AS rank, hour, total_trips, avg_fare FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_trips DESC NULLS LAST, hour NULLS LAST) AS rank "
    "FROM hp) WHERE rank <= 5 ORDER BY year, rank"
)

_YEAR_ROWS = (
    _YEAR_DOCS + ", y AS (SELECT coalesce(" + _field("j", "year", "INTEGER", "y").replace(" AS y", "")
    + ", key_year) AS year, j FROM d) "
)


def _section(section: str, fields: tuple[tuple[str, str], ...]) -> str:
    return (_YEAR_ROWS + f", e AS (SELECT year, unnest(CAST(j -> '$.{section}' AS JSON[])) AS e FROM y) "
            "SELECT year, " + ", ".join(_field("e", n, k) for n, k in fields) + " FROM e")


READ_YEAR_MONTHLY_METRICS_SQL = _section("monthly_metrics", (("month", "INTEGER"), *_SUMMARY_JSON)) + \
    " ORDER BY year, month"
_HOUR_FIELDS = (("hour", "INTEGER"), ("total_trips", "BIGINT"), ("avg_fare", "DOUBLE"), ("avg_distance", "DOUBLE"))
_DOW_FIELDS = (("day_of_week", "INTEGER"), ("day_name", "VARCHAR"), ("total_trips", "BIGINT"),
               ("avg_fare", "DOUBLE"), ("avg_distance", "DOUBLE"))
READ_YEAR_HOURLY_PATTERNS_SQL = _section("hourly_patterns", _HOUR_FIELDS) + " ORDER BY year, hour"
READ_YEAR_WEEKDAY_PATTERNS_SQL = _section("day_of_week_patterns", _DOW_FIELDS) + " ORDER BY year, day_of_week"

_QUALITY_FIELDS = (
    ("data_quality.original_records", "BIGINT", "original_records"),
    ("data_quality.clean_records", "BIGINT", "clean_records"),
    ("data_quality.removed_records", "BIGINT", "removed_records"),
    ("data_quality.quality_score_percent", "DOUBLE", "quality_score_percent"),
    ("statistics.total_trips", "BIGINT", "total_trips"),
    ("statistics.avg_trip_miles", "DOUBLE", "avg_trip_miles"),
    ("statistics.avg_trip_duration_min", "DOUBLE", "avg_trip_duration_min"),
    ("statistics.avg_fare_usd", "DOUBLE", "avg_fare_usd"),
    ("statistics.avg_tips_usd", "DOUBLE", "avg_tips_usd"),
    ("statistics.total_revenue_usd", "DOUBLE", "total_revenue_usd"),
)
_QUALITY_KEY = "quality-reports/([^/]+)/([0-9]{4})-([0-9]{2})\\.json"
READ_QUALITY_REPORTS_SQL = (
    f"WITH c AS ({_CURRENT}), q AS (SELECT regexp_extract(doc_key, '{_QUALITY_KEY}', 1) AS dataset, "
    f"CAST(regexp_extract(doc_key, '{_QUALITY_KEY}', 2) AS INTEGER) AS year, "
    f"CAST(regexp_extract(doc_key, '{_QUALITY_KEY}', 3) AS INTEGER) AS month, CAST(body AS JSON) AS j "
    f"FROM c WHERE regexp_full_match(doc_key, '{_QUALITY_KEY}') AND json_valid(body)) "
    "SELECT dataset, year, month, " + _field("j", "timestamp", "VARCHAR") + ", "
    + ", ".join(_field("j", n, k, a) for n, k, a in _QUALITY_FIELDS) + " FROM q ORDER BY dataset, year, month"
)

_DASHBOARD_DOW = (
    _DASHBOARD_HOURS.replace("'$.hourly_patterns'", "'$.day_of_week_patterns'")
    + ", dw AS (SELECT year, " + ", ".join(_field("e", n, k) for n, k in _DOW_FIELDS) + " FROM h) "
)
_DASHBOARD_HP = (
    _DASHBOARD_HOURS + ", hp AS (SELECT year, " + ", ".join(_field("e", n, k) for n, k in _HOUR_FIELDS)
    + " FROM h) "
)

DAY_OF_WEEK_REVENUE_SQL = (
    _DASHBOARD_DOW + "SELECT year, day_of_week, day_name, total_trips, avg_fare, "
    "total_trips * avg_fare AS total_revenue FROM dw ORDER BY year, day_of_week"
)


def _weekday_vs_weekend(days: str) -> str:
    return (_DASHBOARD_DOW + f"SELECT year, CASE WHEN day_of_week IN {days} THEN 'weekend' ELSE 'weekday' END "
            "AS day_class, CAST(sum(total_trips) AS BIGINT) AS total_trips, "
            "avg(total_trips * avg_fare) AS avg_daily_revenue FROM dw GROUP BY ALL ORDER BY year, day_class")


WEEKDAY_VS_WEEKEND_SQL = _weekday_vs_weekend("(1, 7)")
WEEKDAY_VS_WEEKEND_AS_DASHBOARD_SQL = _weekday_vs_weekend("(6, 7)")

BUSIEST_HOUR_SQL = (
    _DASHBOARD_HP + "SELECT year, hour, total_trips FROM (SELECT *, row_number() OVER (PARTITION BY year "
    "ORDER BY total_trips DESC NULLS LAST, hour NULLS LAST) AS rank FROM hp) WHERE rank = 1 ORDER BY year"
)

HIGHEST_FARE_HOUR_SQL = (
    _DASHBOARD_HP + "SELECT year, hour, avg_fare FROM (SELECT *, row_number() OVER (PARTITION BY year "
    "ORDER BY avg_fare DESC, hour NULLS LAST) AS rank FROM hp WHERE avg_fare IS NOT NULL) WHERE rank = 1 "
    "ORDER BY year"
)


def _count(x: str) -> str:
    return f"format('{{:,}}', {x})"


def _currency(x: str) -> str:
    return f"'$' || format('{{:,.2f}}', {x})"


def _fare(x: str) -> str:
    return f"'$' || format('{{:.2f}}', {x})"


def _distance(x: str) -> str:
    return f"format('{{:.2f}}', {x}) || ' mi'"


YEARLY_REPORT_SQL = (
    f"WITH r AS ({_INDEX_ROWS}) SELECT year, {_count('total_trips')} AS total_trips, "
    f"{_currency('total_revenue')} AS total_revenue, {_currency('avg_fare')} AS avg_fare, "
    f"{_distance('avg_distance')} AS avg_distance FROM r ORDER BY year"
)

HOME_YEARLY_REPORT_SQL = (
    f"WITH r AS ({_INDEX_ROWS}) SELECT year, {_count('total_trips')} AS trips, "
    f"{_currency('total_revenue')} AS revenue, {_fare('avg_fare')} AS avg_fare, "
    f"{_distance('avg_distance')} AS avg_distance, format('{{:.1f}}', avg_duration) || ' min' AS avg_duration, "
    f"{_fare('avg_tips')} AS avg_tips FROM r ORDER BY year"
)

HOURLY_REPORT_SQL = (
    _DASHBOARD_HP + "SELECT year, format('{:02d}:00', hour) AS hour, "
    f"{_count('total_trips')} AS total_trips, {_fare('avg_fare')} AS avg_fare, "
    f"{_distance('avg_distance')} AS avg_distance FROM hp ORDER BY year, hour"
)

WEEKLY_REPORT_SQL = (
    _DASHBOARD_DOW + f"SELECT year, day_of_week, day_name, {_count('total_trips')} AS total_trips, "
    f"{_currency('total_trips * avg_fare')} AS revenue, {_currency('avg_fare')} AS avg_fare, "
    f"{_distance('avg_distance')} AS avg_distance FROM dw ORDER BY year, day_of_week"
)

# ---- jobs that write: their flat outputs ------------------------------------------

CLEAN_MONTH_SQL = CLEAN_TRIPS_SQL + " AND src_year = 2024 AND src_month = 1"
SCAN_CLEAN_YEAR_SQL = CLEAN_TRIPS_SQL + " AND src_year = 2024"
SCAN_CLEAN_MONTH_SQL = CLEAN_MONTH_SQL
REWRITE_CLEAN_MONTH_SQL = CLEAN_TRIPS_SQL

CLEAN_ALL_MONTHS_SQL = (
    "WITH e AS (SELECT CAST(y AS INTEGER) AS src_year, CAST(m AS INTEGER) AS src_month "
    "FROM range(2021, 2026) t(y), range(1, 13) u(m)), "
    f"c AS (SELECT src_year, src_month, count(*) AS n_raw, count(*) FILTER (WHERE {_VALID}) AS n_clean "
    "FROM trip_records GROUP BY src_year, src_month) "
    "SELECT e.src_year, e.src_month, CASE WHEN c.n_raw > 0 THEN 'success' ELSE 'failed' END AS status, "
    "CASE WHEN c.n_raw > 0 THEN " + _r2("c.n_clean::DOUBLE / c.n_raw * 100") + " END AS quality_score, "
    "CASE WHEN c.n_raw > 0 THEN NULL ELSE printf('no raw rows in the source file of %04d-%02d', "
    "e.src_year, e.src_month) END AS error "
    "FROM e LEFT JOIN c ON e.src_year = c.src_year AND e.src_month = c.src_month "
    "ORDER BY e.src_year, e.src_month"
)

RUN_SUMMARY_SQL = (
    f"WITH s AS ({CLEAN_ALL_MONTHS_SQL}) SELECT count(*) FILTER (WHERE status = 'success') AS succeeded, "
    "count(*) FILTER (WHERE status = 'failed') AS failed, "
    "coalesce(list_sort(list(printf('%04d/%02d', src_year, src_month)) FILTER (WHERE status = 'failed')), []) "
    "AS failed_months, count(*) AS total_expected, count(*) FILTER (WHERE status = 'failed') = 0 AS completed "
    "FROM s"
)

REFERENCE_SQL: dict[str, str] = {
    "clean_trips": CLEAN_TRIPS_SQL,
    "rejected_trips": REJECTED_TRIPS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "quality_score": QUALITY_SCORE_SQL,
    "quality_statistics": QUALITY_STATISTICS_SQL,
    "scan_raw_conformed": SCAN_RAW_CONFORMED_SQL,
    "trip_summary_by_year": TRIP_SUMMARY_BY_YEAR_SQL,
    "trip_summary_by_month": TRIP_SUMMARY_BY_MONTH_SQL,
    "trip_summary_overall": TRIP_SUMMARY_OVERALL_SQL,
    "legacy_trip_summary": LEGACY_TRIP_SUMMARY_SQL,
    "conformed_history_summary": CONFORMED_HISTORY_SUMMARY_SQL,
    "monthly_metrics": MONTHLY_METRICS_SQL,
    "hourly_patterns": HOURLY_PATTERNS_SQL,
    "day_of_week_patterns": DAY_OF_WEEK_PATTERNS_SQL,
    "hourly_patterns_by_month": HOURLY_PATTERNS_BY_MONTH_SQL,
    "day_of_week_patterns_by_month": DAY_OF_WEEK_PATTERNS_BY_MONTH_SQL,
    "peak_hours_from_trips": PEAK_HOURS_FROM_TRIPS_SQL,
    "weekday_vs_weekend_from_trips": WEEKDAY_VS_WEEKEND_FROM_TRIPS_SQL,
    "overall_kpis_from_trips": OVERALL_KPIS_FROM_TRIPS_SQL,
    "landing_audit": LANDING_AUDIT_SQL,
    "fetch_batches": FETCH_BATCHES_SQL,
    "current_documents": CURRENT_DOCUMENTS_SQL,
    "read_index": READ_INDEX_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "flat_monthly_trend": FLAT_MONTHLY_TREND_SQL,
    "available_years": AVAILABLE_YEARS_SQL,
    "peak_hours": PEAK_HOURS_SQL,
    "read_year_monthly_metrics": READ_YEAR_MONTHLY_METRICS_SQL,
    "read_year_hourly_patterns": READ_YEAR_HOURLY_PATTERNS_SQL,
    "read_year_weekday_patterns": READ_YEAR_WEEKDAY_PATTERNS_SQL,
    "read_quality_reports": READ_QUALITY_REPORTS_SQL,
    "day_of_week_revenue": DAY_OF_WEEK_REVENUE_SQL,
    "weekday_vs_weekend": WEEKDAY_VS_WEEKEND_SQL,
    "weekday_vs_weekend_as_dashboard": WEEKDAY_VS_WEEKEND_AS_DASHBOARD_SQL,
    "busiest_hour": BUSIEST_HOUR_SQL,
    "highest_fare_hour": HIGHEST_FARE_HOUR_SQL,
    "yearly_report": YEARLY_REPORT_SQL,
    "home_yearly_report": HOME_YEARLY_REPORT_SQL,
    "hourly_report": HOURLY_REPORT_SQL,
    "weekly_report": WEEKLY_REPORT_SQL,
    "clean_month": CLEAN_MONTH_SQL,
    "scan_clean_year": SCAN_CLEAN_YEAR_SQL,
    "scan_clean_month": SCAN_CLEAN_MONTH_SQL,
    "rewrite_clean_month": REWRITE_CLEAN_MONTH_SQL,
    "clean_all_months": CLEAN_ALL_MONTHS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
}
