"""DuckDB SQL stating what the named queries return, used to test them.

The SQL is written independently of the Spark plans: the lookback join is a
range predicate over day buckets (not window lists), flight slots are pivoted
from ranked readings, and duplicates are found with plain ``row_number``. It
runs over the raw tables registered as views under their own names
(``flight_records``, ``weather_readings``, ``airport_stations``).

Shared steps are common table expressions; each query's SQL is one ``WITH``
statement over them.
"""

from __future__ import annotations

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_RE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

ASCII_SPACE = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"


def _num(col: str) -> str:
    text = f"trim({col}, {ASCII_SPACE})"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_RE}') THEN TRY_CAST({text} AS DOUBLE) END"


def _fill(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END"


SKY_SQL = "coalesce(nullif(regexp_extract(trim({c}, " + ASCII_SPACE + "), '([A-Za-z]+)[0-9]*$', 1), ''), 'OTHER')"
WIND_SQL = "CASE WHEN {c} = 'VR' THEN -1 ELSE TRY_CAST(trunc(" + _num("{c}") + ") AS INTEGER) END"
PRECIP_SQL = "CASE WHEN {c} IN ('T', ' ') THEN 0.0 ELSE " + _num("{c}") + " END"
WTYPE_SQL = "CASE WHEN {c} = 'M' THEN '' ELSE {c} END"

FLIGHT_STEPS = f"""
filled AS (
  SELECT fl_date, op_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
         crs_elapsed_time, {_fill('arr_delay_new')} AS arr_delay_new, cancelled, diverted,
         {_fill('weather_delay')} AS weather_delay, {_fill('nas_delay')} AS nas_delay
  FROM flight_records),
elapsed_ok AS (
  SELECT * FROM filled WHERE crs_elapsed_time IS NOT NULL AND NOT isnan(crs_elapsed_time)),
operated AS (
  SELECT fl_date, op_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
         crs_elapsed_time, arr_delay_new, weather_delay, nas_delay
  FROM elapsed_ok
  WHERE cancelled IS NOT NULL AND diverted IS NOT NULL AND cancelled <> 1 AND diverted <> 1),
deduped AS (SELECT DISTINCT * FROM operated),
with_stations AS (
  SELECT d.*, o.wban AS origin_wban, s.wban AS dest_wban, CAST(s.time_zone - o.time_zone AS INTEGER) AS tz_delta
  FROM deduped d
  JOIN airport_stations o ON d.origin_airport_id = o.airport_id
  JOIN airport_stations s ON d.dest_airport_id = s.airport_id),
dep_timed AS (
  SELECT *, CASE WHEN crs_dep_time // 100 BETWEEN 0 AND 23 AND crs_dep_time % 100 BETWEEN 0 AND 59
                 THEN CAST(fl_date AS TIMESTAMP) + to_minutes(CAST((crs_dep_time // 100) * 60 + crs_dep_time % 100 AS BIGINT))
            END AS dep_ts
  FROM with_stations),
timed AS (
  SELECT *, dep_ts + to_seconds(CAST(trunc(crs_elapsed_time * 60) AS BIGINT)) + to_hours(CAST(tz_delta AS BIGINT)) AS arr_ts
  FROM dep_timed),
flights AS (
  SELECT origin_airport_id AS origin_id, dest_airport_id AS dest_id, dep_ts, arr_ts, arr_delay_new AS delay_min
  FROM timed),
airports AS (
  SELECT DISTINCT airport_id, wban FROM (
    SELECT origin_airport_id AS airport_id, origin_wban AS wban FROM with_stations
    UNION ALL
    SELECT dest_airport_id, dest_wban FROM with_stations))"""

WEATHER_STEPS = f"""
wtokens AS (
  SELECT a.airport_id, w.wban, w.obs_date, w.obs_time // 100 AS hour, w.obs_time % 100 AS minute,
         {_num('w.dry_bulb_celsius')} AS temp_c,
         {SKY_SQL.format(c='w.sky_condition')} AS sky,
         {_num('w.visibility')} AS visibility,
         {WIND_SQL.format(c='w.wind_speed')} AS wind_speed,
         {WTYPE_SQL.format(c='w.weather_type')} AS weather_type,
         {PRECIP_SQL.format(c='w.hourly_precip')} AS precip
  FROM weather_readings w JOIN airports a ON w.wban = a.wban),
wdedup AS (
  SELECT airport_id, obs_date, hour, minute, temp_c, sky, visibility, wind_speed, weather_type, precip FROM (
    SELECT *, row_number() OVER (
      PARTITION BY airport_id, obs_date, hour, minute
      ORDER BY temp_c ASC NULLS LAST, visibility ASC NULLS LAST, wind_speed ASC NULLS LAST,
               precip ASC NULLS LAST, sky ASC NULLS LAST, weather_type ASC NULLS LAST) AS rn
    FROM wtokens) WHERE rn = 1),
wmeans AS (
  SELECT airport_id, obs_date, avg(temp_c) AS mean_temp_c, avg(visibility) AS mean_visibility,
         avg(wind_speed) AS mean_wind_speed, avg(precip) AS mean_precip
  FROM wdedup
  WHERE temp_c IS NOT NULL AND visibility IS NOT NULL AND wind_speed IS NOT NULL AND precip IS NOT NULL
    AND wind_speed <> -1
  GROUP BY airport_id, obs_date),
wimputed AS (
  SELECT d.airport_id, d.obs_date, d.hour, d.minute, coalesce(d.temp_c, m.mean_temp_c) AS temp_c, d.sky,
         coalesce(d.visibility, m.mean_visibility) AS visibility,
         coalesce(CAST(d.wind_speed AS DOUBLE), m.mean_wind_speed) AS wind_speed, d.weather_type,
         coalesce(d.precip, m.mean_precip) AS precip
  FROM wdedup d JOIN wmeans m ON d.airport_id = m.airport_id AND d.obs_date = m.obs_date),
wfirst AS (
  SELECT airport_id, obs_date, hour, minute, temp_c, sky, visibility, wind_speed, weather_type, precip FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id, obs_date, hour ORDER BY minute) AS rn FROM wimputed)
  WHERE rn = 1),
weather AS (
  SELECT * FROM (
    SELECT airport_id, try_strptime(printf('%08d%02d', obs_date, hour), '%Y%m%d%H') AS obs_ts,
           temp_c, sky, visibility, wind_speed, weather_type, precip
    FROM wfirst) WHERE obs_ts IS NOT NULL)"""

JOIN_STEPS = """
buckets AS (
  SELECT airport_id, bucket_date, count(*) AS readings, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts FROM (
    SELECT airport_id, CAST(obs_ts AS DATE) AS bucket_date, obs_ts FROM weather
    UNION ALL
    SELECT airport_id, CAST(obs_ts AS DATE) + 1, obs_ts FROM weather WHERE hour(obs_ts) >= 12)
  GROUP BY airport_id, bucket_date),
complete AS (SELECT airport_id, bucket_date FROM buckets WHERE readings = 36),
keyed AS (
  SELECT *, CAST(dep_ts AS DATE) AS dep_date, CAST(arr_ts AS DATE) AS arr_date
  FROM flights WHERE dep_ts IS NOT NULL AND arr_ts IS NOT NULL),
kept AS MATERIALIZED (
  SELECT k.*, row_number() OVER () AS fid FROM keyed k
  JOIN complete co ON co.airport_id = k.origin_id AND co.bucket_date = k.dep_date
  JOIN complete cd ON cd.airport_id = k.dest_id AND cd.bucket_date = k.arr_date)"""

READING_STRUCT = (
    "struct_pack(airport_id := w.airport_id, obs_ts := w.obs_ts, temp_c := w.temp_c, sky := w.sky, "
    "visibility := w.visibility, wind_speed := w.wind_speed, weather_type := w.weather_type, precip := w.precip)"
)


def _slots(source: str, airport: str, anchor: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT k.fid, CAST(row_number() OVER (PARTITION BY k.fid ORDER BY w.obs_ts DESC) - 1 AS INTEGER) AS slot,
         {READING_STRUCT} AS r
  FROM {source} k JOIN weather w
    ON w.airport_id = k.{airport} AND w.obs_ts > k.{anchor} - INTERVAL 12 HOUR AND w.obs_ts <= k.{anchor})"""


def _pivot(slots: str, prefix: str, name: str) -> str:
    cols = ", ".join(f"first(r) FILTER (WHERE slot = {s}) AS {prefix}_{s:02d}h" for s in range(11, -1, -1))
    return f"""
{name} AS (SELECT fid, {cols} FROM {slots} GROUP BY fid)"""


def _joined_steps(source: str = "kept") -> str:
    return ",".join(
        [
            _slots(source, "origin_id", "dep_ts", "oslots"),
            _slots(source, "dest_id", "arr_ts", "dslots"),
            _pivot("oslots", "wo", "opivot"),
            _pivot("dslots", "wd", "dpivot"),
        ]
    )


WO = ", ".join(f"o.wo_{s:02d}h" for s in range(11, -1, -1))
WD = ", ".join(f"d.wd_{s:02d}h" for s in range(11, -1, -1))
JOINED_SELECT = f"""
joined AS (
  SELECT {WO}, k.origin_id, k.dest_id, k.dep_ts, k.arr_ts, {WD}, k.delay_min, k.fid
  FROM kept k JOIN opivot o ON o.fid = k.fid JOIN dpivot d ON d.fid = k.fid)"""

ALL_STEPS = ",".join([FLIGHT_STEPS, WEATHER_STEPS, JOIN_STEPS, _joined_steps(), JOINED_SELECT])


def _with(steps: str, select: str) -> str:
    return f"WITH {steps}\n{select}\n"


# -- flight cleaning -------------------------------------------------------

FLIGHT_COLS = (
    "fl_date, op_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time, "
    "crs_elapsed_time, arr_delay_new, cancelled, diverted, weather_delay, nas_delay"
)
READ_FLIGHTS_TYPED = f"SELECT {FLIGHT_COLS}, _c12 FROM flight_records"
FILLED_DELAYS = _with(FLIGHT_STEPS, f"SELECT {FLIGHT_COLS} FROM filled")
FLIGHTS_WITH_DURATION = f"""SELECT {FLIGHT_COLS} FROM flight_records
WHERE crs_elapsed_time IS NOT NULL AND NOT isnan(crs_elapsed_time)"""
OPERATED_FLIGHTS = """SELECT fl_date, op_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id, crs_dep_time,
       crs_elapsed_time, arr_delay_new, weather_delay, nas_delay
FROM flight_records
WHERE cancelled IS NOT NULL AND diverted IS NOT NULL AND cancelled <> 1 AND diverted <> 1"""
DISTINCT_FLIGHTS = _with(FLIGHT_STEPS, "SELECT * FROM deduped")
FLIGHTS_WITH_STATIONS = _with(FLIGHT_STEPS, "SELECT * FROM with_stations")
DEPARTURE_TIMES = """SELECT fl_date, crs_dep_time,
       CASE WHEN crs_dep_time // 100 BETWEEN 0 AND 23 AND crs_dep_time % 100 BETWEEN 0 AND 59
            THEN CAST(fl_date AS TIMESTAMP) + to_minutes(CAST((crs_dep_time // 100) * 60 + crs_dep_time % 100 AS BIGINT))
       END AS dep_ts
FROM flight_records"""
ARRIVAL_TIMES = _with(FLIGHT_STEPS, "SELECT fl_date, crs_dep_time, crs_elapsed_time, tz_delta, dep_ts, arr_ts FROM timed")
CLEANED_FLIGHTS = _with(FLIGHT_STEPS, "SELECT * FROM flights")
USED_AIRPORTS = _with(FLIGHT_STEPS, "SELECT * FROM airports")

# -- weather ---------------------------------------------------------------

WEATHER_TEXT_COLS = "dry_bulb_celsius, sky_condition, visibility, wind_speed, weather_type, hourly_precip"
READ_WEATHER_USED = f"SELECT wban, obs_date, obs_time, {WEATHER_TEXT_COLS} FROM weather_readings"
USED_STATION_READINGS = _with(
    FLIGHT_STEPS,
    """SELECT wban, obs_date, obs_time, record_type, dry_bulb_celsius, sky_condition, visibility, wind_speed,
       weather_type, hourly_precip
FROM weather_readings WHERE wban IN (SELECT wban FROM airports)""",
)
W_STEPS = ",".join([FLIGHT_STEPS, WEATHER_STEPS])
READING_TOKENS = _with(W_STEPS, "SELECT * FROM wtokens")
READINGS_PER_MINUTE = _with(W_STEPS, "SELECT * FROM wdedup")
DAY_MEANS = _with(W_STEPS, "SELECT * FROM wmeans")
IMPUTED_READINGS = _with(W_STEPS, "SELECT * FROM wimputed")
FIRST_READING_PER_HOUR = _with(W_STEPS, "SELECT * FROM wfirst")
HOURLY_WEATHER = _with(W_STEPS, "SELECT * FROM weather")
MEASURES_AS_NUMBERS = f"""SELECT wban, obs_date, obs_time, {_num('dry_bulb_celsius')} AS temp_c,
       {_num('visibility')} AS visibility_mi
FROM weather_readings"""
SKY_CODES = f"""SELECT sky_condition, {SKY_SQL.format(c='sky_condition')} AS sky, count(*) AS readings
FROM weather_readings GROUP BY sky_condition"""
WIND_VALUES = f"""SELECT wind_speed, {WIND_SQL.format(c='wind_speed')} AS wind, count(*) AS readings
FROM weather_readings GROUP BY wind_speed"""
PRECIP_AMOUNTS = f"""SELECT hourly_precip, {PRECIP_SQL.format(c='hourly_precip')} AS precip, count(*) AS readings
FROM weather_readings GROUP BY hourly_precip"""
WEATHER_TYPE_FORMS = f"""SELECT weather_type, {WTYPE_SQL.format(c='weather_type')} AS weather_type_clean,
       count(*) AS readings
FROM weather_readings GROUP BY weather_type"""
FLAG_CODES = (("RA", "ra"), ("SN", "sn"), ("FG+", "fg_plus"), ("WIND", "wind"), ("FZDZ", "fzdz"), ("FZRA", "fzra"), ("FZFG", "fzfg"))
WEATHER_TYPE_FLAG_VALUES = (
    "SELECT weather_type, "
    + ", ".join(
        f"CASE WHEN contains(weather_type, '{code}') THEN 1 ELSE 0 END AS {name}" for code, name in FLAG_CODES
    )
    + f"\nFROM (SELECT DISTINCT {WTYPE_SQL.format(c='weather_type')} AS weather_type FROM weather_readings)"
)

# -- lookback join ---------------------------------------------------------

J_STEPS = ",".join([FLIGHT_STEPS, WEATHER_STEPS, JOIN_STEPS])
FLIGHT_DAYS = _with(J_STEPS, "SELECT origin_id, dest_id, dep_ts, arr_ts, dep_date, arr_date FROM keyed")
DAY_BUCKETS = _with(J_STEPS, "SELECT * FROM buckets")
COMPLETE_DAYS = _with(J_STEPS, "SELECT * FROM complete")
JOINED_COLUMNS = (
    ", ".join(f"wo_{s:02d}h" for s in range(11, -1, -1))
    + ", origin_id, dest_id, dep_ts, arr_ts, "
    + ", ".join(f"wd_{s:02d}h" for s in range(11, -1, -1))
    + ", delay_min"
)
FLIGHT_WEATHER = _with(ALL_STEPS, f"SELECT {JOINED_COLUMNS} FROM joined")


def _history(prefix: str) -> str:
    return "[" + ", ".join(f"{prefix}_{s:02d}h" for s in range(11, -1, -1)) + "]"


ORIGIN_HISTORY = _with(
    ",".join([FLIGHT_STEPS, WEATHER_STEPS, JOIN_STEPS.replace(
        "JOIN complete cd ON cd.airport_id = k.dest_id AND cd.bucket_date = k.arr_date", ""),
        _slots("kept", "origin_id", "dep_ts", "oslots"), _pivot("oslots", "wo", "opivot")]),
    f"""SELECT k.origin_id, k.dest_id, k.dep_ts, k.arr_ts, k.delay_min, {_history('o.wo')} AS origin_history
FROM kept k JOIN opivot o ON o.fid = k.fid""",
)
BOTH_HISTORIES = _with(
    ALL_STEPS,
    f"""SELECT origin_id, dest_id, dep_ts, arr_ts, delay_min, {_history('wo')} AS origin_history,
       {_history('wd')} AS dest_history FROM joined""",
)
WINDOW_COVERAGE_STEPS = ",".join(
    [
        FLIGHT_STEPS,
        WEATHER_STEPS,
        """
keyed AS (SELECT * FROM flights WHERE dep_ts IS NOT NULL AND arr_ts IS NOT NULL),
kept AS MATERIALIZED (SELECT k.*, row_number() OVER () AS fid FROM keyed k)""",
        _joined_steps(),
    ]
)
WINDOW_COVERAGE_JOIN = _with(
    WINDOW_COVERAGE_STEPS,
    f"""SELECT {WO}, k.origin_id, k.dest_id, k.dep_ts, k.arr_ts, {WD}, k.delay_min
FROM kept k JOIN opivot o ON o.fid = k.fid JOIN dpivot d ON d.fid = k.fid
WHERE (SELECT count(*) FROM oslots s WHERE s.fid = k.fid) = 12
  AND (SELECT count(*) FROM dslots s WHERE s.fid = k.fid) = 12""",
)
FLIGHT_WEATHER_LONG = _with(
    ALL_STEPS,
    """SELECT j.origin_id, j.dest_id, j.dep_ts, j.arr_ts, j.delay_min, 'origin' AS side, o.slot,
       o.r.obs_ts AS obs_ts, o.r.temp_c AS temp_c, o.r.visibility AS visibility, o.r.wind_speed AS wind_speed,
       o.r.precip AS precip, o.r.sky AS sky, o.r.weather_type AS weather_type
FROM joined j JOIN oslots o ON o.fid = j.fid
UNION ALL
SELECT j.origin_id, j.dest_id, j.dep_ts, j.arr_ts, j.delay_min, 'destination', d.slot,
       d.r.obs_ts, d.r.temp_c, d.r.visibility, d.r.wind_speed, d.r.precip, d.r.sky, d.r.weather_type
FROM joined j JOIN dslots d ON d.fid = j.fid""",
)
ORIGIN_LATE_VISIBILITY = _with(
    ",".join([FLIGHT_STEPS, WEATHER_STEPS, JOIN_STEPS.replace(
        "JOIN complete cd ON cd.airport_id = k.dest_id AND cd.bucket_date = k.arr_date", ""),
        _slots("kept", "origin_id", "dep_ts", "oslots")]),
    """SELECT k.origin_id, count(*) AS flights, count(*) FILTER (WHERE k.delay_min >= 15) AS late_flights,
       (SELECT avg(s.r.visibility) FROM oslots s JOIN kept k2 ON k2.fid = s.fid WHERE k2.origin_id = k.origin_id)
         AS mean_visibility
FROM kept k GROUP BY k.origin_id""",
)
COVERAGE_GAPS = _with(
    J_STEPS,
    """SELECT a.airport_id, s.first_ts, s.last_ts, coalesce(s.hours_present, 0) AS hours_present,
       coalesce(date_diff('hour', s.first_ts, s.last_ts) + 1 - s.hours_present, 0) AS hours_missing,
       coalesce(c.days, 0) AS complete_days
FROM airports a
LEFT JOIN (SELECT airport_id, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts, count(*) AS hours_present
           FROM weather GROUP BY airport_id) s ON s.airport_id = a.airport_id
LEFT JOIN (SELECT airport_id, count(*) AS days FROM complete GROUP BY airport_id) c ON c.airport_id = a.airport_id""",
)
JOIN_DROP_REASONS = _with(
    J_STEPS,
    """SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN f.dep_ts IS NULL THEN 'bad_time'
              WHEN co.airport_id IS NULL THEN 'origin_incomplete'
              WHEN cd.airport_id IS NULL THEN 'dest_incomplete'
              ELSE 'joined' END AS reason
  FROM flights f
  LEFT JOIN complete co ON co.airport_id = f.origin_id AND co.bucket_date = CAST(f.dep_ts AS DATE)
  LEFT JOIN complete cd ON cd.airport_id = f.dest_id AND cd.bucket_date = CAST(f.arr_ts AS DATE))
GROUP BY reason""",
)

# -- features and rule-based metrics ---------------------------------------

DELAY_LABELS = _with(
    ALL_STEPS,
    "SELECT origin_id, dest_id, dep_ts, delay_min, CASE WHEN delay_min >= 15 THEN 1 ELSE 0 END AS label FROM joined",
)
FLIGHT_CALENDAR = _with(
    ALL_STEPS,
    """SELECT origin_id, dest_id, dep_ts, arr_ts,
       hour(dep_ts) AS dep_hour, (day(dep_ts) - 1) % 7 + 1 AS dep_week_day, month(dep_ts) AS dep_month,
       year(dep_ts) AS dep_year,
       hour(arr_ts) AS arr_hour, (day(arr_ts) - 1) % 7 + 1 AS arr_week_day, month(arr_ts) AS arr_month,
       year(arr_ts) AS arr_year
FROM joined""",
)
READING_CALENDAR = _with(
    W_STEPS,
    """SELECT airport_id, obs_ts, year(obs_ts) AS year, month(obs_ts) AS month, dayofweek(obs_ts) + 1 AS weekday,
       hour(obs_ts) AS hour FROM weather""",
)
DEFAULT_SLOTS = _with(
    ALL_STEPS,
    "SELECT wo_00h, wo_01h, wo_02h, wd_00h, wd_01h, wd_02h, wd_03h, wd_04h, wd_05h, "
    "origin_id, dest_id, dep_ts, arr_ts, delay_min FROM joined",
)
RULE_SCORES = _with(
    ALL_STEPS,
    """SELECT origin_id, dep_ts, CASE WHEN delay_min >= 15 THEN 1 ELSE 0 END AS label,
       CASE WHEN coalesce(wo_00h.visibility < 3 OR contains(wo_00h.weather_type, 'RA')
                 OR contains(wo_00h.weather_type, 'SN') OR contains(wo_00h.weather_type, 'FZ'), false)
            THEN 1.0 ELSE 0.0 END AS prediction
FROM joined""",
)
_SCORED = """
scored AS (
  SELECT CASE WHEN delay_min >= 15 THEN 1 ELSE 0 END AS label,
         CASE WHEN coalesce(wo_00h.visibility < 3 OR contains(wo_00h.weather_type, 'RA')
                   OR contains(wo_00h.weather_type, 'SN') OR contains(wo_00h.weather_type, 'FZ'), false)
              THEN 1 ELSE 0 END AS prediction
  FROM joined),
counts AS (
  SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
  FROM scored),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS tnr
  FROM counts)"""
SCORE_STEPS = ALL_STEPS + "," + _SCORED
RULE_CONFUSION = _with(SCORE_STEPS, "SELECT tp, fp, fn, tn FROM counts")
RULE_PRECISION_RECALL = _with(
    SCORE_STEPS,
    """SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM rates""",
)
RULE_AUC = _with(SCORE_STEPS, "SELECT (recall + tnr) / 2 AS auc FROM rates")

# -- reports ---------------------------------------------------------------

LATE_SHARE_BY_ORIGIN_HOUR = _with(
    FLIGHT_STEPS,
    """SELECT origin_id, hour(dep_ts) AS dep_hour, count(*) AS flights,
       count(*) FILTER (WHERE delay_min >= 15) AS late_flights,
       count(*) FILTER (WHERE delay_min >= 15) / count(*) AS late_share, avg(delay_min) AS mean_delay
FROM flights WHERE dep_ts IS NOT NULL GROUP BY origin_id, hour(dep_ts)""",
)
LATE_SHARE_BY_SKY = _with(
    ALL_STEPS,
    """SELECT sky, has_precip_code, count(*) AS flights, count(*) FILTER (WHERE delay_min >= 15) AS late_flights,
       count(*) FILTER (WHERE delay_min >= 15) / count(*) AS late_share
FROM (SELECT wo_00h.sky AS sky,
             coalesce(contains(wo_00h.weather_type, 'RA') OR contains(wo_00h.weather_type, 'SN')
                      OR contains(wo_00h.weather_type, 'FZ'), false) AS has_precip_code, delay_min
      FROM joined)
GROUP BY sky, has_precip_code""",
)
TOP_ROUTES_BY_DELAY = _with(
    FLIGHT_STEPS,
    """SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, origin_id, dest_id) AS INTEGER) AS rank,
       origin_id, dest_id, flights, mean_delay
FROM (SELECT origin_id, dest_id, count(*) AS flights, avg(delay_min) AS mean_delay
      FROM flights GROUP BY origin_id, dest_id HAVING count(*) >= 50)
ORDER BY rank LIMIT 20""",
)
DAILY_WEATHER = _with(
    W_STEPS,
    """SELECT airport_id, CAST(obs_ts AS DATE) AS obs_day, count(*) AS hours, min(temp_c) AS min_temp_c,
       max(temp_c) AS max_temp_c, avg(temp_c) AS mean_temp_c, min(visibility) AS min_visibility,
       sum(precip) AS total_precip, max(wind_speed) AS max_wind_speed
FROM weather GROUP BY airport_id, CAST(obs_ts AS DATE)""",
)
CARRIER_SUMMARY = _with(
    FLIGHT_STEPS,
    """SELECT op_carrier, count(*) AS flights, count(*) FILTER (WHERE arr_delay_new >= 15) AS late_flights,
       count(*) FILTER (WHERE arr_delay_new >= 15) / count(*) AS late_share,
       sum(weather_delay) AS weather_minutes, sum(nas_delay) AS nas_minutes
FROM deduped GROUP BY op_carrier""",
)
WEATHER_SHARE_BY_ORIGIN = _with(
    FLIGHT_STEPS,
    """SELECT origin_airport_id, sum(arr_delay_new) AS delay_minutes, sum(weather_delay) AS weather_minutes,
       CASE WHEN sum(arr_delay_new) <> 0 THEN sum(weather_delay) / sum(arr_delay_new) END AS weather_share
FROM with_stations GROUP BY origin_airport_id""",
)
HOURLY_TRAFFIC = _with(
    FLIGHT_STEPS,
    """SELECT airport_id, hour_ts, sum(dep) AS departures, sum(arr) AS arrivals FROM (
  SELECT origin_id AS airport_id, date_trunc('hour', dep_ts) AS hour_ts, 1 AS dep, 0 AS arr
  FROM flights WHERE dep_ts IS NOT NULL AND arr_ts IS NOT NULL
  UNION ALL
  SELECT dest_id, date_trunc('hour', arr_ts), 0, 1
  FROM flights WHERE dep_ts IS NOT NULL AND arr_ts IS NOT NULL)
GROUP BY airport_id, hour_ts""",
)
STORM_LIFT = _with(
    ALL_STEPS,
    """SELECT origin_id, flights_bad, late_bad, flights_ok, late_ok,
       CASE WHEN flights_bad > 0 AND flights_ok > 0 AND late_ok > 0
            THEN (late_bad / flights_bad) / (late_ok / flights_ok) END AS lift
FROM (
  SELECT origin_id,
         count(*) FILTER (WHERE bad) AS flights_bad, count(*) FILTER (WHERE bad AND delay_min >= 15) AS late_bad,
         count(*) FILTER (WHERE NOT bad) AS flights_ok, count(*) FILTER (WHERE NOT bad AND delay_min >= 15) AS late_ok
  FROM (SELECT origin_id, delay_min,
               coalesce(wo_00h.visibility < 3 OR wo_00h.sky IN ('VV', 'CB', 'OVC')
                        OR contains(wo_00h.weather_type, 'RA') OR contains(wo_00h.weather_type, 'SN')
                        OR contains(wo_00h.weather_type, 'FZ') OR contains(wo_00h.weather_type, 'TS'), false) AS bad
        FROM joined)
  GROUP BY origin_id)""",
)

_LATEST = """
  LEFT JOIN LATERAL (
    SELECT r.* FROM readings r
    WHERE r.airport_id = f.{side}_id AND r.obs_ts BETWEEN f.{now} - INTERVAL 120 MINUTE AND f.{now}
    ORDER BY r.obs_ts DESC LIMIT 1) {side} ON true"""
_LATEST_COLUMNS = ("obs_ts", "temp_c", "sky", "visibility", "wind_speed", "weather_type", "precip")
LATEST_WEATHER_AT_DEPARTURE = _with(
    W_STEPS
    + """,
readings AS (
  SELECT *, try_strptime(printf('%08d%02d%02d', obs_date, hour, minute), '%Y%m%d%H%M') AS obs_ts FROM wdedup),
asking AS (
  SELECT origin_airport_id AS origin_id, dest_airport_id AS dest_id, dep_ts, arr_ts, arr_delay_new AS delay_min,
         dep_ts + to_hours(CAST(tz_delta AS BIGINT)) AS dest_now
  FROM timed WHERE dep_ts IS NOT NULL AND arr_ts IS NOT NULL)""",
    "SELECT f.origin_id, f.dest_id, f.dep_ts, f.arr_ts, f.delay_min, "
    + ", ".join(f"{side}.{c} AS {side}_{c}" for side in ("origin", "dest") for c in _LATEST_COLUMNS)
    + " FROM asking f" + _LATEST.format(side="origin", now="dep_ts") + _LATEST.format(side="dest", now="dest_now"),
)
CONNECTIONS_LOST_TO_DELAYS = _with(
    FLIGHT_STEPS,
    """SELECT a.dest_id AS airport_id, CAST(a.arr_ts AS DATE) AS arr_date, count(*) AS connections,
       count(*) FILTER (a.arr_ts + to_microseconds(CAST(a.delay_min * 60000000 AS BIGINT)) > b.dep_ts) AS missed
FROM flights a JOIN flights b ON a.dest_id = b.origin_id AND b.dest_id <> a.origin_id
 AND b.dep_ts BETWEEN a.arr_ts + INTERVAL 45 MINUTE AND a.arr_ts + INTERVAL 180 MINUTE
WHERE a.dep_ts IS NOT NULL AND b.arr_ts IS NOT NULL
GROUP BY ALL""",
)

TEMPERATURES_FROM_SIMILAR_AIRPORTS = f"""
WITH weather AS ({HOURLY_WEATHER}),
placed AS (SELECT w.airport_id, s.time_zone, w.obs_ts, w.temp_c FROM weather w JOIN airport_stations s USING (airport_id)),
pairs AS (
  SELECT a.airport_id, b.airport_id AS donor_id, round(corr(a.temp_c, b.temp_c), 6) AS correlation,
         avg(a.temp_c) - avg(b.temp_c) AS shift
  FROM placed a JOIN placed b ON a.time_zone = b.time_zone AND a.obs_ts = b.obs_ts AND a.airport_id <> b.airport_id
  GROUP BY ALL
  HAVING count(*) >= 168 AND min(a.temp_c) < max(a.temp_c) AND min(b.temp_c) < max(b.temp_c)),
missing AS (
  SELECT airport_id, unnest(generate_series(min(obs_ts), max(obs_ts), INTERVAL 1 HOUR)) AS obs_ts FROM weather GROUP BY airport_id
  EXCEPT SELECT airport_id, obs_ts FROM weather)
SELECT m.airport_id, m.obs_ts, d.donor_id, d.correlation, d.temp_c
FROM missing m LEFT JOIN (
  SELECT m.airport_id, m.obs_ts, p.donor_id, p.correlation, w.temp_c + p.shift AS temp_c
  FROM missing m JOIN pairs p USING (airport_id) JOIN weather w ON w.airport_id = p.donor_id AND w.obs_ts = m.obs_ts
  WHERE p.correlation > 0
  QUALIFY row_number() OVER (PARTITION BY m.airport_id, m.obs_ts ORDER BY p.correlation DESC, p.donor_id) = 1) d
USING (airport_id, obs_ts)"""
_READING_MINUTE = (
    "try_strptime(printf('%08d%04d', w.obs_date, w.obs_time), '%Y%m%d%H%M')"
)
BAD_WEATHER_BEFORE_DEPARTURE = f"""
WITH readings AS (
  SELECT wban, {_READING_MINUTE} AS obs_ts, {_num('visibility')} AS visibility, {WTYPE_SQL.format(c='weather_type')} AS weather_type
  FROM weather_readings w),
leaving AS (
  SELECT f.*, s.wban, CAST(fl_date AS TIMESTAMP) + to_minutes(CAST(crs_dep_time // 100 * 60 + crs_dep_time % 100 AS BIGINT)) AS dep_ts
  FROM flight_records f JOIN airport_stations s ON s.airport_id = f.origin_airport_id
  WHERE crs_dep_time // 100 BETWEEN 0 AND 23 AND crs_dep_time % 100 BETWEEN 0 AND 59)
SELECT DISTINCT op_carrier, op_carrier_fl_num, origin_airport_id AS origin_id, dest_airport_id AS dest_id, dep_ts,
       obs_ts, visibility, weather_type
FROM leaving l JOIN readings r ON l.wban = r.wban AND r.obs_ts BETWEEN l.dep_ts - INTERVAL 2 HOUR AND l.dep_ts
WHERE visibility < 3 OR regexp_matches(weather_type, 'RA|SN|FZ')"""
_SENSORS = {
    "temp_c": _num("dry_bulb_celsius"), "visibility": _num("visibility"),
    "wind_speed": WIND_SQL.format(c="wind_speed"), "precip": PRECIP_SQL.format(c="hourly_precip"),
}
SENSORS_WITHOUT_VALUES = f"""
WITH timed AS (SELECT *, {_READING_MINUTE} AS obs_ts FROM weather_readings w),
given AS (
  {" UNION ALL ".join(f"SELECT DISTINCT wban, '{m}' AS measure, obs_ts FROM timed WHERE obs_ts IS NOT NULL AND ({sql}) IS NOT NULL" for m, sql in _SENSORS.items())}),
gaps AS (SELECT *, lead(obs_ts) OVER (PARTITION BY wban, measure ORDER BY obs_ts) AS recovered_ts FROM given),
outages AS (
  SELECT * FROM gaps
  WHERE coalesce(recovered_ts, (SELECT max(obs_ts) FROM timed)) > obs_ts + INTERVAL 180 MINUTE)
SELECT o.wban, o.measure, o.obs_ts AS last_ts, o.recovered_ts, count(DISTINCT t.obs_ts) AS empty_minutes
FROM outages o LEFT JOIN timed t ON t.wban = o.wban AND t.obs_ts > o.obs_ts AND t.obs_ts < coalesce(o.recovered_ts, TIMESTAMP '9999-01-01')
GROUP BY ALL"""

# -- data quality ----------------------------------------------------------

FLIGHT_REASON_STEPS = f"""
positioned AS (SELECT *, row_number() OVER () AS pos FROM flight_records),
ruled AS (
  SELECT *, {_fill('arr_delay_new')} AS f_arr, {_fill('weather_delay')} AS f_weather, {_fill('nas_delay')} AS f_nas,
         CASE WHEN crs_elapsed_time IS NULL OR isnan(crs_elapsed_time) THEN 'null_elapsed'
              WHEN cancelled IS NULL OR diverted IS NULL THEN 'flag_null'
              WHEN cancelled = 1 THEN 'cancelled'
              WHEN diverted = 1 THEN 'diverted' END AS rule
  FROM positioned),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY rule IS NULL, fl_date, op_carrier, op_carrier_fl_num, origin_airport_id, dest_airport_id,
                 crs_dep_time, crs_elapsed_time, f_arr, f_weather, f_nas ORDER BY pos) AS copy
  FROM ruled),
reasons AS (
  SELECT r.*, CASE WHEN rule IS NOT NULL THEN rule
                   WHEN copy > 1 THEN 'duplicate'
                   WHEN o.airport_id IS NULL OR d.airport_id IS NULL THEN 'unknown_airport'
                   WHEN NOT (crs_dep_time // 100 BETWEEN 0 AND 23 AND crs_dep_time % 100 BETWEEN 0 AND 59)
                        THEN 'bad_time'
                   ELSE 'kept' END AS reason
  FROM ranked r
  LEFT JOIN airport_stations o ON o.airport_id = r.origin_airport_id
  LEFT JOIN airport_stations d ON d.airport_id = r.dest_airport_id)"""
FLIGHT_REASON_COUNTS = _with(
    FLIGHT_REASON_STEPS,
    """SELECT n.reason, coalesce(c.rows, 0) AS rows
FROM (VALUES ('null_elapsed'), ('flag_null'), ('cancelled'), ('diverted'), ('duplicate'),
             ('unknown_airport'), ('bad_time'), ('kept')) n(reason)
LEFT JOIN (SELECT reason, count(*) AS rows FROM reasons GROUP BY reason) c ON c.reason = n.reason""",
)
QUARANTINED_FLIGHTS = _with(FLIGHT_REASON_STEPS, f"SELECT {FLIGHT_COLS}, reason FROM reasons WHERE reason <> 'kept'")
STREAM_QUARANTINE = _with(
    FLIGHT_REASON_STEPS,
    """SELECT fl_date, origin_airport_id, dest_airport_id, crs_dep_time, reason
FROM (SELECT r.*, CASE WHEN rule IS NOT NULL THEN rule
                       WHEN o.airport_id IS NULL OR d.airport_id IS NULL THEN 'unknown_airport'
                       WHEN NOT (crs_dep_time // 100 BETWEEN 0 AND 23 AND crs_dep_time % 100 BETWEEN 0 AND 59)
                            THEN 'bad_time' END AS reason
      FROM ruled r
      LEFT JOIN airport_stations o ON o.airport_id = r.origin_airport_id
      LEFT JOIN airport_stations d ON d.airport_id = r.dest_airport_id)
WHERE reason IS NOT NULL""",
)


def _outcome(col: str, token: str | None, parsed: str) -> str:
    token_case = f"WHEN {token} THEN 'token'" if token else ""
    return (
        f"SELECT '{col}' AS column_name, CASE WHEN {col} IS NULL THEN 'null' WHEN {col} = 'M' THEN 'missing' "
        f"{token_case} WHEN {parsed} THEN 'parsed' ELSE 'junk' END AS outcome FROM weather_readings"
    )


WEATHER_PROFILE = (
    "SELECT column_name, outcome, count(*) AS rows FROM (\n"
    + "\nUNION ALL\n".join(
        [
            _outcome("dry_bulb_celsius", None, _num("dry_bulb_celsius") + " IS NOT NULL"),
            _outcome("visibility", None, _num("visibility") + " IS NOT NULL"),
            _outcome("wind_speed", "wind_speed = 'VR'", _num("wind_speed") + " IS NOT NULL"),
            _outcome("hourly_precip", "hourly_precip IN ('T', ' ')", _num("hourly_precip") + " IS NOT NULL"),
            _outcome("sky_condition", None, SKY_SQL.format(c="sky_condition") + " <> 'OTHER'"),
            _outcome("weather_type", None, "true"),
        ]
    )
    + "\n) GROUP BY column_name, outcome"
)
STATION_QUALITY = f"""SELECT wban, count(*) AS readings, count(*) FILTER (WHERE record_type = 'SP') AS specials,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_readings w2 WHERE w2.wban = w.wban)) AS exact_repeats,
       count(*) FILTER (WHERE {_num('dry_bulb_celsius')} IS NULL) AS missing_temp,
       count(DISTINCT (obs_date, obs_time // 100)) AS hours_reported
FROM weather_readings w GROUP BY wban"""
CONFLICTING_READINGS = """SELECT wban, obs_date, obs_time, count(*) AS versions, sum(copies) AS filed,
       list_sort(list_distinct(list(dry_bulb_celsius))) AS temps
FROM (SELECT *, count(*) AS copies FROM weather_readings GROUP BY ALL)
GROUP BY wban, obs_date, obs_time HAVING count(*) >= 2"""
DISTINCT_WEATHER_ROWS = "SELECT DISTINCT * FROM weather_readings"
LATE_DEPARTURES_BY_HOUR = _with(
    FLIGHT_STEPS,
    """SELECT origin_id, date_trunc('hour', dep_ts) AS window_start, count(*) AS flights,
       count(*) FILTER (WHERE delay_min >= 15) AS late_flights
FROM flights WHERE dep_ts IS NOT NULL GROUP BY origin_id, date_trunc('hour', dep_ts)""",
)
FLIGHT_WEATHER_BY_DATE = _with(ALL_STEPS, f"SELECT {JOINED_COLUMNS}, CAST(dep_ts AS DATE) AS dep_date FROM joined")
TEXT_CATEGORY_INDEX = _with(
    ALL_STEPS,
    """SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS category_index
FROM (SELECT column_name, value, count(*) AS rows FROM (
        SELECT 'origin_id' AS column_name, CAST(origin_id AS VARCHAR) AS value FROM joined
        UNION ALL SELECT 'dest_id', CAST(dest_id AS VARCHAR) FROM joined
"""
    + "".join(
        f"        UNION ALL SELECT '{p}_{s:02d}h_sky', {p}_{s:02d}h.sky FROM joined\n"
        for p, n in (("wo", 2), ("wd", 5))
        for s in range(n + 1)
    )
    + """      ) WHERE value IS NOT NULL GROUP BY column_name, value)""",
)


FILLED_WEATHER = f"""
WITH weather AS ({HOURLY_WEATHER}),
spans AS (SELECT airport_id, min(obs_ts) AS low, max(obs_ts) AS high FROM weather GROUP BY airport_id),
hours AS (SELECT airport_id, unnest(generate_series(low, high, INTERVAL 1 HOUR)) AS hour_ts FROM spans)
SELECT h.airport_id, h.hour_ts AS obs_ts, w.* EXCLUDE (airport_id, obs_ts),
       CAST(date_diff('hour', w.obs_ts, h.hour_ts) AS INTEGER) AS age_hours
FROM hours h ASOF JOIN weather w ON h.airport_id = w.airport_id AND h.hour_ts >= w.obs_ts
"""

BAD_WEATHER_SPELLS = f"""
WITH weather AS ({HOURLY_WEATHER}),
bad AS (
    SELECT airport_id, obs_ts FROM weather
    WHERE visibility < 3 OR regexp_matches(weather_type, 'RA|SN|FZ')
),
marked AS (
    SELECT *, coalesce(obs_ts - lag(obs_ts) OVER w > INTERVAL 1 HOUR, true) AS opens
    FROM bad WINDOW w AS (PARTITION BY airport_id ORDER BY obs_ts)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY airport_id ORDER BY obs_ts) AS spell FROM marked),
spells AS (
    SELECT airport_id, min(obs_ts) AS start_ts, max(obs_ts) AS end_ts, count(*) AS hours
    FROM numbered GROUP BY airport_id, spell
),
flights AS (
    SELECT DISTINCT * EXCLUDE (_c12) REPLACE (
        CASE WHEN isnan(arr_delay_new) THEN 0 ELSE coalesce(arr_delay_new, 0) END AS arr_delay_new,
        CASE WHEN isnan(weather_delay) THEN 0 ELSE coalesce(weather_delay, 0) END AS weather_delay,
        CASE WHEN isnan(nas_delay) THEN 0 ELSE coalesce(nas_delay, 0) END AS nas_delay
    ) FROM flight_records
),
timed AS (
    SELECT *, CAST(fl_date AS TIMESTAMP) + to_minutes(CAST(crs_dep_time // 100 * 60 + crs_dep_time % 100 AS BIGINT)) AS dep_ts
    FROM flights WHERE crs_dep_time // 100 < 24 AND crs_dep_time % 100 < 60
)
SELECT s.airport_id, s.start_ts, s.end_ts, s.hours, count(f.dep_ts) AS scheduled,
       count(*) FILTER (f.cancelled = 1) AS cancelled, count(*) FILTER (f.diverted = 1) AS diverted,
       count(*) FILTER (f.arr_delay_new >= 15) AS late
FROM spells s LEFT JOIN timed f
  ON f.origin_airport_id = s.airport_id AND f.dep_ts >= s.start_ts AND f.dep_ts < s.end_ts + INTERVAL 1 HOUR
GROUP BY ALL
"""


def oracle_queries() -> dict[str, str]:
    """Query name to the DuckDB SQL stating its result."""
    return {
        "read_flights_typed": READ_FLIGHTS_TYPED,
        "read_weather_raw": READ_WEATHER_USED,
        "fill_missing_delays": FILLED_DELAYS,
        "drop_missing_elapsed": FLIGHTS_WITH_DURATION,
        "filter_operated_flights": OPERATED_FLIGHTS,
        "dedup_flights": DISTINCT_FLIGHTS,
        "join_station_lookup": FLIGHTS_WITH_STATIONS,
        "departure_timestamp": DEPARTURE_TIMES,
        "arrival_timestamp": ARRIVAL_TIMES,
        "build_flight_table": CLEANED_FLIGHTS,
        "build_airport_list": USED_AIRPORTS,
        "filter_used_stations": USED_STATION_READINGS,
        "clean_weather_tokens": READING_TOKENS,
        "dedup_readings": READINGS_PER_MINUTE,
        "daily_means": DAY_MEANS,
        "impute_daily_means": IMPUTED_READINGS,
        "first_reading_per_hour": FIRST_READING_PER_HOUR,
        "build_weather_table": HOURLY_WEATHER,
        "cast_measures": MEASURES_AS_NUMBERS,
        "sky_condition_codes": SKY_CODES,
        "wind_speed_tokens": WIND_VALUES,
        "precipitation_tokens": PRECIP_AMOUNTS,
        "weather_type_tokens": WEATHER_TYPE_FORMS,
        "weather_type_flags": WEATHER_TYPE_FLAG_VALUES,
        "flight_day_keys": FLIGHT_DAYS,
        "day_history_buckets": DAY_BUCKETS,
        "complete_days": COMPLETE_DAYS,
        "origin_lookback_join": ORIGIN_HISTORY,
        "destination_lookback_join": BOTH_HISTORIES,
        "build_flight_weather": FLIGHT_WEATHER,
        "lookback_join_window_coverage": WINDOW_COVERAGE_JOIN,
        "flight_weather_long": FLIGHT_WEATHER_LONG,
        "origin_late_visibility": ORIGIN_LATE_VISIBILITY,
        "weather_coverage_gaps": COVERAGE_GAPS,
        "fill_weather_gaps": FILLED_WEATHER,
        "weather_disruption_spells": BAD_WEATHER_SPELLS,
        "flights_dropped_by_join": JOIN_DROP_REASONS,
        "delay_label": DELAY_LABELS,
        "flight_calendar_features": FLIGHT_CALENDAR,
        "weather_calendar_features": READING_CALENDAR,
        "select_hour_slots": DEFAULT_SLOTS,
        "rule_predictions": RULE_SCORES,
        "delay_rate_by_origin_hour": LATE_SHARE_BY_ORIGIN_HOUR,
        "delay_rate_by_sky_condition": LATE_SHARE_BY_SKY,
        "top_delayed_routes": TOP_ROUTES_BY_DELAY,
        "airport_daily_weather_summary": DAILY_WEATHER,
        "carrier_delay_summary": CARRIER_SUMMARY,
        "weather_delay_share_by_origin": WEATHER_SHARE_BY_ORIGIN,
        "hub_hourly_traffic": HOURLY_TRAFFIC,
        "storm_delay_lift": STORM_LIFT,
        "validate_raw_flights": FLIGHT_REASON_COUNTS,
        "quarantine_bad_flights": QUARANTINED_FLIGHTS,
        "validate_raw_weather": WEATHER_PROFILE,
        "station_reporting_quality": STATION_QUALITY,
        "conflicting_weather_readings": CONFLICTING_READINGS,
        "weather_known_at_departure": LATEST_WEATHER_AT_DEPARTURE,
        "fill_outages_from_similar_airports": TEMPERATURES_FROM_SIMILAR_AIRPORTS,
    }
