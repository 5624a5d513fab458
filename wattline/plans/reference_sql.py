"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``*_SQL`` constant computes the same table as the job of that name,
over views named like the landed tables (``meter_readings``, ``sites``,
``market_file_lines`` ...).  The test suite runs them in DuckDB and compares
the results with the Spark jobs.  They are written for clarity, not speed,
and are composed from shared CTE fragments.
"""

from __future__ import annotations

# -- shared fragments --------------------------------------------------------

_TIME_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{1,2})$"
_TT = r"regexp_replace(time_text, '^\s+|\s+$', '', 'g')"


def _part(i: int) -> str:
    return f"lpad(regexp_extract(tt, '{_TIME_RE}', {i}), 2, '0')"


PARSED_READINGS_CTE = f"""
parsed AS (
  SELECT reading_id, site_code, channel, time_text, received_at, tt,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CASE WHEN regexp_matches(tt, '{_TIME_RE}') THEN
           try_strptime({_part(1)} || '/' || {_part(2)} || '/20' || regexp_extract(tt, '{_TIME_RE}', 3)
                        || ' ' || {_part(4)} || ':' || {_part(5)}, '%d/%m/%Y %H:%M')
         END AS ts
  FROM (SELECT *, {_TT} AS tt FROM meter_readings)
)"""

CURRENT_READINGS_CTE = PARSED_READINGS_CTE + """,
slot_counts AS (
  SELECT site_code, channel, ts, count(DISTINCT reading_id) AS deliveries
  FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
),
current AS (
  SELECT r.site_code, r.channel, r.ts, r.value, r.reading_id, r.received_at, c.deliveries
  FROM (SELECT *, row_number() OVER (PARTITION BY site_code, channel, ts
                                     ORDER BY received_at DESC, reading_id DESC) AS rn
        FROM parsed WHERE ts IS NOT NULL) r
  JOIN slot_counts c USING (site_code, channel, ts)
  WHERE rn = 1
)"""

_MEASURE = r"regexp_replace(regexp_extract(channel, '^[^_]*_[^_]*_(.*)$', 1), ' \([^()]*\)$', '')"
_JUNK = "len(string_split(channel, '_')) < 3"
_UNIT = f"""CASE {_MEASURE}
  WHEN 'Active Energy' THEN 'kWh' WHEN 'Active Power' THEN 'kW' WHEN 'Power Factor' THEN 'real'
  WHEN 'Efficiency' THEN '%' WHEN 'Steam' THEN 'kg' WHEN 'Flow Rate' THEN 'm3/h'
  WHEN 'Pressure' THEN 'bar' WHEN 'Temperature' THEN 'C' WHEN 'Quantity' THEN 'm3' END"""

NAMED_CURRENT_CTE = CURRENT_READINGS_CTE + f""",
named AS (
  SELECT *, split_part(channel, '_', 1) AS meter, {_MEASURE} AS measure,
         CASE WHEN {_JUNK} THEN NULL ELSE {_UNIT} END AS unit
  FROM current WHERE NOT ({_JUNK})
),
pf AS (SELECT site_code, channel, ts, value FROM named WHERE measure = 'Power Factor')"""

PRICE_ARCHIVE_CTE = r"""
price_lines AS (
  SELECT file_name, line_no, line,
         strptime(regexp_extract(file_name, '^marginalpdbc_(\d{8})\.(\d)$', 1), '%Y%m%d')::DATE AS file_day,
         CAST(regexp_extract(file_name, '^marginalpdbc_(\d{8})\.(\d)$', 2) AS INTEGER) AS version
  FROM market_file_lines WHERE regexp_matches(file_name, '^marginalpdbc_(\d{8})\.(\d)$')
),
price_top AS (SELECT file_day, max(version) AS version FROM price_lines GROUP BY 1),
price_fields AS (
  SELECT l.file_name, l.line_no, l.version,
         string_split(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\*$', ''), ';') AS f
  FROM price_lines l JOIN price_top t USING (file_day, version)
  WHERE l.line_no > 1
),
price_typed AS (
  SELECT file_name, line_no, version, TRY_CAST(f[1] AS INTEGER) AS y, TRY_CAST(f[2] AS INTEGER) AS m,
         TRY_CAST(f[3] AS INTEGER) AS d, TRY_CAST(f[4] AS INTEGER) AS period,
         TRY_CAST(f[5] AS DOUBLE) AS price1, TRY_CAST(f[6] AS DOUBLE) AS price2
  FROM price_fields WHERE len(f) = 7
),
price_rows AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') + to_hours(period - 1) AS ts
  FROM price_typed
  WHERE y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL AND period IS NOT NULL
    AND price1 IS NOT NULL AND price2 IS NOT NULL AND period <> 25
),
prices AS (
  SELECT ts, CAST(year(ts) AS INTEGER) AS year, period, price1, price2, file_name
  FROM (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY version DESC, file_name DESC, line_no DESC) AS rn
        FROM price_rows WHERE ts IS NOT NULL)
  WHERE rn = 1
)"""

WEATHER_DAILY_CTE = r"""
wd AS (
  SELECT station_id, obs_date, temp, tempmax, tempmin, humidity / 100.0 AS humidity, precip, windspeed,
         uvindex, regexp_replace(conditions, '^\s+|\s+$', '', 'g') AS conditions
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date ORDER BY issued_at DESC) AS rn
        FROM weather_daily)
  WHERE rn = 1
)"""


def _interp(col: str, keys: str, pos: str = "pos") -> str:
    """SQL expression pieces: previous/next non-null value and position."""
    return f"""
    last_value(CASE WHEN {col} IS NOT NULL THEN {pos} END IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY {pos}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {col}_pp,
    last_value({col} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY {pos}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {col}_pv,
    last_value(CASE WHEN {col} IS NOT NULL THEN {pos} END IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY {pos} DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {col}_np,
    last_value({col} IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY {pos} DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {col}_nv"""


def _filled(col: str, pos: str = "pos") -> str:
    return (f"COALESCE({col}, CASE WHEN {col}_pp IS NOT NULL AND {col}_np IS NOT NULL THEN "
            f"{col}_pv + ({col}_nv - {col}_pv) * ({pos} - {col}_pp) / ({col}_np - {col}_pp) END, {col}_pv)")


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"


_HEAT_INDEX = """CASE WHEN t < 80 THEN t ELSE
  -42.379 + 2.04901523*t + 10.14333127*r - 0.22475541*t*r - 6.83783e-3*t*t - 5.481717e-2*r*r
  + 1.22874e-3*t*t*r + 8.5282e-4*t*r*r - 1.99e-6*t*t*r*r END"""

WEATHER_HOURLY_CTE = WEATHER_DAILY_CTE + f""",
wx_ext AS (SELECT station_id, min(obs_date) AS lo, max(obs_date) AS hi FROM wd GROUP BY 1),
wx_grid AS (
  SELECT station_id, lo, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP + INTERVAL 23 HOUR,
                                               INTERVAL 1 HOUR)) AS ts
  FROM wx_ext
),
wx_joined AS (
  SELECT g.station_id, g.ts, date_diff('hour', g.lo::TIMESTAMP, g.ts) AS pos, w.tempmin, w.tempmax,
         CASE WHEN hour(g.ts) = 0 THEN w.humidity END AS humidity,
         CASE WHEN hour(g.ts) = 0 THEN w.precip END AS precip,
         CASE WHEN hour(g.ts) = 0 THEN w.windspeed END AS windspeed,
         CASE WHEN hour(g.ts) = 0 THEN w.uvindex END AS uvindex,
         CASE WHEN hour(g.ts) = 0 THEN w.conditions END AS conditions
  FROM wx_grid g LEFT JOIN wd w ON w.station_id = g.station_id AND w.obs_date = CAST(g.ts AS DATE)
),
wx_windows AS (
  SELECT *, {_interp('humidity', 'station_id')}, {_interp('precip', 'station_id')},
         {_interp('windspeed', 'station_id')}, {_interp('uvindex', 'station_id')},
         last_value(conditions IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cond_ff
  FROM wx_joined
),
wx_rounded AS (
  SELECT station_id, ts,
         {_r2("tempmin + (tempmax - tempmin) / 2.0 * (1 + cos((hour(ts) - 14) * pi() / 12.0))")} AS temp,
         {_r2(_filled('humidity'))} AS humidity, {_r2(_filled('precip'))} AS precip,
         {_r2(_filled('windspeed'))} AS windspeed, {_r2(_filled('uvindex'))} AS uvindex,
         cond_ff AS conditions
  FROM wx_windows
),
weather_hourly AS (
  SELECT station_id, ts, temp, humidity, precip, windspeed, uvindex, conditions,
         {_r2("((" + _HEAT_INDEX + ") - 32) * 5.0 / 9.0")} AS heat_index
  FROM (SELECT *, temp * 9.0 / 5.0 + 32 AS t, humidity * 100.0 AS r FROM wx_rounded)
)"""

SITE_HOURLY_CTE = CURRENT_READINGS_CTE + "," + PRICE_ARCHIVE_CTE + "," + WEATHER_HOURLY_CTE + f""",
cur AS (SELECT * FROM current WHERE ts < TIMESTAMP '2023-07-01 00:00:00'),
site_pos AS (
  SELECT site_code, ts, row_number() OVER (PARTITION BY site_code ORDER BY ts) - 1 AS pos
  FROM (SELECT DISTINCT site_code, ts FROM cur)
),
power AS (
  SELECT site_code, channel, ts, value FROM cur
  WHERE NOT ({_JUNK}) AND {_MEASURE} = 'Active Power' AND split_part(channel, '_', 1) NOT LIKE '%General%'
),
power_grid AS (
  SELECT p.site_code, c.channel, p.ts, p.pos, w.value
  FROM site_pos p JOIN (SELECT DISTINCT site_code, channel FROM power) c USING (site_code)
  LEFT JOIN power w USING (site_code, channel, ts)
),
power_win AS (SELECT *, {_interp('value', 'site_code, channel')} FROM power_grid),
power_filled AS (SELECT site_code, channel, ts, pos, {_filled('value')} AS value FROM power_win),
power_hourly AS (
  SELECT site_code, date_trunc('hour', ts) AS ts, sum(value * 0.25) AS kwh FROM power_filled GROUP BY ALL
),
site_hours AS (
  SELECT site_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts
  FROM (SELECT site_code, date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi
        FROM cur GROUP BY 1)
),
site_hourly AS (
  SELECT h.site_code, h.ts, COALESCE(k.kwh, 0.0) AS kwh, p.price1 AS price_mwh,
         COALESCE(k.kwh, 0.0) * p.price1 / 1000.0 AS energy_cost, w.heat_index
  FROM site_hours h
  LEFT JOIN power_hourly k USING (site_code, ts)
  LEFT JOIN prices p ON p.ts = h.ts
  LEFT JOIN sites s ON s.site_code = h.site_code
  LEFT JOIN weather_hourly w ON w.station_id = s.station_id AND w.ts = h.ts
)"""

OPERATIONS_CTE = """
ops_latest AS (
  SELECT o.* EXCLUDE (rn), c.entries
  FROM (SELECT *, row_number() OVER (PARTITION BY site_code, hour_start
                                     ORDER BY recorded_at DESC, entry_id DESC) AS rn
        FROM operations_log) o
  JOIN (SELECT site_code, hour_start, count(*) AS entries FROM operations_log GROUP BY ALL) c
    USING (site_code, hour_start)
  WHERE rn = 1
)"""

_FIGURES = ("production_schedule", "maintenance_status", "volume_production_waste", "number_of_workers",
            "power_transport_vehicles", "operational_presence", "fabric_in_chamber", "testing_schedule",
            "workload", "standby_power_down", "lightbulbs_active", "active_wall_plugs", "active_computers",
            "active_printers", "active_coffee_machines", "set_point", "num_active_chiller", "servers",
            "poe_switches", "non_poe_switches", "hdds", "ssds")

_DRIVERS = ("production_schedule", "maintenance_status", "volume_production_waste", "number_of_workers",
            "operational_presence", "fabric_in_chamber", "testing_schedule", "workload",
            "lightbulbs_active", "active_wall_plugs", "active_computers")

_BAND = "CASE WHEN hour(ts) BETWEEN 8 AND 17 THEN 'peak' WHEN hour(ts) BETWEEN 18 AND 21 THEN 'regular' ELSE 'off-peak' END"

# -- meter deliveries ----------------------------------------------------------

UPSERT_LATEST_READINGS_SQL = f"WITH {CURRENT_READINGS_CTE}\nSELECT * FROM current"

INGEST_METER_READINGS_SQL = f"""WITH {PARSED_READINGS_CTE}
SELECT reading_id, site_code, channel, ts, value,
       CASE WHEN ts IS NULL THEN 'bad_time' WHEN {_JUNK} THEN 'junk_channel'
            WHEN value IS NULL THEN 'no_value' ELSE 'ok' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM parsed)
WHERE rn = 1"""

PARSE_READING_TIMES_SQL = f"""WITH {PARSED_READINGS_CTE}
SELECT site_code, count(*) AS rows, count(ts) AS parsed, count(*) - count(ts) AS unparseable,
       count(*) FILTER (WHERE ts IS NOT NULL AND NOT regexp_matches(tt, '^\\d{{2}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}$'))
         AS unpadded,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM parsed GROUP BY site_code"""

SITE_DATE_EXTENT_SQL = f"""WITH {PARSED_READINGS_CTE}
SELECT site_code, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS days
FROM parsed WHERE ts IS NOT NULL GROUP BY site_code"""

RESAMPLE_HOURLY_SQL = f"""WITH {CURRENT_READINGS_CTE},
kinds AS (
  SELECT DISTINCT site_code, channel,
         COALESCE(CASE WHEN {_JUNK} THEN NULL ELSE {_UNIT} END IN ('kWh', 'm3'), false) AS additive
  FROM current
),
agg AS (
  SELECT site_code, channel, date_trunc('hour', ts) AS ts, sum(value) AS s, avg(value) AS m
  FROM current GROUP BY ALL
),
grid AS (
  SELECT site_code, channel, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts
  FROM (SELECT site_code, channel, date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi
        FROM current GROUP BY ALL)
)
SELECT g.site_code, g.channel, g.ts,
       CASE WHEN k.additive THEN COALESCE(a.s, 0.0) ELSE a.m END AS value, k.additive
FROM grid g JOIN kinds k USING (site_code, channel) LEFT JOIN agg a USING (site_code, channel, ts)"""

INTERPOLATE_CHANNEL_GAPS_SQL = f"""WITH {CURRENT_READINGS_CTE},
pos AS (
  SELECT site_code, ts, row_number() OVER (PARTITION BY site_code ORDER BY ts) - 1 AS pos
  FROM (SELECT DISTINCT site_code, ts FROM current)
),
grid AS (
  SELECT p.site_code, c.channel, p.ts, p.pos, w.value
  FROM pos p JOIN (SELECT DISTINCT site_code, channel FROM current) c USING (site_code)
  LEFT JOIN current w USING (site_code, channel, ts)
),
win AS (SELECT *, {_interp('value', 'site_code, channel')} FROM grid)
SELECT site_code, channel, ts, {_filled('value')} AS value,
       value IS NULL AND value_pp IS NOT NULL AS filled
FROM win"""

FIX_NEGATIVE_VALUES_SQL = f"WITH {NAMED_CURRENT_CTE}\nSELECT site_code, channel, ts, abs(value) AS value FROM pf"

IMPUTE_CHANNEL_MEDIAN_SQL = f"""WITH {NAMED_CURRENT_CTE},
med AS (SELECT site_code, channel, quantile_cont(value, 0.5) AS m FROM pf GROUP BY ALL)
SELECT site_code, channel, ts, COALESCE(value, m) AS value FROM pf JOIN med USING (site_code, channel)"""

_FENCES = """
SELECT site_code, channel, quantile_cont({v}, 0.5) AS med,
       quantile_cont({v}, 0.25) - 1.5 * (quantile_cont({v}, 0.75) - quantile_cont({v}, 0.25)) AS lo,
       quantile_cont({v}, 0.75) + 1.5 * (quantile_cont({v}, 0.75) - quantile_cont({v}, 0.25)) AS hi
FROM {src} GROUP BY ALL"""

IQR_OUTLIERS_SQL = f"""WITH {NAMED_CURRENT_CTE},
f AS ({_FENCES.format(v='value', src='pf')})
SELECT site_code, channel, ts,
       CASE WHEN (value IS NULL OR value < lo OR value > hi) AND med IS NOT NULL THEN med ELSE value END AS value,
       COALESCE((value IS NULL OR value < lo OR value > hi) AND med IS NOT NULL, false) AS is_changed
FROM pf JOIN f USING (site_code, channel)"""

WINSORIZE_POWER_FACTOR_SQL = f"""WITH {NAMED_CURRENT_CTE},
f AS ({_FENCES.format(v='value', src='pf')})
SELECT site_code, channel, ts,
       CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS value
FROM pf JOIN f USING (site_code, channel)"""

CLEAN_POWER_FACTOR_COLUMNS_SQL = f"""WITH {NAMED_CURRENT_CTE},
s1 AS (SELECT site_code, channel, ts, abs(value) AS value FROM pf),
f AS ({_FENCES.format(v='value', src='s1')}),
s2 AS (
  SELECT site_code, channel, ts,
         CASE WHEN (value IS NULL OR value < lo OR value > hi) AND med IS NOT NULL THEN med ELSE value END AS value
  FROM s1 JOIN f USING (site_code, channel)
),
m3 AS (SELECT site_code, channel, quantile_cont(value, 0.5) AS m FROM s2 GROUP BY ALL)
SELECT site_code, channel, ts, COALESCE(value, m) AS value FROM s2 JOIN m3 USING (site_code, channel)"""

CHANNEL_UNITS_SQL = f"""
SELECT channel, unit,
       CASE WHEN unit IS NULL OR suffix(channel, ' (' || unit || ')') THEN channel
            ELSE channel || ' (' || unit || ')' END AS annotated
FROM (SELECT channel, CASE WHEN {_JUNK} THEN NULL ELSE {_UNIT} END AS unit
      FROM (SELECT DISTINCT channel FROM meter_readings))"""

CHANNELS_BY_UNIT_CLASS_SQL = f"""
SELECT site_code, channel, unit,
       CASE unit WHEN 'kWh' THEN 'energy' WHEN 'kW' THEN 'power' WHEN 'C' THEN 'temperature' ELSE 'other' END
         AS unit_class
FROM (SELECT site_code, channel, {_UNIT} AS unit
      FROM (SELECT DISTINCT site_code, channel FROM meter_readings) WHERE NOT ({_JUNK}))"""

APPARENT_POWER_SQL = f"""WITH {NAMED_CURRENT_CTE},
kw AS (SELECT site_code, meter, ts, value AS kw FROM named WHERE measure = 'Active Power'),
p AS (SELECT site_code, meter, ts, abs(value) AS pf FROM named WHERE measure = 'Power Factor')
SELECT kw.site_code, kw.meter, kw.ts, kw, kw * 0.25 AS kwh, pf,
       CASE WHEN pf IS NULL OR pf = 0 THEN NULL ELSE kw / pf END AS kva
FROM kw LEFT JOIN p USING (site_code, meter, ts)"""

SITE_UNIT_TOTALS_SQL = f"""WITH {NAMED_CURRENT_CTE}
SELECT site_code, ts, unit, COALESCE(sum(value), 0.0) AS total, count(*) AS channels
FROM named WHERE unit IS NOT NULL AND meter NOT LIKE '%General%'
GROUP BY ALL"""

ZONE_CONSUMPTION_TOTALS_SQL = f"""WITH {NAMED_CURRENT_CTE},
z AS (
  SELECT site_code, meter, date_trunc('hour', ts) AS ts, value * 0.25 AS kwh,
         regexp_extract(upper(meter), '\\b(Z\\d+)\\b', 1) AS zone,
         regexp_matches(upper(meter), '\\bAC\\b') AS is_ac
  FROM named WHERE measure = 'Active Power'
)
SELECT site_code, zone, ts, COALESCE(sum(kwh), 0.0) AS zone_kwh,
       COALESCE(sum(CASE WHEN is_ac THEN kwh END), 0.0) AS ac_kwh, count(DISTINCT meter) AS meters
FROM z WHERE zone <> '' GROUP BY ALL"""

SITE_SCHEMA_PRESENCE_SQL = """
WITH have AS (
  SELECT site_code, channel, bool_and(value IS NULL OR isnan(value)) AS all_null
  FROM meter_readings GROUP BY ALL
)
SELECT s.site_code, c.channel,
       CASE WHEN h.all_null IS NULL THEN 'Column not present' ELSE 'present' END AS status, h.all_null
FROM (SELECT DISTINCT site_code FROM meter_readings) s
CROSS JOIN (SELECT DISTINCT channel FROM meter_readings) c
LEFT JOIN have h USING (site_code, channel)"""

SITE_NULL_STATUS_SQL = f"""WITH {CURRENT_READINGS_CTE}
SELECT site_code, channel, count(*) AS rows, count(*) - count(value) AS nulls,
       CASE WHEN count(value) = count(*) THEN 'No NaNs' WHEN count(value) = 0 THEN 'All NaNs'
            ELSE 'Some NaNs' END AS status
FROM current GROUP BY ALL"""

DESCRIBE_CHANNELS_SQL = f"""WITH {CURRENT_READINGS_CTE}
SELECT site_code, channel, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM current GROUP BY ALL"""

PREVIEW_SITES_SQL = f"""WITH {CURRENT_READINGS_CTE}
SELECT site_code, CAST(rank AS INTEGER) AS rank, ts, channel, value
FROM (SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY ts, channel) AS rank FROM current)
WHERE rank <= 5"""

READING_LATENCY_PROFILE_SQL = f"""WITH {PARSED_READINGS_CTE},
d AS (
  SELECT site_code, CAST(ts AS DATE) AS day,
         CAST(floor(epoch_us(received_at - (ts + INTERVAL 15 MINUTE)) / 1000000.0) AS BIGINT) AS delay
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM parsed)
  WHERE rn = 1 AND ts IS NOT NULL
)
SELECT site_code, day, count(*) AS deliveries, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) AS max_delay_s, quantile_disc(delay, 0.5) AS median_delay_s
FROM d GROUP BY ALL"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""WITH {PARSED_READINGS_CTE},
slot AS (
  SELECT site_code, channel, ts, count(*) AS rows, count(DISTINCT reading_id) AS ids,
         count(DISTINCT COALESCE(CAST(value AS VARCHAR), '<null>')) AS vals
  FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT site_code, CAST(ts AS DATE) AS day, sum(rows) AS rows, sum(rows) - sum(ids) AS repeats,
       count(*) FILTER (WHERE ids > 1) AS corrected_slots,
       count(*) FILTER (WHERE ids > 1 AND vals > 1) AS changed_slots
FROM slot GROUP BY ALL"""

# -- market files --------------------------------------------------------------

PREPARE_PRICE_ARCHIVE_SQL = f"WITH {PRICE_ARCHIVE_CTE}\nSELECT * FROM prices"

HOURLY_PRICE_FIRST_SQL = f"""WITH {PRICE_ARCHIVE_CTE}
SELECT g.ts, p.price1 AS price_mwh
FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM prices) g
LEFT JOIN prices p USING (ts)"""

HOUR_BANDS_SQL = f"WITH {PRICE_ARCHIVE_CTE}\nSELECT ts, {_BAND} AS band, price1 AS price_mwh FROM prices"

PRICE_CALENDAR_GAPS_SQL = f"""WITH {PRICE_ARCHIVE_CTE},
days AS (
  SELECT CAST(unnest(generate_series(min(file_day)::TIMESTAMP, max(file_day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE)
    AS day
  FROM price_lines
)
SELECT day, CASE WHEN day IN (SELECT file_day FROM price_lines) THEN 'no_prices' ELSE 'no_file' END AS reason
FROM days WHERE day NOT IN (SELECT CAST(ts AS DATE) FROM prices)"""

READ_MARKET_REPORTS_SQL = r"""
WITH r AS (
  SELECT file_name, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ';') AS f
  FROM market_file_lines
  WHERE regexp_matches(file_name, '^market_report_(\d{8})\.txt$') AND line_no > 2
    AND strptime(regexp_extract(file_name, '^market_report_(\d{8})\.txt$', 1), '%Y%m%d')::DATE
        BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'
),
cells AS (
  SELECT file_name, strptime(f[1], '%d/%m/%Y') AS day, unnest(range(1, 25)) AS h, f
  FROM r WHERE f[2] = 'Marginal price zone A (EUR/MWh)'
)
SELECT day + to_hours(h - 1) AS ts,
       TRY_CAST(replace(regexp_replace(f[h + 2], '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) AS price_mwh,
       file_name
FROM cells"""

# -- operations, weather, indicators, models -------------------------------------

INGEST_OPERATIONS_LOG_SQL = f"""WITH {OPERATIONS_CTE}
SELECT site_code, hour_start, entry_id, entries,
       {", ".join(f"CASE WHEN {c} >= 0 THEN {c} END AS {c}" for c in _FIGURES)}
FROM ops_latest"""

_LOG_COLUMNS = ("entry_id", "site_code", "hour_start", *_FIGURES, "remarks", "recorded_at")

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls FROM operations_log" for c in _LOG_COLUMNS]
    + ["SELECT '__any__', count(*) FROM operations_log WHERE "
       + " OR ".join(f"{c} IS NULL" for c in _LOG_COLUMNS)])

DATA_CENTER_ENERGY_SQL = f"""WITH {OPERATIONS_CTE},
o AS (SELECT site_code, hour_start, {", ".join(f"CASE WHEN {c} >= 0 THEN {c} END AS {c}" for c in
                                             ("servers", "poe_switches", "non_poe_switches", "hdds", "ssds"))}
      FROM ops_latest)
SELECT site_code, hour_start,
       0.2111872146 * servers + 0.1748 * poe_switches + 0.035 * non_poe_switches + 0.000875 * hdds
       + 0.0007 * ssds AS kwh
FROM o"""

INGEST_WEATHER_DAILY_SQL = f"WITH {WEATHER_DAILY_CTE}\nSELECT * FROM wd"

PREPARE_WEATHER_HOURLY_SQL = f"WITH {WEATHER_HOURLY_CTE}\nSELECT * FROM weather_hourly"

CHILLER_SETTINGS_SQL = f"""WITH {WEATHER_HOURLY_CTE}
SELECT station_id, ts, heat_index,
       CAST(CASE WHEN heat_index < 18 THEN 18 WHEN heat_index > 40 THEN 25
                 ELSE round_even(18 + (heat_index - 18) * 7.0 / 22.0, 0) END AS INTEGER) AS set_point,
       CAST(CASE WHEN heat_index < 18 THEN 0 ELSE ceil((heat_index - 18) / 22.0 * 10) END AS INTEGER)
         AS num_chillers
FROM weather_hourly"""

INDICATOR_CATALOG_SQL = """
WITH c AS (
  SELECT payload_id, fetched_at, unnest(CAST(json_extract(body, '$.indicators') AS
         STRUCT(id BIGINT, name VARCHAR, short_name VARCHAR)[])) AS i
  FROM indicator_payloads WHERE json_extract(body, '$.indicators') IS NOT NULL
)
SELECT indicator_id, name, short_name, contains(lower(name), 'price') AS is_price
FROM (SELECT i.id AS indicator_id, i.name, i.short_name,
             row_number() OVER (PARTITION BY i.id ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM c)
WHERE rn = 1"""

READ_INDICATOR_VALUES_SQL = """
WITH v AS (
  SELECT payload_id, fetched_at, CAST(json_extract(body, '$.indicator.id') AS BIGINT) AS indicator_id,
         json_extract_string(body, '$.indicator.name') AS name,
         unnest(CAST(json_extract(body, '$.indicator.values') AS
                STRUCT(datetime_utc VARCHAR, geo_id INTEGER, geo_name VARCHAR, value DOUBLE)[])) AS x
  FROM indicator_payloads WHERE json_extract(body, '$.indicator') IS NOT NULL
),
f AS (
  SELECT payload_id, fetched_at, indicator_id, name, x.geo_id AS geo_id,
         CAST(CAST(x.datetime_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, x.value AS value
  FROM v WHERE contains(lower(name), 'price') AND x.geo_id = 3
)
SELECT indicator_id, name, geo_id, ts, value
FROM (SELECT *, row_number() OVER (PARTITION BY indicator_id, ts ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM f)
WHERE rn = 1"""

MODEL_STORE_CURRENT_SQL = """
SELECT site_code, subsystem, model_id, version, intercept, features, coefficients
FROM (SELECT *, row_number() OVER (PARTITION BY site_code, subsystem
                                   ORDER BY valid_from DESC, version DESC, published_at DESC, model_id DESC) AS rn
      FROM load_models WHERE valid_from <= DATE '2023-06-15')
WHERE rn = 1"""

# -- hourly site table and its reports -------------------------------------------

PREPARE_SITE_HOURLY_SQL = f"WITH {SITE_HOURLY_CTE}\nSELECT * FROM site_hourly"

HOURLY_CALENDAR_FEATURES_SQL = f"""WITH {SITE_HOURLY_CTE}
SELECT site_code, ts, CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS hour_cos,
       sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7.0) AS dow_cos,
       sin(2 * pi() * day(ts) / 31.0) AS dom_sin, cos(2 * pi() * day(ts) / 31.0) AS dom_cos
FROM site_hourly"""

ACTUAL_COST_GROUND_TRUTH_SQL = f"""WITH {SITE_HOURLY_CTE},
h AS (SELECT * FROM site_hourly WHERE ts >= TIMESTAMP '2023-06-01' AND ts < TIMESTAMP '2023-07-01'),
d AS (
  SELECT site_code, CAST(ts AS DATE) AS day, sum(COALESCE(kwh, 0)) AS kwh,
         sum(COALESCE(energy_cost, 0)) AS energy_cost, count(energy_cost) AS priced_hours
  FROM h GROUP BY ALL
),
g AS (
  SELECT site_code, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT site_code, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1)
)
SELECT g.site_code, g.day, COALESCE(d.kwh, 0.0) AS kwh, COALESCE(d.energy_cost, 0.0) AS energy_cost,
       COALESCE(d.priced_hours, 0) AS priced_hours
FROM g LEFT JOIN d USING (site_code, day)"""

MONTHLY_SITE_COST_SQL = f"""WITH {SITE_HOURLY_CTE}
SELECT site_code, CAST(date_trunc('month', ts) AS DATE) AS month, sum(COALESCE(kwh, 0)) AS kwh,
       sum(COALESCE(energy_cost, 0)) AS energy_cost, count(*) AS hours,
       count(*) FILTER (WHERE price_mwh IS NULL) AS unpriced_hours
FROM site_hourly GROUP BY ALL"""

PRICE_BAND_COST_PROFILE_SQL = f"""WITH {SITE_HOURLY_CTE}
SELECT site_code, month, band, kwh, energy_cost,
       CASE WHEN priced_kwh IS NULL OR priced_kwh = 0 THEN NULL ELSE energy_cost * 1000 / priced_kwh END AS avg_price
FROM (SELECT site_code, CAST(date_trunc('month', ts) AS DATE) AS month, {_BAND} AS band,
             sum(COALESCE(kwh, 0)) AS kwh, sum(COALESCE(energy_cost, 0)) AS energy_cost,
             sum(CASE WHEN price_mwh IS NOT NULL THEN kwh END) AS priced_kwh
      FROM site_hourly GROUP BY ALL)"""

PEAK_DEMAND_TOP_HOURS_SQL = f"""WITH {SITE_HOURLY_CTE}
SELECT site_code, CAST(rank AS INTEGER) AS rank, ts, kwh, price_mwh
FROM (SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY kwh DESC NULLS LAST, ts) AS rank
      FROM site_hourly)
WHERE rank <= 3"""

LOG_DIFFERENCE_SERIES_SQL = f"""WITH {SITE_HOURLY_CTE},
y AS (
  SELECT site_code, ts, CASE WHEN kwh + 1 > 0 THEN ln(kwh + 1) END AS log_kwh,
         row_number() OVER (PARTITION BY site_code ORDER BY ts) AS rn
  FROM site_hourly
)
SELECT site_code, ts, log_kwh, log_kwh - lag(log_kwh) OVER (PARTITION BY site_code ORDER BY ts) AS diff
FROM y QUALIFY rn > 1"""

SCALE_BY_MAX_SQL = f"""WITH {SITE_HOURLY_CTE}
SELECT site_code, ts,
       CASE WHEN mx IS NULL OR mx = 0 THEN NULL ELSE kwh / mx END AS scaled
FROM (SELECT *, max(kwh) OVER (PARTITION BY site_code) AS mx FROM site_hourly)"""

ROLLING_ORIGIN_FOLDS_SQL = f"""WITH {SITE_HOURLY_CTE},
t AS (
  SELECT site_code, ts, ts >= TIMESTAMP '2023-06-01' AS is_test,
         row_number() OVER (PARTITION BY site_code, ts >= TIMESTAMP '2023-06-01' ORDER BY ts) - 1 AS rn,
         count(*) FILTER (WHERE ts < TIMESTAMP '2023-06-01') OVER (PARTITION BY site_code) AS n_train
  FROM site_hourly
),
f AS (SELECT *, CASE WHEN is_test THEN CAST(floor(rn / 24) AS INTEGER) END AS fold FROM t)
SELECT site_code, ts, fold,
       CASE WHEN is_test THEN min(ts) OVER (PARTITION BY site_code, fold) END AS origin,
       CASE WHEN is_test THEN n_train + fold * 24 ELSE n_train END AS train_rows
FROM f"""

DISPATCH_BOUNDS_SQL = f"""WITH {SITE_HOURLY_CTE},
r AS (
  SELECT site_code, ts, price_mwh AS p, heat_index AS hi, {_BAND} AS band
  FROM site_hourly WHERE price_mwh IS NOT NULL AND heat_index IS NOT NULL
),
b AS (
  SELECT site_code, ts, [
    ('servers', CASE band WHEN 'peak' THEN 150 WHEN 'regular' THEN 125 ELSE 100 END, 200),
    ('poe_switches', CASE band WHEN 'peak' THEN 30 WHEN 'regular' THEN 25 ELSE 20 END, 40),
    ('non_poe_switches', CASE band WHEN 'peak' THEN 40 WHEN 'regular' THEN 30 ELSE 25 END, 50),
    ('hdds', CASE band WHEN 'peak' THEN 125 WHEN 'regular' THEN 100 ELSE 75 END, 150),
    ('ssds', CASE band WHEN 'peak' THEN 125 WHEN 'regular' THEN 100 ELSE 75 END, 150),
    ('active_coffee_machines', CASE band WHEN 'peak' THEN 6 WHEN 'regular' THEN 4 ELSE 2 END, 6),
    ('active_printers', CASE band WHEN 'peak' THEN 6 WHEN 'regular' THEN 3 ELSE 1 END, 6),
    ('power_transport_vehicles', CASE WHEN p > 110 THEN (CASE band WHEN 'peak' THEN 175 WHEN 'regular' THEN 75 ELSE 125 END)
                                      ELSE (CASE band WHEN 'peak' THEN 200 WHEN 'regular' THEN 125 ELSE 175 END) END, 200),
    ('standby_power_down', CASE WHEN (band = 'peak' AND p > 115) OR (band = 'regular' AND p < 95)
                                  OR (band = 'off-peak' AND p < 105) THEN 1 ELSE 0 END, 1),
    ('set_point', CASE WHEN hi < 18 THEN 18 WHEN hi > 40 THEN 25 ELSE round_even(18 + (hi - 18) * 7.0 / 22.0, 0) END, 25),
    ('num_active_chiller', least(greatest(CASE WHEN hi < 18 THEN 0 ELSE ceil((hi - 18) / 22.0 * 10) END, 2), 10), 10)
  ] AS items
  FROM r
)
SELECT site_code, ts, item[1] AS control, CAST(item[2] AS DOUBLE) AS lower, CAST(item[3] AS DOUBLE) AS upper
FROM (SELECT site_code, ts, unnest(items) AS item FROM b)"""

VALIDATE_DISPATCH_PARAMETERS_SQL = f"""WITH {SITE_HOURLY_CTE},{OPERATIONS_CTE},
j AS (
  SELECT h.site_code, h.ts, h.price_mwh, h.heat_index, {", ".join("o." + c for c in _DRIVERS)}
  FROM site_hourly h JOIN ops_latest o ON o.site_code = h.site_code AND o.hour_start = h.ts
)
SELECT site_code, CAST(ts AS DATE) AS day, count(*) AS hours,
       CAST(sum({" + ".join(f"(CASE WHEN {c} IS NULL OR {c} < 0 THEN 1 ELSE 0 END)"
                             for c in (*_DRIVERS, "price_mwh", "heat_index"))}) AS BIGINT) AS violations,
       count(*) = 24 AND sum({" + ".join(f"(CASE WHEN {c} IS NULL OR {c} < 0 THEN 1 ELSE 0 END)"
                                          for c in (*_DRIVERS, "price_mwh", "heat_index"))}) = 0 AS valid
FROM j GROUP BY ALL"""

_MODEL_FEATURES = (
    "power_transport_vehicles", "production_schedule", "maintenance_status", "volume_production_waste", "number_of_workers",
    "operational_presence", "fabric_in_chamber", "testing_schedule", "workload", "standby_power_down", "lightbulbs_active",
    "active_wall_plugs", "active_computers", "active_printers", "active_coffee_machines", "heat_index_minus_set_point",
    "power_factor", "num_active_chiller")

METER_COST_BREAKDOWN_SQL = f"""WITH {SITE_HOURLY_CTE},
used AS (
  SELECT f.site_code, date_trunc('month', f.ts) AS month, split_part(f.channel, '_', 1) AS meter,
         sum(COALESCE(f.value, 0) * 0.25) AS kwh, sum(COALESCE(f.value * 0.25 * p.price1 / 1000, 0)) AS energy_cost
  FROM power_filled f LEFT JOIN prices p ON p.ts = date_trunc('hour', f.ts) GROUP BY ALL
),
rows_ AS (
  SELECT m.site_code, CAST(m.month AS DATE) AS month, c.meter, COALESCE(u.kwh, 0) AS kwh, COALESCE(u.energy_cost, 0) AS energy_cost
  FROM (SELECT DISTINCT site_code, date_trunc('month', ts) AS month FROM site_hours) m
  JOIN (SELECT DISTINCT site_code, meter FROM used) c USING (site_code)
  LEFT JOIN used u ON u.site_code = m.site_code AND u.month = m.month AND u.meter = c.meter
)
SELECT *, energy_cost / NULLIF(sum(energy_cost) OVER (PARTITION BY site_code, month), 0) AS cost_share FROM rows_"""

CONTRACTED_POWER_USE_SQL = f"""WITH {SITE_HOURLY_CTE},
demand AS (
  SELECT p.site_code, p.ts, COALESCE(sum(f.value), 0) AS kw
  FROM site_pos p LEFT JOIN power_filled f USING (site_code, ts) GROUP BY ALL
)
SELECT d.site_code, CAST(date_trunc('month', d.ts) AS DATE) AS month, count(*) AS intervals, max(kw) AS peak_kw,
       arg_min(d.ts, (-round(kw, 9), d.ts)) AS peak_ts, contracted_kw,
       CASE WHEN contracted_kw IS NOT NULL THEN count(*) FILTER (WHERE kw > contracted_kw) END AS over_intervals,
       CASE WHEN contracted_kw IS NOT NULL THEN sum(greatest(kw - contracted_kw, 0) * 0.25) END AS excess_kwh
FROM demand d LEFT JOIN sites s USING (site_code) GROUP BY d.site_code, 2, contracted_kw"""

METER_OUTAGES_SQL = f"""WITH {SITE_HOURLY_CTE},
read_ AS (SELECT DISTINCT site_code, time_bucket(INTERVAL 15 MINUTE, ts) AS q FROM site_pos),
quarters AS (SELECT site_code, unnest(generate_series(min(q), max(q), INTERVAL 15 MINUTE)) AS q FROM read_ GROUP BY 1),
known AS (SELECT DISTINCT site_code, channel, time_bucket(INTERVAL 15 MINUTE, ts) AS q FROM power WHERE value IS NOT NULL),
filled AS (
  SELECT f.site_code, channel, time_bucket(INTERVAL 15 MINUTE, f.ts) AS q, sum(COALESCE(value, 0) * 0.25) AS kwh,
         sum(COALESCE(value * 0.25 * price1 / 1000, 0)) AS cost
  FROM power_filled f LEFT JOIN prices p ON p.ts = date_trunc('hour', f.ts) GROUP BY ALL
),
missing AS (
  SELECT site_code, channel, q, q - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY site_code, channel ORDER BY q) AS run
  FROM quarters JOIN (SELECT DISTINCT site_code, channel FROM power) USING (site_code) ANTI JOIN known USING (site_code, channel, q)
)
SELECT site_code, channel, min(q) AS from_ts, max(q) AS to_ts, count(*) AS quarters, count(*) FILTER (WHERE read_q IS NULL) AS unread_quarters,
       COALESCE(sum(kwh), 0) AS filled_kwh, COALESCE(sum(cost), 0) AS filled_cost
FROM (SELECT m.*, r.q AS read_q, kwh, cost FROM missing m LEFT JOIN read_ r USING (site_code, q) LEFT JOIN filled USING (site_code, channel, q))
GROUP BY site_code, channel, run"""

DATA_CENTER_MINIMUM_HARDWARE_SQL = f"""WITH {OPERATIONS_CTE},
m AS (
  SELECT *, CASE WHEN hour(hour_start) BETWEEN 8 AND 17 THEN [50, 10, 5, 100, 50]
                 WHEN hour(hour_start) BETWEEN 18 AND 21 THEN [40, 8, 4, 80, 40] ELSE [30, 6, 3, 60, 30] END AS least
  FROM ops_latest
)
SELECT site_code, hour_start, least[1] AS servers, least[2] AS poe_switches, least[3] AS non_poe_switches,
       least[4] AS hdds, least[5] AS ssds, list_sum(least) AS total_units,
       CASE WHEN least(servers, poe_switches, non_poe_switches, hdds, ssds) >= 0
              AND servers + poe_switches + non_poe_switches + hdds + ssds IS NOT NULL THEN
         0.2111872146 * greatest(servers - least[1], 0) + 0.1748 * greatest(poe_switches - least[2], 0)
         + 0.035 * greatest(non_poe_switches - least[3], 0) + 0.000875 * greatest(hdds - least[4], 0)
         + 0.0007 * greatest(ssds - least[5], 0) END AS surplus_kwh
FROM m"""

PREDICT_SUBSYSTEM_LOAD_SQL = f"""WITH {SITE_HOURLY_CTE},{OPERATIONS_CTE},
parts(subsystem, fragment) AS (VALUES ('production', 'Production'), ('air_handling', 'Air Handling'),
                                      ('offices', 'Offices'), ('chiller', 'Chiller Group')),
loads AS (
  SELECT f.site_code, p.subsystem, date_trunc('hour', f.ts) AS ts, sum(COALESCE(f.value, 0) * 0.25) AS kwh
  FROM power_filled f JOIN parts p ON contains(split_part(f.channel, '_', 1), p.fragment) GROUP BY ALL
),
metered AS (
  SELECT h.site_code, s.subsystem, h.ts, COALESCE(l.kwh, 0) AS kwh
  FROM site_hours h JOIN (SELECT DISTINCT site_code, subsystem FROM loads) s USING (site_code)
  LEFT JOIN loads l ON l.site_code = h.site_code AND l.subsystem = s.subsystem AND l.ts = h.ts
),
factors AS (
  SELECT site_code, date_trunc('hour', ts) AS ts, avg(abs(value)) AS pf FROM cur
  WHERE NOT ({_JUNK}) AND {_MEASURE} = 'Power Factor' AND contains(split_part(channel, '_', 1), 'Chiller Group') GROUP BY ALL
),
hour_factor AS (
  SELECT h.site_code, h.ts, COALESCE(f.pf, avg(f.pf) OVER (PARTITION BY h.site_code)) AS pf
  FROM site_hours h LEFT JOIN factors f USING (site_code, ts)
),
entries AS (
  SELECT o.*, o.hour_start AS ts, w.heat_index - CASE WHEN o.set_point >= 0 THEN o.set_point END AS heat_index_minus_set_point,
         f.pf AS power_factor
  FROM ops_latest o LEFT JOIN sites s USING (site_code)
  LEFT JOIN weather_hourly w ON w.station_id = s.station_id AND w.ts = o.hour_start
  LEFT JOIN hour_factor f ON f.site_code = o.site_code AND f.ts = o.hour_start
),
in_force AS (
  SELECT e.site_code, e.ts, m.subsystem, m.model_id, m.intercept, m.features, m.coefficients
  FROM entries e JOIN load_models m ON m.site_code = e.site_code AND m.valid_from <= CAST(e.ts AS DATE)
  QUALIFY row_number() OVER (PARTITION BY e.site_code, e.ts, m.subsystem ORDER BY m.valid_from DESC, m.version DESC) = 1
),
figures AS (
  SELECT site_code, ts, name, CASE WHEN value >= 0 OR name = 'heat_index_minus_set_point' THEN value END AS value
  FROM (SELECT site_code, ts, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _MODEL_FEATURES)} FROM entries)
  UNPIVOT (value FOR name IN ({", ".join(_MODEL_FEATURES)}))
),
terms AS (SELECT * EXCLUDE (features, coefficients), unnest(features) AS name, unnest(coefficients) AS factor FROM in_force),
predicted AS (
  SELECT t.site_code, t.ts, t.subsystem,
         CASE WHEN count(*) = count(f.value) THEN any_value(t.intercept) + sum(t.factor * f.value) END AS value
  FROM terms t LEFT JOIN figures f USING (site_code, ts, name) GROUP BY ALL
)
SELECT e.site_code, p.subsystem, e.ts, i.model_id,
       CASE WHEN p.subsystem = 'chiller' THEN q.value / NULLIF(3 * e.power_factor, 0) ELSE q.value END AS predicted, m.kwh AS actual
FROM entries e CROSS JOIN parts p
LEFT JOIN in_force i ON i.site_code = e.site_code AND i.ts = e.ts AND i.subsystem = p.subsystem
LEFT JOIN predicted q ON q.site_code = e.site_code AND q.ts = e.ts AND q.subsystem = p.subsystem
LEFT JOIN metered m ON m.site_code = e.site_code AND m.ts = e.ts AND m.subsystem = p.subsystem"""

STREAM_PRICE_FILES_SQL = PREPARE_PRICE_ARCHIVE_SQL

STREAM_OPERATIONS_UPSERT_SQL = f"WITH {OPERATIONS_CTE}\nSELECT site_code, hour_start, entry_id, entries FROM ops_latest"

STREAM_SITE_HOURLY_ENERGY_SQL = f"""WITH {PARSED_READINGS_CTE},
p AS (
  SELECT *, date_trunc('hour', ts) AS hour,
         received_at > date_trunc('hour', ts) + INTERVAL 3 HOUR AS is_late
  FROM parsed
  WHERE ts IS NOT NULL AND NOT ({_JUNK}) AND {_MEASURE} = 'Active Power'
    AND split_part(channel, '_', 1) NOT LIKE '%General%'
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_code, channel, ts
                                              ORDER BY received_at DESC, reading_id DESC) AS rn
                 FROM p WHERE NOT is_late) WHERE rn = 1
),
u AS (SELECT site_code, hour AS ts, COALESCE(sum(value * 0.25), 0.0) AS kwh, count(*) AS slots FROM cur GROUP BY ALL),
l AS (SELECT site_code, hour AS ts, count(DISTINCT reading_id) AS late FROM p WHERE is_late GROUP BY ALL)
SELECT site_code, ts, COALESCE(kwh, 0.0) AS kwh, COALESCE(slots, 0) AS slots, COALESCE(late, 0) AS late
FROM u FULL JOIN l USING (site_code, ts)"""

STREAM_READING_QUALITY_SQL = f"""WITH {PARSED_READINGS_CTE},
s AS (
  SELECT *, CAST(received_at AS DATE) AS day,
         CASE WHEN ts IS NULL THEN 'bad_time' WHEN {_JUNK} THEN 'junk_channel'
              WHEN value IS NULL THEN 'no_value' ELSE 'ok' END AS status
  FROM parsed
),
ids AS (SELECT reading_id, any_value(site_code) AS site_code, min(day) AS day, any_value(status) AS status
        FROM s GROUP BY reading_id),
rows_ AS (SELECT site_code, day, count(*) AS rows, count(*) - count(DISTINCT reading_id) AS repeats FROM s GROUP BY ALL),
st AS (
  SELECT site_code, day, count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'bad_time') AS bad_time,
         count(*) FILTER (WHERE status = 'junk_channel') AS junk_channel,
         count(*) FILTER (WHERE status = 'no_value') AS no_value
  FROM ids GROUP BY ALL
)
SELECT site_code, day, rows, repeats, COALESCE(ok, 0) AS ok, COALESCE(bad_time, 0) AS bad_time,
       COALESCE(junk_channel, 0) AS junk_channel, COALESCE(no_value, 0) AS no_value
FROM rows_ LEFT JOIN st USING (site_code, day)"""


def reference_sql() -> dict[str, str]:
    """Every reference query, by the name of the job it checks."""
    return {name[: -len("_SQL")].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}


#: Key columns of each reference result (one row per key).
REFERENCE_KEYS: dict[str, tuple[str, ...]] = {
    "upsert_latest_readings": ("site_code", "channel", "ts"),
    "ingest_meter_readings": ("reading_id",),
    "parse_reading_times": ("site_code",),
    "site_date_extent": ("site_code",),
    "resample_hourly": ("site_code", "channel", "ts"),
    "interpolate_channel_gaps": ("site_code", "channel", "ts"),
    "fix_negative_values": ("site_code", "channel", "ts"),
    "impute_channel_median": ("site_code", "channel", "ts"),
    "iqr_outliers": ("site_code", "channel", "ts"),
    "winsorize_power_factor": ("site_code", "channel", "ts"),
    "clean_power_factor_columns": ("site_code", "channel", "ts"),
    "channel_units": ("channel",),
    "channels_by_unit_class": ("site_code", "channel"),
    "apparent_power": ("site_code", "meter", "ts"),
    "site_unit_totals": ("site_code", "ts", "unit"),
    "zone_consumption_totals": ("site_code", "zone", "ts"),
    "site_schema_presence": ("site_code", "channel"),
    "site_null_status": ("site_code", "channel"),
    "describe_channels": ("site_code", "channel"),
    "preview_sites": ("site_code", "rank"),
    "reading_latency_profile": ("site_code", "day"),
    "duplicate_delivery_report": ("site_code", "day"),
    "prepare_price_archive": ("ts",),
    "hourly_price_first": ("ts",),
    "hour_bands": ("ts",),
    "price_calendar_gaps": ("day",),
    "read_market_reports": ("ts",),
    "ingest_operations_log": ("site_code", "hour_start"),
    "null_counts": ("column_name",),
    "data_center_energy": ("site_code", "hour_start"),
    "ingest_weather_daily": ("station_id", "obs_date"),
    "prepare_weather_hourly": ("station_id", "ts"),
    "chiller_settings": ("station_id", "ts"),
    "indicator_catalog": ("indicator_id",),
    "read_indicator_values": ("indicator_id", "ts"),
    "model_store_current": ("site_code", "subsystem"),
    "prepare_site_hourly": ("site_code", "ts"),
    "hourly_calendar_features": ("site_code", "ts"),
    "actual_cost_ground_truth": ("site_code", "day"),
    "monthly_site_cost": ("site_code", "month"),
    "price_band_cost_profile": ("site_code", "month", "band"),
    "peak_demand_top_hours": ("site_code", "rank"),
    "log_difference_series": ("site_code", "ts"),
    "scale_by_max": ("site_code", "ts"),
    "meter_cost_breakdown": ("site_code", "month", "meter"),
    "contracted_power_use": ("site_code", "month"),
    "meter_outages": ("site_code", "channel", "from_ts"),
    "data_center_minimum_hardware": ("site_code", "hour_start"),
    "predict_subsystem_load": ("site_code", "subsystem", "ts"),
    "stream_price_files": ("ts",),
    "stream_operations_upsert": ("site_code", "hour_start"),
    "stream_site_hourly_energy": ("site_code", "ts"),
    "stream_reading_quality": ("site_code", "day"),
}
