"""Reference SQL for the panel jobs, written for DuckDB over the stored tables.

Every statement starts from the same clean panel (``PANEL_SQL``) and states
its result with plain window functions and aggregates.
"""

def _clean(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) OR {c} = -9999 THEN NULL ELSE {c} END"


SHEET_PANEL_SQL = f"""
SELECT date, latitude AS lat, longitude AS lon, {_clean('smm')} AS soil_moisture,
       {_clean('rainfall_mm')} AS rainfall, {_clean('temperature')} AS temperature
FROM panel_sheets
"""

_P = f"WITH p AS ({SHEET_PANEL_SQL})"

PANEL_PROFILE_SQL = f"""{_P}
SELECT count(*) AS rows, min(date) AS min_date, max(date) AS max_date, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon, count(DISTINCT date) AS dates,
       count(DISTINCT year(date)) AS years, count(DISTINCT (lat, lon)) AS locations
FROM p
"""

ROWS_PER_YEAR_SQL = f"""{_P}
SELECT year(date)::INT AS year, count(*) AS rows FROM p GROUP BY 1
"""

COLUMN_COMPLETENESS_SQL = f"""{_P},
c AS (SELECT count(*) AS n, count(date) AS date, count(lat) AS lat, count(lon) AS lon,
             count(soil_moisture) AS soil_moisture, count(rainfall) AS rainfall, count(temperature) AS temperature
      FROM p)
SELECT "column", (n - present)::BIGINT AS nulls,
       CASE WHEN n > 0 THEN 100.0 * present / n END AS fill_pct
FROM (UNPIVOT c ON date, lat, lon, soil_moisture, rainfall, temperature INTO NAME "column" VALUE present)
"""

MATCH_RATE_SQL = f"""{_P},
d AS (SELECT date, count(*) AS total, count(rainfall) AS r, count(temperature) AS t FROM p GROUP BY date
      UNION ALL SELECT NULL, count(*), count(rainfall), count(temperature) FROM p)
SELECT 'rainfall' AS variable, date, r::BIGINT AS matched, total::BIGINT AS total FROM d
UNION ALL SELECT 'temperature', date, t::BIGINT, total::BIGINT FROM d
"""

MISSING_DATES_SQL = f"""{_P},
loc AS (SELECT DISTINCT lat, lon FROM p),
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
gap AS (SELECT loc.lat, loc.lon, cal.date FROM loc, cal
        WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.lat = loc.lat AND p.lon = loc.lon AND p.date = cal.date))
SELECT lat, lon, list(date ORDER BY date) AS missing, count(*)::INT AS n_missing FROM gap GROUP BY lat, lon
"""

LONGEST_DAILY_RUN_SQL = f"""{_P},
s AS (SELECT lat, lon, date,
             CASE WHEN date - lag(date) OVER w = 1 THEN 0 ELSE 1 END AS brk
      FROM p WINDOW w AS (PARTITION BY lat, lon ORDER BY date)),
r AS (SELECT lat, lon, sum(brk) OVER (PARTITION BY lat, lon ORDER BY date, brk DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
l AS (SELECT lat, lon, run, count(*) AS len FROM r GROUP BY ALL)
SELECT lat, lon, sum(len)::BIGINT AS rows, max(len)::INT AS longest_run, max(len) < 5 AS too_short
FROM l GROUP BY lat, lon
"""

GRID_DRIFT_SQL = f"""{_P},
s AS (SELECT DISTINCT year(date)::INT AS year, lat, lon FROM p),
f AS (SELECT lat, lon FROM s WHERE year = (SELECT min(year) FROM s)),
y AS (SELECT DISTINCT year FROM s)
SELECT y.year,
       (SELECT count(*) FROM s WHERE s.year = y.year) AS points,
       (SELECT count(*) FROM (SELECT lat, lon FROM s WHERE s.year = y.year
                              EXCEPT SELECT lat, lon FROM f))
     + (SELECT count(*) FROM (SELECT lat, lon FROM f
                              EXCEPT SELECT lat, lon FROM s WHERE s.year = y.year)) AS differing
FROM y
"""

CALENDAR_FEATURES_SQL = f"""{_P}
SELECT date, lat, lon, printf('%.4f', lat) || '_' || printf('%.4f', lon) AS location,
       year(date)::INT AS year, month(date)::INT AS month, dayofyear(date)::INT AS doy,
       sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
FROM p
"""

_W = "WINDOW w AS (PARTITION BY lat, lon ORDER BY date, soil_moisture NULLS FIRST, rainfall NULLS FIRST, temperature NULLS FIRST)"


def _strict_sum(c: str, k: int) -> str:
    return (f"CASE WHEN count({c}) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) = {k} "
            f"THEN sum({c}) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) END")


MOISTURE_LAGS_SQL = f"""{_P}
SELECT date, lat, lon, soil_moisture,
       lag(soil_moisture, 1) OVER w AS sm_lag_1, lag(soil_moisture, 2) OVER w AS sm_lag_2,
       lag(soil_moisture, 3) OVER w AS sm_lag_3, lag(soil_moisture, 4) OVER w AS sm_lag_4
FROM p {_W}
"""

RAIN_SUMS_STRICT_SQL = f"""{_P}
SELECT date, lat, lon, {', '.join(f"{_strict_sum('rainfall', k)} AS rain_sum_{k}" for k in range(1, 5))}
FROM p {_W}
"""

RAIN_SUM_FILLED_SQL = f"""{_P}
SELECT date, lat, lon,
       coalesce(sum(rainfall) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS rain_sum_4_filled
FROM p {_W}
"""

TEMP_MEANS_SQL = f"""{_P}
SELECT date, lat, lon, {', '.join(f"{_strict_sum('temperature', k)} / {k} AS temp_mean_{k}" for k in range(1, 5))}
FROM p {_W}
"""

MOISTURE_LEAD_SQL = f"""{_P}
SELECT * FROM (SELECT date, lat, lon, soil_moisture, rainfall, temperature,
                      lead(soil_moisture, 3) OVER w AS sm_lead_3 FROM p {_W})
WHERE sm_lead_3 IS NOT NULL
"""

WIDE_TRAINING_TABLE_SQL = f"""{_P},
f AS (SELECT date, lat, lon,
             lag(soil_moisture, 1) OVER w AS sm_lag_1, lag(soil_moisture, 2) OVER w AS sm_lag_2,
             lag(soil_moisture, 3) OVER w AS sm_lag_3, lag(soil_moisture, 4) OVER w AS sm_lag_4,
             {', '.join(f"{_strict_sum('rainfall', k)} AS rain_sum_{k}" for k in range(1, 5))},
             {', '.join(f"{_strict_sum('temperature', k)} / {k} AS temp_mean_{k}" for k in range(1, 5))},
             sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
             soil_moisture AS label
      FROM p {_W})
SELECT * FROM f
WHERE sm_lag_1 IS NOT NULL AND sm_lag_2 IS NOT NULL AND sm_lag_3 IS NOT NULL AND sm_lag_4 IS NOT NULL
  AND rain_sum_1 IS NOT NULL AND rain_sum_2 IS NOT NULL AND rain_sum_3 IS NOT NULL AND rain_sum_4 IS NOT NULL
  AND temp_mean_1 IS NOT NULL AND temp_mean_2 IS NOT NULL AND temp_mean_3 IS NOT NULL AND temp_mean_4 IS NOT NULL
  AND label IS NOT NULL
"""

COMPACT_TRAINING_TABLE_SQL = f"""{_P},
f AS (SELECT date, lat, lon, lag(soil_moisture, 4) OVER w AS sm_lag_4,
             coalesce(sum(rainfall) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS rain_sum_4_filled,
             {_strict_sum('temperature', 4)} / 4 AS temp_mean_4, soil_moisture AS label
      FROM p {_W})
SELECT * FROM f WHERE sm_lag_4 IS NOT NULL AND temp_mean_4 IS NOT NULL AND label IS NOT NULL
"""

HORIZON_TRAINING_TABLE_SQL = f"""
SELECT date, lat, lon, rainfall, temperature, soil_moisture, sm_lead_3 AS label
FROM ({MOISTURE_LEAD_SQL})
WHERE rainfall IS NOT NULL AND temperature IS NOT NULL AND soil_moisture IS NOT NULL
"""

DATE_HOLDOUT_SPLIT_SQL = f"""
SELECT date, lat, lon, label, CASE WHEN date <= DATE '2025-01-01' THEN 'train' ELSE 'test' END AS role
FROM ({WIDE_TRAINING_TABLE_SQL})
"""

POSITION_SPLIT_SQL = f"""
SELECT pos, date, lat, lon, label, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS role
FROM (SELECT *, row_number() OVER (ORDER BY lat, lon, date, rainfall, temperature, soil_moisture, label) AS pos,
             count(*) OVER () AS n
      FROM ({HORIZON_TRAINING_TABLE_SQL}))
"""

PANEL_EXPORT_SQL = f"""{_P}
SELECT year(date)::INT AS year, date, lat, lon, soil_moisture, rainfall, temperature FROM p
"""

MOISTURE_ANOMALIES_SQL = f"""{_P},
m AS (SELECT lat, lon, date_trunc('month', date)::DATE AS month, count(*) AS n, avg(soil_moisture) AS moisture
      FROM p WHERE soil_moisture IS NOT NULL GROUP BY ALL),
s AS (SELECT *, count(*) OVER w AS years, avg(moisture) OVER w AS normal, stddev_pop(moisture) OVER w AS spread
      FROM m WINDOW w AS (PARTITION BY lat, lon, month(month)))
SELECT lat, lon, month, n, moisture, years::INT AS years, normal,
       CASE WHEN spread >= 1e-9 THEN (moisture - normal) / spread END AS z
FROM s
"""


def _line(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {c}_d2 - {c}_d1 <= 8 "
            f"THEN {c}_v1 + ({c}_v2 - {c}_v1) * (date - {c}_d1) / ({c}_d2 - {c}_d1) END")


def _nearest(c: str) -> str:
    day = f"CASE WHEN {c} IS NOT NULL THEN date END"
    return (f"last_value({day} IGNORE NULLS) OVER before AS {c}_d1, last_value({c} IGNORE NULLS) OVER before AS {c}_v1, "
            f"first_value({day} IGNORE NULLS) OVER after AS {c}_d2, first_value({c} IGNORE NULLS) OVER after AS {c}_v2")


REGULAR_DAILY_SERIES_SQL = f"""
WITH p AS ({SHEET_PANEL_SQL.replace('panel_sheets', 'panel_skewed')}),
d AS (SELECT lat, lon, date, count(*) AS n_rows, avg(soil_moisture) AS soil_moisture, avg(rainfall) AS rainfall,
             avg(temperature) AS temperature
      FROM (SELECT DISTINCT * FROM p WHERE date IS NOT NULL) GROUP BY lat, lon, date),
days AS (SELECT lat, lon, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM d GROUP BY lat, lon),
s AS (SELECT days.*, coalesce(n_rows, 0) AS n_rows, soil_moisture, rainfall, temperature
      FROM days LEFT JOIN d ON days.date = d.date AND days.lat IS NOT DISTINCT FROM d.lat
                           AND days.lon IS NOT DISTINCT FROM d.lon),
w AS (SELECT *, {_nearest('soil_moisture')}, {_nearest('temperature')} FROM s
      WINDOW before AS (PARTITION BY lat, lon ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             after AS (PARTITION BY lat, lon ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT lat, lon, date, n_rows, {_line('soil_moisture')} AS soil_moisture, rainfall, {_line('temperature')} AS temperature,
       soil_moisture IS NULL AND {_line('soil_moisture')} IS NOT NULL AS filled
FROM w
"""

ANTECEDENT_RAIN_INDEX_SQL = f"""
WITH r AS ({REGULAR_DAILY_SERIES_SQL})
SELECT a.lat, a.lon, a.date, sum(coalesce(b.rainfall, 0) * pow(0.85, a.date - b.date)) AS rain_index
FROM r a JOIN r b ON a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon AND b.date <= a.date
GROUP BY ALL
"""
