"""Reference SQL for the grid jobs, written for DuckDB over the stored tables.

Each statement states what a job returns by brute force (no cell
bucketing, no array tricks), so comparing it with the Spark job checks the
Spark plan against an independent formulation.  DuckDB has no regular
expression look-around, so the file-name date uses explicit non-digit guards,
and the float32 temperature frames are decoded from their bit patterns.
"""

# File-name date: the first run of exactly eight digits with no digit on either side.
_NAME_DATE = (
    "try_strptime(regexp_extract(regexp_replace({p}, '^.*/', ''), "
    "'(^|[^0-9])([0-9]{{8}})([^0-9]|$)', 2), '%Y%m%d')::DATE"
)

SWATH_FILE_DATES_SQL = f"""
SELECT path, regexp_replace(path, '^.*/', '') AS name,
       {_NAME_DATE.format(p='path')} AS date, count(*) AS tiles
FROM swath_tiles GROUP BY path
"""

UNDATED_SWATH_FILES_SQL = f"""
SELECT path, name, date, tiles FROM ({SWATH_FILE_DATES_SQL}) WHERE date IS NULL
"""

SWATH_POINTS_SQL = f"""
SELECT path, date,
       round_even(lat * 1e4, 0) / 1e4 AS lat,
       round_even(lon * 1e4, 0) / 1e4 AS lon,
       round_even(v * 1e6, 0) / 1e6 AS soil_moisture
FROM (
  SELECT path, date, unnest(lats) AS lat, unnest(lons) AS lon, unnest("values")::DOUBLE AS v
  FROM (SELECT *, {_NAME_DATE.format(p='path')} AS date FROM swath_tiles
        WHERE variable = 'Geophysical_Data/sm_surface')
  WHERE date IS NOT NULL)
WHERE v <> -9999 AND NOT isnan(v) AND NOT isinf(v)
  AND lat BETWEEN 17.5 AND 23.0 AND lon BETWEEN 81.0 AND 87.5
"""

# Time-step date: base instant of the units plus the offset, truncated to the day.
_STEP_DATE = """CAST(
  CAST(regexp_extract(time_units, 'since\\s+(.*)$', 1) AS TIMESTAMP)
  + to_microseconds(CAST(floor(time * CASE lower(regexp_extract(time_units, '^\\s*([A-Za-z]+)', 1))
        WHEN 'days' THEN 86400e0 WHEN 'hours' THEN 3600e0
        WHEN 'minutes' THEN 60e0 WHEN 'seconds' THEN 1e0 END * 1e6) AS BIGINT))
  AS DATE)"""

RAIN_POINTS_SQL = f"""
SELECT path, date, round_even(lat * 1e4, 0) / 1e4 AS lat, round_even(lon * 1e4, 0) / 1e4 AS lon,
       v AS rainfall
FROM (
  SELECT path, date, lat_axis[k // len(lon_axis) + 1] AS lat, lon_axis[k % len(lon_axis) + 1] AS lon,
         "values"[k + 1]::DOUBLE AS v
  FROM (SELECT path, {_STEP_DATE} AS date, lat_axis, lon_axis, "values",
               unnest(range(len("values"))) AS k FROM rain_cubes))
WHERE NOT isnan(v) AND NOT isinf(v) AND lat BETWEEN 17.5 AND 23.0 AND lon BETWEEN 81.0 AND 87.5
"""


TEMP_POINTS_SQL = """
WITH files AS (
  SELECT path, hex(content) AS h, floor(length / 3844)::BIGINT AS frames,
         CAST(regexp_extract(regexp_replace(path, '^.*/', ''), '([0-9]{4})', 1) AS INT) AS year
  FROM temp_grids
  WHERE lower(path) LIKE '%.grd' AND regexp_matches(regexp_replace(path, '^.*/', ''), '[0-9]{4}')),
cells AS (
  SELECT path, year, f, c,
         ('0x' || substr(h, (f * 961 + c) * 8 + 7, 2) || substr(h, (f * 961 + c) * 8 + 5, 2)
               || substr(h, (f * 961 + c) * 8 + 3, 2) || substr(h, (f * 961 + c) * 8 + 1, 2))::BIGINT AS bits
  FROM (SELECT path, year, h, unnest(range(frames)) AS f FROM files), range(961) t(c)),
parts AS (
  SELECT path, year, f, c, bits >> 31 AS s, (bits >> 23) & 255 AS e, bits & 8388607 AS m FROM cells),
vals AS (
  SELECT path, make_date(year, 1, 1) + f::INT AS date, 7.5e0 + (c // 31) AS lat, 67.5e0 + (c % 31) AS lon,
         CASE WHEN e = 255 THEN NULL
              WHEN e = 0 THEN (1 - 2 * s) * m * pow(2e0, -149)
              ELSE (1 - 2 * s) * (1 + m / 8388608e0) * pow(2e0, e - 127) END AS temperature
  FROM parts)
SELECT path, date, lat, lon, temperature FROM vals
WHERE temperature BETWEEN -60 AND 60 AND lat BETWEEN 17.5 AND 23.0 AND lon BETWEEN 81.0 AND 87.5
"""

RAIN_SERIES_AT_POINT_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, path, {_STEP_DATE} AS date, lat_axis, lon_axis, "values"
           FROM rain_cubes),
la AS (SELECT rid, i, v FROM (
         SELECT rid, i, v, row_number() OVER (PARTITION BY rid ORDER BY abs(v - 30.0), v) AS rn
         FROM (SELECT rid, unnest(range(len(lat_axis))) AS i, unnest(lat_axis) AS v FROM c)) WHERE rn = 1),
lo AS (SELECT rid, i, v FROM (
         SELECT rid, i, v, row_number() OVER (PARTITION BY rid ORDER BY abs(v - 70.0), v) AS rn
         FROM (SELECT rid, unnest(range(len(lon_axis))) AS i, unnest(lon_axis) AS v FROM c)) WHERE rn = 1)
SELECT c.path, c.date, la.v AS cell_lat, lo.v AS cell_lon,
       CASE WHEN isnan(x) OR isinf(x) THEN NULL ELSE x END AS rainfall
FROM (SELECT c.*, c."values"[la.i * len(c.lon_axis) + lo.i + 1]::DOUBLE AS x
      FROM c JOIN la USING (rid) JOIN lo USING (rid)) c
JOIN la ON la.rid = c.rid JOIN lo ON lo.rid = c.rid
"""


def _nearest(base: str, other: str, col: str, tol: float) -> str:
    return f"""
SELECT date, lat, lon, {col} FROM (
  SELECT k.date, k.lat, k.lon, o.{col},
         row_number() OVER (PARTITION BY k.date, k.lat, k.lon
                            ORDER BY sqrt((k.lat - o.lat) ^ 2 + (k.lon - o.lon) ^ 2), o.lat, o.lon, o.{col}) AS rn
  FROM (SELECT DISTINCT date, lat, lon FROM {base}) k
  JOIN {other} o ON o.date = k.date AND abs(o.lat - k.lat) <= {tol} AND abs(o.lon - k.lon) <= {tol}
   AND sqrt((k.lat - o.lat) ^ 2 + (k.lon - o.lon) ^ 2) <= {tol})
WHERE rn = 1"""


MERGED_PANEL_SQL = f"""
WITH sp AS ({SWATH_POINTS_SQL}), rp AS ({RAIN_POINTS_SQL}), tp AS ({TEMP_POINTS_SQL}),
r AS ({_nearest('sp', 'rp', 'rainfall', 0.18)}),
t AS ({_nearest('sp', 'tp', 'temperature', 0.72)})
SELECT sp.date, sp.lat, sp.lon, sp.soil_moisture, r.rainfall, t.temperature
FROM sp LEFT JOIN r USING (date, lat, lon) LEFT JOIN t USING (date, lat, lon)
"""

MERGED_MATCH_RATE_SQL = f"""
WITH m AS ({MERGED_PANEL_SQL}),
d AS (SELECT date, count(*) AS total, count(rainfall) AS rainfall, count(temperature) AS temperature
      FROM m GROUP BY date
      UNION ALL
      SELECT NULL, count(*), count(rainfall), count(temperature) FROM m)
SELECT 'rainfall' AS variable, date, rainfall::BIGINT AS matched, total::BIGINT AS total FROM d
UNION ALL
SELECT 'temperature', date, temperature::BIGINT, total::BIGINT FROM d
"""

_VALID = "len(list_filter(\"values\", lambda v: NOT isnan(v) AND NOT isinf(v) AND v <> -9999))"

GRID_INVENTORY_SQL = f"""
SELECT 'swath' AS source, path, variable, count(*) AS rows, sum(len("values"))::BIGINT AS cells,
       sum({_VALID})::BIGINT AS valid,
       min(list_min(lons)) AS west, min(list_min(lats)) AS south,
       max(list_max(lons)) AS east, max(list_max(lats)) AS north,
       min({_NAME_DATE.format(p='path')}) AS first_date, max({_NAME_DATE.format(p='path')}) AS last_date,
       max(modified) AS modified
FROM swath_tiles GROUP BY path, variable
UNION ALL
SELECT 'rain', path, variable, count(*), sum(len("values"))::BIGINT, sum({_VALID})::BIGINT,
       min(list_min(lon_axis)), min(list_min(lat_axis)), max(list_max(lon_axis)), max(list_max(lat_axis)),
       min({_STEP_DATE}), max({_STEP_DATE}), max(modified)
FROM rain_cubes GROUP BY path, variable
"""

QUANTIZED_SWATH_RASTERS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (path, row0) * FROM swath_tiles
           WHERE variable = 'Geophysical_Data/sm_surface' AND {_NAME_DATE.format(p='path')} IS NOT NULL),
c AS (SELECT path, row0 + k // width AS row, k % width AS col, "values"[k + 1]::DOUBLE AS v,
             lats[k + 1] AS lat, lons[k + 1] AS lon
      FROM (SELECT *, unnest(range(len("values"))) AS k FROM t)),
c2 AS (SELECT *, NOT isnan(v) AND NOT isinf(v) AND v <> -9999 AS ok FROM c),
s AS (SELECT path, min(v) FILTER (WHERE ok) AS vmin, max(v) FILTER (WHERE ok) AS vmax,
             min(lon) AS x0, max(lat) AS y0 FROM c2 GROUP BY path)
SELECT path AS raster_id, row::INT AS row, col::INT AS col,
       CASE WHEN ok AND vmax > vmin THEN least(greatest(floor((v - vmin) / (vmax - vmin) * 255), 0), 255)
            ELSE 0 END::SMALLINT AS value,
       ok AS is_valid, x0, y0, 0.081e0 AS dx
FROM c2 JOIN s USING (path)
"""


def _first(parts, names):
    """The first of ``parts`` that bears the most preferred name present."""
    return "coalesce(" + ", ".join(f"list_filter({parts}, lambda p: p.name = '{n}')[1]" for n in names) + ")"


RAIN_FILE_POINTS_SQL = f"""
WITH parts AS (
  SELECT path,
         coalesce({_first('variables', ['RAINFALL'])}, list_filter(variables, lambda v:
           coalesce(v.name NOT IN ('lat', 'lon', 'latitude', 'longitude', 'time'), true))[1])."values" AS "values",
         {_first('coords', ['TIME', 'time', 'date', 'Date'])} AS t,
         {_first('coords', ['LATITUDE', 'latitude', 'LAT', 'Latitude', 'lat'])}."values" AS lat_axis,
         {_first('coords', ['LONGITUDE', 'longitude', 'LON', 'Longitude', 'lon'])}."values" AS lon_axis
  FROM rain_files WHERE lower(path) LIKE '%.nc'),
cells AS (
  SELECT *, unnest(range(len("values"))) AS k FROM parts
  WHERE len("values") = len(t."values") * len(lat_axis) * len(lon_axis)),
steps AS (
  SELECT path, t."values"[k // (len(lat_axis) * len(lon_axis)) + 1] AS "time", t.units AS time_units,
         lat_axis[k // len(lon_axis) % len(lat_axis) + 1] AS lat, lon_axis[k % len(lon_axis) + 1] AS lon,
         "values"[k + 1]::DOUBLE AS v
  FROM cells)
SELECT path, {_STEP_DATE} AS date, round_even(lat * 1e4, 0) / 1e4 AS lat, round_even(lon * 1e4, 0) / 1e4 AS lon,
       v AS rainfall
FROM steps
WHERE NOT isnan(v) AND NOT isinf(v) AND lat BETWEEN 17.5 AND 23.0 AND lon BETWEEN 81.0 AND 87.5
"""

MERGED_PANEL_BY_YEAR_SQL = f"SELECT year(date)::INT AS year, * FROM ({MERGED_PANEL_SQL})"
