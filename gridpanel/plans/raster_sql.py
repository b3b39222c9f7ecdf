"""Reference SQL for the raster and boundary jobs, written for DuckDB over the stored tables."""

_PIXELS = """
SELECT raster_id, (row0 + k // width)::INT AS row, (col0 + k % width)::INT AS col,
       geo.x0 + ((col0 + k % width) + 0.5) * geo.dx AS x,
       geo.y0 - ((row0 + k // width) + 0.5) * geo.dy AS y,
       "values"[k + 1] AS stored, nodata
FROM (SELECT *, unnest(range(len("values"))) AS k FROM rasters)
"""

RASTER_PIXELS_SQL = f"""
SELECT raster_id, row, col, x, y, CASE WHEN nodata IS NOT NULL AND stored = nodata THEN NULL ELSE stored END AS value
FROM ({_PIXELS})
"""

RASTER_WINDOW_SQL = f"""
SELECT raster_id, row, col, value FROM ({RASTER_PIXELS_SQL})
WHERE x BETWEEN 77.0 AND 89.5 AND y BETWEEN 15.5 AND 27.5
"""

RASTER_STATS_SQL = f"""
SELECT raster_id, count(*) AS total, count(value) AS valid, min(value) AS min, max(value) AS max,
       avg(value) AS mean, count(*) FILTER (WHERE stored = 0) AS zeros,
       count(*) FILTER (WHERE stored <> 0) AS nonzero, min(stored) FILTER (WHERE stored <> 0) AS min_nonzero
FROM (SELECT p.*, CASE WHEN nodata IS NOT NULL AND stored = nodata THEN NULL ELSE stored END AS value
      FROM ({_PIXELS}) p)
GROUP BY raster_id
"""

RASTER_DISTINCT_VALUES_SQL = f"""
SELECT raster_id, rank::INT AS rank, value FROM (
  SELECT raster_id, value, row_number() OVER (PARTITION BY raster_id ORDER BY value) AS rank
  FROM (SELECT DISTINCT raster_id, stored AS value FROM ({_PIXELS}) WHERE stored <> 0))
WHERE rank <= 20
"""

ZONE_PROFILE_SQL = """
WITH r AS (SELECT zone_id, unnest(rings) AS ring FROM zones WHERE rings IS NOT NULL),
rv AS (SELECT zone_id, ring,
              len(ring) >= 4 AND ring[1].x = ring[len(ring)].x AND ring[1].y = ring[len(ring)].y
              AND list_sum([ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y
                            FOR i IN range(1, len(ring))]) <> 0 AS ok
       FROM r),
z AS (SELECT zone_id, bool_and(ok) AS ok FROM rv GROUP BY zone_id),
v AS (SELECT unnest(ring) AS p FROM r)
SELECT (SELECT count(*) FROM zones) AS features,
       (SELECT count(*) FROM zones WHERE rings IS NOT NULL) AS with_geometry,
       (SELECT count(*) FROM zones WHERE epsg IS NULL) AS missing_epsg,
       (SELECT count(*) FROM z WHERE ok) AS valid,
       (SELECT count(*) FROM zones WHERE rings IS NOT NULL) - (SELECT count(*) FROM z WHERE ok) AS invalid,
       (SELECT min(p.x) FROM v) AS min_x, (SELECT min(p.y) FROM v) AS min_y,
       (SELECT max(p.x) FROM v) AS max_x, (SELECT max(p.y) FROM v) AS max_y
"""

RASTERS_WITHOUT_CRS_SQL = """
SELECT DISTINCT raster_id FROM rasters WHERE geo.epsg IS NULL
"""
