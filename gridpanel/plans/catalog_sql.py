"""Reference SQL for the catalog jobs, written for DuckDB over the stored tables."""

_START = """CASE WHEN regexp_matches(time_start,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z$')
  THEN try_cast(replace(replace(time_start, 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

_ENTRIES = """SELECT page_id, generate_subscripts(feed.entry, 1) - 1 AS entry_pos, unnest(feed.entry) AS e
FROM catalog_pages"""

GRANULE_START_TIMES_SQL = f"""
SELECT page_id, entry_pos::INT AS entry_pos, e.title AS entry_title, e.time_start AS time_start,
       {_START.replace('time_start', 'e.time_start')} AS start
FROM ({_ENTRIES})
"""

CATALOG_LINKS_SQL = f"""
SELECT page_id, entry_pos::INT AS entry_pos, link_pos::INT AS link_pos, entry_title, time_start,
       l.href AS href, l.rel AS rel, l.title AS title, l.inherited AS inherited
FROM (SELECT page_id, entry_pos, e.title AS entry_title, e.time_start AS time_start,
             generate_subscripts(e.links, 1) - 1 AS link_pos, unnest(e.links) AS l
      FROM ({_ENTRIES}))
"""

DOWNLOAD_LINKS_SQL = f"""
WITH s AS (SELECT page_id, entry_pos, e.links AS links,
                  {_START.replace('time_start', 'e.time_start')} AS start FROM ({_ENTRIES})),
k AS (SELECT * FROM s WHERE start IS NOT NULL AND links IS NOT NULL
        AND epoch_us(start) % 86400000000 BETWEEN 21600000000 AND 32400000000),
l AS (SELECT page_id, entry_pos, start, generate_subscripts(links, 1) - 1 AS link_pos, unnest(links) AS l FROM k),
f AS (SELECT page_id, entry_pos, link_pos, start, l.href AS href,
             regexp_replace(l.href, '^.*/', '') AS name, l.rel AS rel, l.title AS title, l.inherited AS inherited
      FROM l),
p AS (SELECT * FROM f
      WHERE href IS NOT NULL AND NOT coalesce(inherited, false)
        AND (rel IS NULL OR contains(rel, 'data#'))
        AND (title IS NULL OR NOT contains(lower(title), 'opendap'))
        AND ends_with(name, '.h5')
        AND NOT (coalesce(contains(rel, 'metadata#'), false)
                 AND (ends_with(name, '.dmrpp') OR name = 's3credentials')))
SELECT name, href, page_id, entry_pos::INT AS entry_pos, link_pos::INT AS link_pos, start
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY page_id, entry_pos, link_pos) AS rn FROM p)
WHERE rn = 1
"""


def granule_search_sql(provider: str = "CLOUD_PROV") -> str:
    return f"""
SELECT name, provider, version, time_start, time_end, length FROM granules
WHERE short_name = 'SMX_L4_GPH' AND ltrim(version, '0') = '8' AND provider = '{provider}'
  AND time_start <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  AND coalesce(time_end, time_start) >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND contains(name, 'T073000')
"""


GRANULE_SEARCH_SQL = granule_search_sql()

FOOTPRINT_OVERLAP_SQL = """
SELECT name, provider, (west <= 87.5 AND east >= 81.0 AND south <= 23.0 AND north >= 17.5) AS overlaps
FROM granules
"""

PROVIDER_CHOICE_SQL = """
SELECT short_name, v AS version,
       CASE min(CASE provider WHEN 'CLOUD_PROV' THEN 1 WHEN 'ONPREM_PROV' THEN 2 END)
            WHEN 1 THEN 'CLOUD_PROV' WHEN 2 THEN 'ONPREM_PROV' END AS provider
FROM (SELECT *, CASE WHEN length(version) < 3 THEN lpad(version, 3, '0') ELSE version END AS v FROM granules)
GROUP BY short_name, v
"""

PENDING_DOWNLOADS_SQL = f"""
WITH c AS ({GRANULE_SEARCH_SQL})
SELECT c.name, c.length, max(l.length) AS local_length,
       CASE WHEN count(l.length) = 0 THEN 'absent' ELSE 'size_differs' END AS reason
FROM c LEFT JOIN local_files l ON l.name = c.name
GROUP BY c.name, c.length
HAVING count(*) FILTER (WHERE l.length = c.length) = 0
"""

# The product's provider is CLOUD_PROV in these tables; the statement checks it.
CATALOG_SYNC_SQL = f"""
WITH pc AS (SELECT provider FROM ({PROVIDER_CHOICE_SQL}) WHERE short_name = 'SMX_L4_GPH' AND version = '008'),
g AS (SELECT * FROM ({GRANULE_SEARCH_SQL}) WHERE provider = (SELECT provider FROM pc)),
o AS (SELECT g.* FROM g JOIN granules x USING (name, provider)
      WHERE x.west <= 87.5 AND x.east >= 81.0 AND x.south <= 23.0 AND x.north >= 17.5),
d AS ({DOWNLOAD_LINKS_SQL}),
k AS (SELECT o.name, d.href, o.length FROM o JOIN d USING (name)),
p AS ({PENDING_DOWNLOADS_SQL})
SELECT k.name, k.href, k.length,
       CASE WHEN k.name IN (SELECT name FROM p) THEN 'pending' ELSE 'present' END AS status
FROM k
"""

# Searched granules of the chosen provider whose footprint misses the region.
NOT_OVERLAPPING_GRANULES_SQL = f"""
WITH pc AS (SELECT provider FROM ({PROVIDER_CHOICE_SQL}) WHERE short_name = 'SMX_L4_GPH' AND version = '008'),
g AS (SELECT * FROM ({GRANULE_SEARCH_SQL}) WHERE provider = (SELECT provider FROM pc))
SELECT g.name, g.provider FROM g JOIN granules x USING (name, provider)
WHERE NOT (x.west <= 87.5 AND x.east >= 81.0 AND x.south <= 23.0 AND x.north >= 17.5)
"""
