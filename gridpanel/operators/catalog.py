"""Granule catalog: stored search pages, the granule index and the local listing.

The search service's selection rules become table filters: product,
version, provider, time range and name patterns on the granule index; clock
window and link rules on the stored pages; a footprint test against the
study region; and a manifest comparison against the files already on disk.
All are native column expressions; the only driver-side values are the
handful of parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.functions.dates import base_name, clock_micros, granule_start_time, micros_of_day
from gridpanel.functions.geometry import STUDY_BOX, Box

PROVIDERS = ("CLOUD_PROV", "ONPREM_PROV")


def catalog_entries(pages: DataFrame) -> DataFrame:
    """One row per entry of every page: page_id, entry_pos, entry_title, time_start, links."""
    return pages.select(
        "page_id", F.posexplode("feed.entry").alias("entry_pos", "e")
    ).select("page_id", F.col("entry_pos").cast("int"),
             F.col("e.title").alias("entry_title"), F.col("e.time_start").alias("time_start"),
             F.col("e.links").alias("links"))


def granule_start_times(pages: DataFrame) -> DataFrame:
    """Each entry with its parsed UTC start time (NULL when malformed)."""
    return catalog_entries(pages).select(
        "page_id", "entry_pos", "entry_title", "time_start",
        granule_start_time("time_start").alias("start"))


def catalog_links(pages: DataFrame) -> DataFrame:
    """One row per link of every entry, with its 0-based entry and link positions."""
    entries = catalog_entries(pages)
    return entries.select(
        "page_id", "entry_pos", "entry_title", "time_start",
        F.posexplode("links").alias("link_pos", "l")
    ).select("page_id", "entry_pos", F.col("link_pos").cast("int"), "entry_title", "time_start",
             F.col("l.href").alias("href"), F.col("l.rel").alias("rel"),
             F.col("l.title").alias("title"), F.col("l.inherited").alias("inherited"))


def in_clock_window(ts: Column | str, start: str | None = "06:00:00",
                    end: str | None = "09:00:00") -> Column:
    """UTC time of day within [start, end], both ends kept; no wrap past midnight.

    Without both ends every non-NULL time passes.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if start is None or end is None:
        return ts.isNotNull()
    return micros_of_day(ts).between(clock_micros(start), clock_micros(end))


def is_data_link(extension: str = ".h5") -> Column:
    """The link rules for a downloadable data file (columns href, rel, title, inherited)."""
    href, rel, title = F.col("href"), F.col("rel"), F.col("title")
    name = base_name(href)
    metadata = F.coalesce(rel.contains("metadata#"), F.lit(False))
    return (href.isNotNull()
            & ~F.coalesce(F.col("inherited"), F.lit(False))
            & (rel.isNull() | rel.contains("data#"))
            & (title.isNull() | ~F.lower(title).contains("opendap"))
            & name.endswith(extension)
            & ~(metadata & (name.endswith(".dmrpp") | (name == F.lit("s3credentials")))))


def download_links(pages: DataFrame, window_start: str | None = "06:00:00",
                   window_end: str | None = "09:00:00", extension: str = ".h5") -> DataFrame:
    """The first passing data link per file name, across all pages.

    First means least (page_id, entry_pos, link_pos).  The choice is an
    aggregation (``min_by``), so each task keeps one candidate per name
    before the shuffle.
    """
    entries = (catalog_entries(pages)
               .withColumn("start", granule_start_time("time_start"))
               .filter(in_clock_window("start", window_start, window_end) & F.col("links").isNotNull()))
    links = entries.select(
        "page_id", "entry_pos", "start", F.posexplode("links").alias("link_pos", "l")
    ).select("page_id", "entry_pos", F.col("link_pos").cast("int"), "start",
             F.col("l.href").alias("href"), F.col("l.rel").alias("rel"),
             F.col("l.title").alias("title"), F.col("l.inherited").alias("inherited"))
    passing = links.filter(is_data_link(extension)).withColumn("name", base_name("href"))
    first = passing.groupBy("name").agg(F.min_by(
        F.struct("href", "page_id", "entry_pos", "link_pos", "start"),
        F.struct("page_id", "entry_pos", "link_pos")).alias("f"))
    return first.select("name", "f.href", "f.page_id", "f.entry_pos", "f.link_pos", "f.start")


def _strip_zeros(c: Column) -> Column:
    return F.regexp_replace(c, "^0+", "")


def pad_version(c: Column | str) -> Column:
    """Version left-padded with '0' to three characters ('8' -> '008')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) < 3, F.lpad(c, 3, "0")).otherwise(c)


def search_granules(granules: DataFrame, short_name: str = "SMX_L4_GPH", version: str = "008",
                    provider: str = "CLOUD_PROV",
                    time_start: str = "2020-01-01T00:00:00Z", time_end: str = "2025-12-31T23:59:59Z",
                    name_patterns: str | None = "T073000") -> DataFrame:
    """Granules of a product, version and provider whose time span meets the range and whose name matches.

    Versions compare without leading zeros ('008' = '08' = '8').  A granule
    without an end time counts as an instant at its start.  Name patterns are
    comma-separated substrings, case-sensitive; any may match.
    """
    if len(version) > 3:
        raise ValueError(f"version must have at most 3 characters: {version!r}")
    lo = F.to_timestamp(F.lit(time_start))
    hi = F.to_timestamp(F.lit(time_end))
    end = F.coalesce(F.col("time_end"), F.col("time_start"))
    cond = ((F.col("short_name") == short_name)
            & (_strip_zeros(F.col("version")) == _strip_zeros(F.lit(version)))
            & (F.col("provider") == provider)
            & (F.col("time_start") <= hi) & (end >= lo))
    patterns = [p.strip() for p in (name_patterns or "").split(",") if p.strip()]
    if patterns:
        any_match = F.lit(False)
        for p in patterns:
            any_match = any_match | F.col("name").contains(p)
        cond = cond & any_match
    return granules.filter(cond).select("name", "provider", "version", "time_start", "time_end", "length")


def box_meets_box(box: Box) -> Column:
    """Footprint [west, east] x [south, north] shares a point with ``box`` (edges touching count)."""
    return box.meets("west", "south", "east", "north")


def footprint_overlap(granules: DataFrame, box: Box = STUDY_BOX, region=None) -> DataFrame:
    """Every granule with ``overlaps``: whether its footprint meets the region.

    ``region`` (a polygon ring table, see ``gridpanel.operators.polygons``)
    takes priority over the box when given.
    """
    if region is not None:
        from gridpanel.operators.polygons import boxes_meeting_region
        marked = boxes_meeting_region(granules.select("name", "provider", "west", "south", "east", "north"),
                                      region, ["name", "provider"])
        return marked.select("name", "provider", "overlaps")
    return granules.select("name", "provider", box_meets_box(box).alias("overlaps"))


def provider_choice(granules: DataFrame, providers=PROVIDERS) -> DataFrame:
    """Per product and padded version, the first listed provider holding it (NULL if none).

    The preference list is a parameter of a few entries; its rank is a
    literal expression, so no join is needed.
    """
    rank = F.lit(None).cast("int")
    for i, p in reversed(list(enumerate(providers))):
        rank = F.when(F.col("provider") == p, F.lit(i + 1)).otherwise(rank)
    ranked = granules.select("short_name", pad_version("version").alias("version"), rank.alias("rank"))
    best = ranked.groupBy("short_name", "version").agg(F.min("rank").alias("rank"))
    names = F.array(*[F.lit(p) for p in providers])
    return best.select("short_name", "version", F.get(names, F.col("rank") - 1).alias("provider"))


def pending_downloads(candidates: DataFrame, local_files: DataFrame, force: bool = False) -> DataFrame:
    """Candidates still to fetch: absent locally, or present only with another size.

    Local rows are reduced to one row per name (greatest length, and whether
    any copy has the catalog size) before the join.
    """
    cands = candidates.select("name", "length")
    local = local_files.select("name", F.col("length").alias("local_len"))
    joined = cands.join(local, "name", "left")
    per_name = joined.groupBy("name", "length").agg(
        F.max("local_len").alias("local_length"),
        F.count("local_len").alias("copies"),
        F.max(F.when(F.col("local_len") == F.col("length"), F.lit(1))).alias("same_size"))
    if force:
        reason = F.lit("forced")
        keep = F.lit(True)
    else:
        reason = F.when(F.col("copies") == 0, F.lit("absent")).otherwise(F.lit("size_differs"))
        keep = F.col("same_size").isNull()
    return per_name.filter(keep).select("name", "length", "local_length", reason.alias("reason"))
