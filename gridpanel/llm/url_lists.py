"""URL filters with dated lists.

A block list changes over time, and a page must be judged by the list as it
was when the page was fetched.  Dated entries (a domain is listed, later
delisted) become validity intervals, and an as-of join evaluates every capture
against the entries active at its fetch time.  An entry for a domain covers
its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org`` gives ``a.b.org``, ``b.org`` and ``org``."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda at: F.array_join(F.slice(parts, at, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals ``(domain, category, valid_from, valid_to)``.

    ``entries`` has ``domain``, ``category``, ``dated`` and ``listed``: from
    ``dated`` on the domain is in the category, or no longer if ``listed`` is
    false.  ``valid_to`` is exclusive and null while the entry stands.  Of
    entries for one domain, category and time, a delisting wins.  Entries that
    repeat the current state change nothing.  Rows with a null in any of these
    columns are ignored.
    """
    states = (entries.where("domain is not null and category is not null and dated is not null and listed is not null")
              .groupBy(F.lower("domain").alias("domain"), "category", "dated").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("domain", "category").orderBy("dated")
    changes = (states.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed <> before")
               .withColumn("valid_to", F.lead("dated").over(history)))
    return changes.where("listed").select("domain", "category", F.col("dated").alias("valid_from"), "valid_to")


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``page_id``, ``url``, ``fetched_at``) with the list as of their fetch time.

    Returns one row for each capture: ``page_id``, ``host``, ``fetched_at``,
    ``blocked``, the sorted ``categories`` that apply, and the ``matches``
    (domain and category) behind them.  Captures without a host or fetch time
    match nothing.  Captures that repeat are returned as often.

    The history of a domain is gathered into one short array, so each
    distinct host meets each of its parent domains once, whatever the number
    of its captures.  Captures then meet their host's history spread over a
    fixed number of salts, so a host with a third of all captures is split.
    """
    interval = F.struct("domain", "category", "valid_from", "valid_to")
    history = validity_intervals(entries).groupBy("domain").agg(F.collect_list(interval).alias("history"))
    seen = captures.select("page_id", host_of(F.col("url")).alias("host"), F.col("fetched_at"))
    hosts = (seen.where("host is not null").select("host").distinct()
             .select("host", F.explode(parent_domains(F.col("host"))).alias("domain"))
             .join(history, "domain").groupBy("host").agg(F.flatten(F.collect_list("history")).alias("history")))
    salts = 32
    spread = hosts.select("host", "history", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    salted = seen.withColumn("salt", F.pmod(F.xxhash64("page_id", "fetched_at"), F.lit(salts)).cast("int"))
    active = F.filter(F.coalesce("history", F.array().cast("array<struct<domain:string,category:string,valid_from:timestamp,valid_to:timestamp>>")),
                      lambda x: (x["valid_from"] <= F.col("fetched_at"))
                      & (x["valid_to"].isNull() | (F.col("fetched_at") < x["valid_to"])))
    return (salted.join(spread, ["host", "salt"], "left").withColumn("active", active)
            .select("page_id", "host", "fetched_at", (F.size("active") > 0).alias("blocked"),
                    F.array_sort(F.array_distinct(F.transform("active", lambda x: x["category"]))).alias("categories"),
                    F.array_sort(F.transform("active", lambda x: F.concat_ws(" ", x["domain"], x["category"]))).alias("matches")))
