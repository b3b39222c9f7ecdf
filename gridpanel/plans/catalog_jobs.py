"""Jobs over the stored catalog: link tables, granule selection and the download manifest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.operators import catalog
from gridpanel.session import shared_dir
from gridpanel.sources.sinks import new_version_dir
from gridpanel.sources.tables import read_table

PRODUCT = "SMX_L4_GPH"
VERSION = "008"


def catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_links(read_table(spark, data_dir, "catalog_pages"))


def granule_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.granule_start_times(read_table(spark, data_dir, "catalog_pages"))


def download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.download_links(read_table(spark, data_dir, "catalog_pages"))


def granule_search(spark: SparkSession, data_dir: str, provider: str = "CLOUD_PROV") -> DataFrame:
    return catalog.search_granules(read_table(spark, data_dir, "granules"), PRODUCT, VERSION, provider)


def footprint_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.footprint_overlap(read_table(spark, data_dir, "granules"))


def provider_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.provider_choice(read_table(spark, data_dir, "granules"))


def pending_downloads(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    return catalog.pending_downloads(granule_search(spark, data_dir),
                                     read_table(spark, data_dir, "local_files"), force)


class NoProviderError(LookupError):
    """No listed provider holds the requested product and version."""


def chosen_provider(spark: SparkSession, data_dir: str, short_name: str = PRODUCT,
                    version: str = VERSION) -> str:
    """The provider to use for one product; raises ``NoProviderError`` when none holds it."""
    choice = provider_choice(spark, data_dir).filter(
        (F.col("short_name") == short_name) & (F.col("version") == version.rjust(3, "0")))
    row = choice.select("provider").head(1)
    if not row or row[0]["provider"] is None:
        raise NoProviderError(f"no listed provider holds {short_name} version {version}")
    return row[0]["provider"]


def catalog_sync_tables(spark: SparkSession, data_dir: str, short_name: str = PRODUCT,
                        version: str = VERSION, force: bool = False) -> dict[str, DataFrame]:
    """The whole selection: kept granules with status, and the granules skipped as non-overlapping."""
    provider = chosen_provider(spark, data_dir, short_name, version)
    granules = read_table(spark, data_dir, "granules")
    found = catalog.search_granules(granules, short_name, version, provider)
    overlap = catalog.footprint_overlap(granules).filter(F.col("provider") == provider)
    marked = found.join(overlap, ["name", "provider"])
    skipped = marked.filter(~F.col("overlaps")).select("name", "provider")
    kept = marked.filter(F.col("overlaps"))
    links = catalog.download_links(read_table(spark, data_dir, "catalog_pages")).select("name", "href")
    with_link = kept.join(links, "name")
    pending = catalog.pending_downloads(with_link, read_table(spark, data_dir, "local_files"), force)
    status = (with_link.join(pending.select("name", F.lit(True).alias("__pending")), "name", "left")
              .select("name", "href", "length",
                      F.when(F.col("__pending"), F.lit("pending")).otherwise(F.lit("present"))
                      .alias("status")))
    return {"granules": status, "not_overlapping": skipped}


def catalog_sync(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Choose provider, search, keep overlapping granules, pick links and mark what must be fetched.

    The manifest of pending files and the list of granules outside the region
    are written under ``out_base``, or to a new folder on shared storage.
    """
    write_download_manifest(spark, data_dir, out_base or shared_dir(spark, "catalog_sync"))
    return catalog_sync_tables(spark, data_dir)["granules"]


def write_download_manifest(spark: SparkSession, data_dir: str, out_base: str) -> dict[str, str]:
    """Write the pending-file manifest (name, href, length) and the non-overlapping list.

    Each call writes a new version folder under ``out_base``.
    """
    tables = catalog_sync_tables(spark, data_dir)
    out = new_version_dir(out_base)
    manifest = os.path.join(out, "pending")
    (tables["granules"].filter(F.col("status") == "pending").select("name", "href", "length")
     .write.mode("errorifexists").option("header", True).csv(manifest))
    skipped = os.path.join(out, "not_overlapping")
    tables["not_overlapping"].write.mode("errorifexists").option("header", True).csv(skipped)
    return {"pending": manifest, "not_overlapping": skipped}


def not_overlapping_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granules the search found whose footprint misses the study region (skipped and reported)."""
    return catalog_sync_tables(spark, data_dir)["not_overlapping"]
