"""Continuous ingest of swath tiles into the moisture point table.

New tile files landing in the archive folder are read as a stream and
turned into points by the same stateless transformation as the batch job
(``sources.swath.swath_points``): a filter on variable and file-name date,
an explode of the tile arrays, and per-cell masks.  Because nothing is
aggregated there is no state and no watermark, so tiles that arrive months
after their date are processed like any other and never dropped.

The point table is a Parquet file sink partitioned by year.  Spark's file
sink commits each micro-batch in its metadata log together with the source
offsets in the checkpoint, so a stop and restart at any moment resumes where
it stopped: no point is lost and none is written twice.  Undated files are
written by a second query to their own table for quarantine.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpanel.functions.dates import base_name, date_from_filename
from gridpanel.sources.swath import SURFACE, swath_points

#: Spark skips files older than this against the newest one seen; archives are younger, so no late file is skipped.
FILE_AGE = "36500d"

POINTS = "path string, date date, lat double, lon double, soil_moisture double"


@dataclass(frozen=True)
class StreamLayout:
    """Where a stream keeps its output and its progress."""

    points: str
    undated: str
    checkpoints: str

    @classmethod
    def under(cls, base: str) -> "StreamLayout":
        return cls(os.path.join(base, "points"), os.path.join(base, "undated_files"),
                   os.path.join(base, "checkpoints"))


def start_swath_stream(spark: SparkSession, source: str, layout: StreamLayout,
                       variable: str = SURFACE, files_per_batch: int | None = None,
                       available_now: bool = True, schema=None) -> list[StreamingQuery]:
    """Start the point and quarantine queries over the tile files under ``source``.

    ``source`` is a folder (or glob) of Parquet tile files.  With
    ``available_now`` the queries process everything present and stop;
    otherwise they keep running and pick up new files as they land.
    """
    reader = (spark.readStream.schema(schema or spark.read.parquet(source).schema)
              .option("maxFileAge", FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    tiles = reader.parquet(source)
    points = swath_points(tiles, variable).withColumn("year", F.year("date"))
    undated = tiles.filter(date_from_filename("path").isNull()).select(
        "path", base_name("path").alias("name"))

    def sink(df: DataFrame, path: str, name: str, partition: list[str]) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("compression", "zstd")
                  .option("checkpointLocation", os.path.join(layout.checkpoints, name)))
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    return [sink(points, layout.points, "points", ["year"]),
            sink(undated, layout.undated, "undated", [])]


def read_points(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The committed point table (only files of committed batches are read)."""
    return spark.read.schema(POINTS).parquet(layout.points).drop("year")


def read_undated(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Distinct undated files seen by the stream."""
    return spark.read.schema("path string, name string").parquet(layout.undated).distinct()


def run_until_caught_up(spark: SparkSession, source: str, layout: StreamLayout, **kwargs) -> DataFrame:
    """Process every tile file present under ``source`` and return the point table."""
    for q in start_swath_stream(spark, source, layout, available_now=True, **kwargs):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return read_points(spark, layout)
