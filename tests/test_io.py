"""Folder scans and published outputs: round trips, order within a year, reruns."""

import datetime as dt
import os
import struct

from pyspark.sql import functions as F

from gridpanel.plans import grid_jobs, panel_jobs
from gridpanel.session import shared_dir
from gridpanel.sources import flatgrid, rainfiles
from gridpanel.sources.panel import read_panel
from oracle import normalise


def test_grid_folder_scan_matches_extension_in_any_case(spark):
    folder = shared_dir(spark, "grids")
    os.makedirs(os.path.join(folder, "sub"))
    # Made-up grid files: one frame of 30.0 each; the text file must be ignored.
    frame = struct.pack("<" + "f" * 961, *([30.0] * 961))
    for name in ("sub/Maxtemp_MaxT_2021.GRD", "Mintemp_MinT_2021.grd", "notes.txt"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(frame)
    files = flatgrid.read_grid_files(spark, folder)
    assert files.count() == 2
    assert flatgrid.temp_points(files).count() == 2 * 42


def test_panel_export_round_trip_and_order(spark, sf0001):
    out = shared_dir(spark, "export")
    written = panel_jobs.publish_panel_export(spark, sf0001, out)
    want = normalise([tuple(r) for r in panel_jobs.panel(spark, sf0001).collect()])
    back = spark.read.parquet(written["parquet"]).select(
        "date", "lat", "lon", "soil_moisture", "rainfall", "temperature")
    assert normalise([tuple(r) for r in back.collect()]) == want
    csv = read_panel(spark, written["csv"], fmt="csv")
    assert csv.count() == len(want)
    for part in os.listdir(written["parquet"]):
        if not part.startswith("year="):
            continue
        files = sorted(f for f in os.listdir(os.path.join(written["parquet"], part)) if f.endswith(".parquet"))
        rows = []
        for f in files:
            rows += [(r.date, -r.lat, r.lon) for r in
                     spark.read.parquet(os.path.join(written["parquet"], part, f)).collect()]
        assert rows == sorted(rows)
    again = panel_jobs.publish_panel_export(spark, sf0001, out)
    assert again["parquet"] != written["parquet"]
    assert spark.read.parquet(written["parquet"]).count() == len(want)


def test_merged_panel_outputs(spark, sf0001):
    out = shared_dir(spark, "merged")
    written = grid_jobs.publish_merged_panel(spark, sf0001, out)
    assert set(written) == {"panel", "rainfall", "temperature"}
    panel = spark.read.parquet(written["panel"])
    assert panel.count() == grid_jobs.swath_points(spark, sf0001).count()
    assert panel.filter(F.col("year") != F.year("date")).count() == 0


def test_files_that_lack_a_part_are_listed(spark):
    axis = {"TIME": ("days since 2020-01-01", [0.0]), "lat": ("", [20.0]), "lon": ("", [85.0, 85.5])}

    def file(path, rain=(1.0, 2.0), **changed):
        parts = {**axis, **changed}
        return (path, [(n, *p) for n, p in parts.items() if p], [("lat", [9.0]), ("rf", list(rain))])

    files = spark.createDataFrame(
        [file("a.NC"), file("b.nc", lon=None), file("c.nc", TIME=("fortnights", [0.0])), file("d.nc", rain=[1.0]),
         file("e.nc.part")],
        "path string, coords array<struct<name string, units string, values array<double>>>, "
        "variables array<struct<name string, values array<float>>>")
    assert [tuple(r)[2:] for r in rainfiles.rain_file_points(files).collect()] == [(20.0, 85.0, 1.0), (20.0, 85.5, 2.0)]
    assert {r.path: r.lacks for r in rainfiles.unreadable_files(files).collect()} == {
        "b.nc": ["longitude"], "c.nc": ["time units"], "d.nc": ["matching sizes"]}
