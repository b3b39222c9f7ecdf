"""Published tables hold what their jobs promise, and readers never see an unfinished version."""

import os

import pytest
from pyarrow.parquet import ParquetFile

from gridpanel.plans import grid_jobs
from gridpanel.session import complete_outputs
from gridpanel.sources.tables import read_table
from gridpanel.streaming.swath_stream import StreamLayout, read_points, run_until_caught_up


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def tiles_folder(spark, sf0001, tmp_path):
    """A folder whose swath tiles can be replaced."""
    def write(condition):
        folder = os.path.join(tmp_path, f"tables-{len(os.listdir(tmp_path))}")
        read_table(spark, sf0001, "swath_tiles").where(condition).write.parquet(f"{folder}/swath_tiles.parquet")
        return folder
    return write


def test_swath_points_are_published_with_the_undated_files(spark, tiles_folder, tmp_path, monkeypatch):
    base, whole, early = os.path.join(tmp_path, "out"), tiles_folder("true"), tiles_folder("path like '%2021%'")
    first = grid_jobs.publish_swath_points(spark, whole, base)
    assert same_rows(first.drop("year"), grid_jobs.swath_points(spark, whole)) and first.where("year <> year(date)").count() == 0
    undated = spark.read.parquet(os.path.join(complete_outputs(spark, base)[0], grid_jobs.UNDATED))
    assert same_rows(undated, grid_jobs.undated_swath_files(spark, whole).select("path", "tiles")) and undated.count()
    for year in {2020, 2021, 2022, 2023, 2024, 2025}:
        files = sorted(name for name in first.where(f"year = {year}").inputFiles())
        rows = [tuple(row.values()) for name in files for row in
                ParquetFile(name.removeprefix("file://")).read(["date", "lat", "lon"]).to_pylist()]
        assert rows and rows == sorted(rows)
    with monkeypatch.context() as broken:  # a run that stops after the list leaves the first version current
        broken.setattr(grid_jobs, "swath_points", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            grid_jobs.publish_swath_points(spark, early, base)
    assert len(complete_outputs(spark, base)) == 1 and len([d for d in os.listdir(base) if d.startswith("v")]) == 2
    again = grid_jobs.publish_swath_points(spark, early, base)
    assert same_rows(again.drop("year"), grid_jobs.swath_points(spark, early)) and again.select("year").distinct().count() == 1
    assert grid_jobs.publish_swath_points(spark, tiles_folder("false"), base).count() == 0


def test_quantised_rasters_are_stored_as_tiles(spark, sf0001):
    from gridpanel.operators.quantize import quantize_swath_files

    got = grid_jobs.quantized_swath_rasters(spark, sf0001)
    assert "FileScan parquet" in got._jdf.queryExecution().executedPlan().toString()
    assert same_rows(got, quantize_swath_files(read_table(spark, sf0001, "swath_tiles")))


def test_the_merged_panel_comes_with_its_sources(spark, sf0001, tmp_path):
    got = grid_jobs.merged_panel_table(spark, sf0001, str(tmp_path))
    assert same_rows(got, grid_jobs.merged_panel(spark, sf0001))
    assert sorted(os.listdir(tmp_path)) == ["panel", "points_rainfall", "points_temperature"]


def test_a_stream_over_an_empty_table_gives_no_points(spark, tiles_folder, tmp_path):
    layout = StreamLayout.under(os.path.join(tmp_path, "stream"))
    source = f"{tiles_folder('false')}/swath_tiles.parquet"
    assert run_until_caught_up(spark, source, layout).count() == 0 and read_points(spark, layout).columns[0] == "path"
