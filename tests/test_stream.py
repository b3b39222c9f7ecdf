"""The streaming ingest survives restarts and ends equal to the batch job."""

import os

import pyarrow.parquet as pq

from gridpanel.session import shared_dir
from gridpanel.sources.swath import swath_points, undated_files
from gridpanel.sources.tables import read_table
from gridpanel.streaming.swath_stream import StreamLayout, read_undated, run_until_caught_up
from oracle import normalise


def test_restart_loses_nothing_and_repeats_nothing(spark, sf0001):
    tiles = pq.read_table(os.path.join(sf0001, "swath_tiles.parquet"))
    landing = shared_dir(spark, "landing")
    os.makedirs(landing)
    # Rows arrive in three files, out of order; the last one lands after a restart.
    order = list(range(tiles.num_rows))[::-1]
    parts = [order[i::3] for i in range(3)]
    for i, rows in enumerate(parts[:2]):
        pq.write_table(tiles.take(rows), os.path.join(landing, f"part{i}.parquet"))
    layout = StreamLayout.under(shared_dir(spark, "stream"))
    run_until_caught_up(spark, landing, layout, files_per_batch=1)
    late = os.path.join(landing, "part2.parquet")
    pq.write_table(tiles.take(parts[2]), late)
    month_before = os.path.getmtime(os.path.join(landing, "part1.parquet")) - 30 * 86400
    os.utime(late, (month_before, month_before))
    run_until_caught_up(spark, landing, layout, files_per_batch=1)
    got = run_until_caught_up(spark, landing, layout)
    want = swath_points(read_table(spark, sf0001, "swath_tiles")).select(
        "path", "date", "lat", "lon", "soil_moisture")
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in want.collect()])
    undated = {r.path for r in read_undated(spark, layout).collect()}
    expected = {r.path for r in undated_files(read_table(spark, sf0001, "swath_tiles")).collect()}
    assert undated == expected and expected


def test_points_are_stored_compactly(spark, sf0001, tmp_path):
    layout = StreamLayout.under(str(tmp_path))
    run_until_caught_up(spark, f"{sf0001}/swath_tiles.parque[t]", layout)
    files = [name for _, _, names in os.walk(layout.points) for name in names if name.startswith("part-")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
