"""Hand-worked cases for the operators, on small tables built here."""

import datetime as dt
import math
import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridpanel.functions.dates import date_from_filename, date_from_frame
from gridpanel.functions.numeric import mask_out_of_range
from gridpanel.operators import audit, catalog, nearest, quantize, series, splits
from gridpanel.plans import catalog_jobs, catalog_sql
from gridpanel.sources import flatgrid
from oracle import compare

D1, D2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)


def test_nearest_join_ties_tolerance_and_dates(spark):
    base = spark.createDataFrame(
        [(D1, 20.0, 85.125), (D1, 20.125, 85.375), (D1, 20.0, 85.5), (D2, 20.0, 85.0), (D1, 20.0, 85.125)],
        "date date, lat double, lon double")
    other = spark.createDataFrame([(D1, 20.0, 85.0, 1.0), (D1, 20.0, 85.25, 2.0)],
                                  "date date, lat double, lon double, rainfall double")
    out = nearest.nearest_join(base, other, "rainfall", 0.18)
    got = sorted((r.date, r.lat, r.lon, r.rainfall) for r in out.collect())
    assert got == sorted([(D1, 20.0, 85.125, 1.0), (D1, 20.0, 85.125, 1.0), (D1, 20.125, 85.375, 2.0),
                          (D1, 20.0, 85.5, None), (D2, 20.0, 85.0, None)])


def test_nearest_join_never_broadcasts_the_points(spark):
    day = F.lit(dt.date(2020, 1, 1)).alias("date")
    base = spark.range(50).select(day, (F.col("id") / 100).alias("lat"), F.lit(1.0).alias("lon"))
    other = base.withColumn("rainfall", F.col("lat"))
    out = nearest.nearest_join(base, other, "rainfall", 0.18)
    assert [r.rainfall == r.lat for r in out.collect()] == [True] * 50
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()


def test_nearest_join_with_empty_other_gives_nulls(spark):
    base = spark.createDataFrame([(D1, 20.0, 85.0)], "date date, lat double, lon double")
    other = spark.createDataFrame([], "date date, lat double, lon double, rainfall double")
    assert [r.rainfall for r in nearest.nearest_join(base, other, "rainfall", 0.18).collect()] == [None]


def _series(spark):
    days = [1, 2, 3, 4, 5, 7]
    sm = [0.10, 0.11, 0.12, 0.13, 0.14, 0.15]
    rain = [1.0, None, 3.0, 4.0, 5.0, 6.0]
    temp = [30.0, 31.0, 32.0, 33.0, 34.0, 35.0]
    rows = [(dt.date(2020, 1, d), 20.0, 85.0, s, r, t) for d, s, r, t in zip(days, sm, rain, temp)]
    return spark.createDataFrame(
        rows, "date date, lat double, lon double, soil_moisture double, rainfall double, temperature double")


def test_window_features_follow_rows_not_days(spark):
    p = _series(spark)
    lags = {r.date.day: r for r in series.moisture_lags(p).collect()}
    strict = {r.date.day: r for r in series.rain_sums_strict(p).collect()}
    filled = {r.date.day: r for r in series.rain_sum_filled(p).collect()}
    means = {r.date.day: r for r in series.temp_means(p).collect()}
    lead = {r.date.day: r.sm_lead_3 for r in series.moisture_lead(p).collect()}
    assert [lags[d].sm_lag_4 for d in (1, 2, 3, 4, 5, 7)] == [None, None, None, None, 0.10, 0.11]
    assert [strict[d].rain_sum_3 for d in (1, 2, 3, 4, 5, 7)] == [None] * 5 + [12.0]
    assert [filled[d].rain_sum_4_filled for d in (1, 2, 3, 4, 5, 7)] == [0, 1, 1, 4, 8, 12]
    assert [means[d].temp_mean_4 for d in (1, 2, 3, 4, 5, 7)] == [None] * 4 + [31.5, 32.5]
    assert lead == {1: 0.13, 2: 0.14, 3: 0.15}
    run = series.longest_daily_run(p).collect()[0]
    assert (run.rows, run.longest_run, run.too_short) == (6, 5, False)


def test_quantisation_truncates_and_zeroes_missing(spark):
    def tile(values, day):
        return ("a/x_20200101T073000.h5", "Geophysical_Data/sm_surface", 0, 4, [20.0] * 4,
                [85.0, 85.1, 85.2, 85.3], values, dt.datetime(2020, 1, day))

    # The tile is stored twice with different values; the later copy counts.
    df = spark.createDataFrame([tile([-9999.0, 0.125, 0.25, 0.625], 3), tile([0.5, 0.5, 0.75, 0.875], 2)],
                               "path string, variable string, row0 int, width int, lats array<double>, "
                               "lons array<double>, values array<float>, modified timestamp")
    out = sorted((r.col, r.value, r.is_valid) for r in quantize.quantize_swath_files(df).collect())
    assert out == [(0, 0, False), (1, 0, True), (2, 63, True), (3, 255, True)]


def test_range_mask_keeps_both_ends(spark):
    df = spark.createDataFrame([(60.0,), (-60.0,), (60.5,), (99.9,)], "v double")
    assert [r[0] for r in df.select(mask_out_of_range("v")).collect()] == [60.0, -60.0, None, None]


def test_file_name_and_frame_dates(spark):
    names = spark.createDataFrame([("a_20200101T073000.h5",), ("a_120200101.h5",), ("a_20210230.h5",)], "p string")
    assert [r[0] for r in names.select(date_from_filename("p")).collect()] == [D1, None, None]
    frames = spark.createDataFrame([("t_2020.GRD", 59), ("t_2020.GRD", 365)], "p string, f int")
    assert [r[0] for r in frames.select(date_from_frame("p", "f")).collect()] == [
        dt.date(2020, 2, 29), dt.date(2020, 12, 31)]


def test_flat_grid_ignores_partial_frame(spark):
    # A made-up grid file: two frames of 25.0 everywhere plus 10 spare bytes.
    content = struct.pack("<" + "f" * (2 * 961), *([25.0] * (2 * 961))) + b"\x00" * 10
    files = spark.createDataFrame([("/g/Maxtemp_MaxT_2020.GRD", len(content), bytearray(content))],
                                  "path string, length bigint, content binary")
    assert flatgrid.temp_points(files).count() == 84


def test_clock_window_is_inclusive(spark):
    times = ["2020-01-01 05:59:59", "2020-01-01 06:00:00", "2020-01-01 09:00:00", "2020-01-01 09:00:00.5"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("ts"))
    assert [r[0] for r in df.select(catalog.in_clock_window("ts")).collect()] == [False, True, True, False]


def test_year_folds_balance_whole_years():
    counts = [(2020, 366), (2021, 365), (2022, 365), (2023, 365), (2024, 366), (2025, 1)]
    folds = {}
    for year, _, fold in splits.assign_year_folds(counts):
        folds.setdefault(fold, set()).add(year)
    assert folds == {1: {2024}, 2: {2020}, 3: {2023, 2025}, 4: {2022}, 5: {2021}}


def test_grid_drift_counts_symmetric_difference(spark):
    rows = [(dt.date(2020, 1, 1), 1.0, 1.0), (dt.date(2020, 1, 1), 2.0, 2.0),
            (dt.date(2021, 1, 1), 2.0, 2.0), (dt.date(2021, 1, 1), 3.0, 3.0), (dt.date(2021, 1, 1), 4.0, 4.0)]
    df = spark.createDataFrame(rows, "date date, lat double, lon double")
    got = {r.year: (r.points, r.differing) for r in audit.grid_drift(df).collect()}
    assert got == {2020: (2, 0), 2021: (3, 3)}


def _square_with_hole(spark):
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (3.0, 1.0), (3.0, 3.0), (1.0, 3.0)]
    rings = [[{"x": x, "y": y} for x, y in outer], [{"x": x, "y": y} for x, y in hole]]
    return spark.createDataFrame([(1, "r", "z", 4326, rings)],
                                 "zone_id int, region string, name string, epsg int, "
                                 "rings array<array<struct<x:double,y:double>>>")


def test_missing_dates_lists_only_gaps(spark):
    rows = [(dt.date(2020, 1, d), 1.0, 1.0) for d in (1, 2, 4)] + [(dt.date(2020, 1, d), 2.0, 2.0) for d in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "date date, lat double, lon double")
    out = audit.missing_dates(df, "2020-01-01", "2020-01-05").collect()
    got = {(r.lat, r.lon): (list(r.missing), r.n_missing) for r in out}
    assert got == {(1.0, 1.0): ([dt.date(2020, 1, 3), dt.date(2020, 1, 5)], 2),
                   (2.0, 2.0): ([dt.date(2020, 1, 5)], 1)}


def test_catalog_sync_reports_granules_outside_the_region(spark, sf0001, tmp_path):
    # Made-up granules added to the small catalog: searched ones west of,
    # north of and touching the study box, one of another provider, and one
    # outside the search window.  Only the first two must be reported.
    for name in ("catalog_pages", "local_files"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    granules = pq.read_table(os.path.join(sf0001, "granules.parquet"))
    utc = dt.timezone.utc
    start = dt.datetime(2021, 3, 4, 6, 0, tzinfo=utc)
    end = dt.datetime(2021, 3, 4, 8, 59, tzinfo=utc)
    extra = [
        ("made_up_20210304T073000_west.h5", "CLOUD_PROV", start, end, 70.0, 18.0, 80.9, 20.0),
        ("made_up_20210304T073000_north.h5", "CLOUD_PROV", start, None, 82.0, 23.01, 84.0, 25.0),
        ("made_up_20210304T073000_edge.h5", "CLOUD_PROV", start, end, 87.5, 10.0, 90.0, 17.5),
        ("made_up_20210304T073000_other.h5", "ONPREM_PROV", start, end, 70.0, 18.0, 80.9, 20.0),
        ("made_up_20300304T073000_late.h5", "CLOUD_PROV", dt.datetime(2030, 1, 1, tzinfo=utc), None,
         70.0, 18.0, 80.9, 20.0),
    ]
    rows = [dict(name=n, short_name="SMX_L4_GPH", version="8", provider=p, time_start=s, time_end=e,
                 west=w, south=so, east=ea, north=no, length=1000) for n, p, s, e, w, so, ea, no in extra]
    pq.write_table(pa.concat_tables([granules, pa.Table.from_pylist(rows, schema=granules.schema)]),
                   tmp_path / "granules.parquet")
    out = catalog_jobs.not_overlapping_granules(spark, str(tmp_path))
    assert sorted(r["name"] for r in out.collect()) == ["made_up_20210304T073000_north.h5",
                                                        "made_up_20210304T073000_west.h5"]
    ok, msg = compare(out, catalog_sql.NOT_OVERLAPPING_GRANULES_SQL, str(tmp_path))
    assert ok, msg


def test_global_positions_equal_one_global_numbering(spark):
    # A busy day (most rows), repeated rows and sparse days; positions must be
    # 1..n in (date, lat, lon) order, exactly as one global row_number gives.
    rows = [(D1, 20.0 + (i % 7) * 0.25, 85.0 + (i % 5) * 0.25) for i in range(60)]
    rows += [(D1, 20.0, 85.0)] * 3 + [(D2, 19.0, 84.0), (dt.date(2021, 6, 1), 18.0, 83.0)]
    df = spark.createDataFrame(rows, "date date, lat double, lon double")
    out = splits.global_positions(df, {"__d": F.col("date"), "__lat": F.col("lat")}, [F.col("lon")])
    got = sorted((r["__pos"], r["date"], r["lat"], r["lon"], r["__total"]) for r in out.collect())
    want = sorted(rows)
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2], g[3]) for g in got] == want
    assert {g[4] for g in got} == {len(rows)}
    assert set(out.columns) == {"date", "lat", "lon", "__pos", "__total"}


def test_longest_daily_run_counts_copies_as_breaks(spark):
    def day(n):
        return dt.date(2020, 1, n)

    # Location A: days 1, 2x3, 3, then a gap to 6 -> runs [1,2] [2] [2,3] [6]: longest 2.
    # Location B: three copies of one day -> longest 1.
    # Location C: days 1x2, 2x2 -> runs [1] [1,2] [2]: longest 2.
    # Location D: days 1..6 once each -> longest 6, long enough for four lags.
    rows = ([(day(1), 1.0, 1.0)] + [(day(2), 1.0, 1.0)] * 3 + [(day(3), 1.0, 1.0), (day(6), 1.0, 1.0)]
            + [(day(5), 2.0, 2.0)] * 3
            + [(day(1), 3.0, 3.0)] * 2 + [(day(2), 3.0, 3.0)] * 2
            + [(day(n), 4.0, 4.0) for n in range(1, 7)])
    panel = spark.createDataFrame(rows, "date date, lat double, lon double")
    got = {(r.lat, r.lon): (r.rows, r.longest_run, r.too_short)
           for r in series.longest_daily_run(panel).collect()}
    assert got == {(1.0, 1.0): (6, 2, True), (2.0, 2.0): (3, 1, True),
                   (3.0, 3.0): (4, 2, True), (4.0, 4.0): (6, 6, False)}


def test_neighbour_features_equal_plain_windows_with_copies(spark):
    # Groups of one to ten copies, NULL values, a location with one row, and
    # one group larger than a copy chunk; every feature must equal the plain
    # per-location window over the uncollapsed rows.
    rows = []
    for d in range(1, 13):
        sm = None if d == 5 else 0.1 * d
        rain = None if d == 7 else float(d)
        rows += [(dt.date(2020, 1, d), 20.0, 85.0, sm, rain, 30.0 - d)] * (1 + d % 10)
    rows += [(dt.date(2020, 1, 3), 20.0, 85.0, 0.05, 1.0, 25.0)]
    rows += [(dt.date(2020, 2, 1), 21.0, 86.0, 0.3, 2.0, 28.0)]
    rows += [(dt.date(2020, 3, d), 22.0, 87.0, 0.2, 1.0, 27.0) for d in (1, 2)]
    rows += [(dt.date(2020, 3, 3), 22.0, 87.0, 0.25, 0.0, 26.0)] * (series.COPY_CHUNK * 2 + 808)
    rows += [(dt.date(2020, 3, 4), 22.0, 87.0, 0.4, 3.0, 24.0)]
    panel = spark.createDataFrame(
        rows, "date date, lat double, lon double, soil_moisture double, rainfall double, temperature double")

    w = series.series_window()
    cols = ["date", "lat", "lon", "soil_moisture", "rainfall", "temperature"]
    plain = panel.select(
        *cols,
        *[series.lag_value("soil_moisture", k, w) for k in range(1, 5)],
        *[series.trailing_sum_strict("rainfall", k, w) for k in range(1, 5)],
        series.trailing_sum_filled("rainfall", 4, w),
        *[series.trailing_mean_strict("temperature", k, w) for k in range(1, 5)],
        series.lead_value("soil_moisture", 3, w))
    ours = series.with_neighbours(panel).select(
        *cols,
        *[series.lag_of("soil_moisture", k) for k in range(1, 5)],
        *[series.strict_sum_of("rainfall", k) for k in range(1, 5)],
        series.filled_sum_of("rainfall", 4),
        *[series.strict_mean_of("temperature", k) for k in range(1, 5)],
        series.lead_of("soil_moisture", 3))

    def rounded(df):
        return sorted((tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
                       for r in df.collect()), key=repr)

    assert ours.count() == len(rows)
    assert rounded(ours) == rounded(plain)
