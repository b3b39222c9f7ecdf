"""Raw temperature grids: headerless little-endian float32 frames.

Each file holds ``floor(length / (nx * ny * 4))`` frames of ``ny`` rows (south
to north) by ``nx`` columns (west to east); a partial last frame is ignored.
The only Python step is the byte decoder, which runs on executors through
``mapInArrow`` and emits one row per frame; masking, placement and the box
filter are Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpanel.functions.dates import date_from_frame, year_from_name
from gridpanel.functions.geometry import STUDY_BOX, Box
from gridpanel.functions.numeric import is_finite
from gridpanel.sources.sinks import new_version_dir


@dataclass(frozen=True)
class GridSpec:
    """Placement of a flat grid: origin of cell (0, 0), step, and shape."""

    lat0: float = 7.5
    lon0: float = 67.5
    step: float = 1.0
    nx: int = 31
    ny: int = 31

    @property
    def frame_bytes(self) -> int:
        return self.nx * self.ny * 4


# The daily temperature grid: 31 x 31 cells of 1 degree from 7.5 N, 67.5 E.
TEMPERATURE_GRID = GridSpec()

#: Files that one task reads, one after another.
FILES_PER_TASK = 8

FRAME_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("frame", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
])


def cells_in_box(spec: GridSpec, box: Box) -> list[int]:
    """Indices ``j * nx + i`` of the grid cells whose centre lies in ``box`` (edges kept)."""
    return [j * spec.nx + i for j in range(spec.ny) for i in range(spec.nx)
            if box.south <= spec.lat0 + j * spec.step <= box.north
            and box.west <= spec.lon0 + i * spec.step <= box.east]


def _frame_decoder(spec: GridSpec, keep: list[int] | None = None, little_endian: bool = True):
    # The closure captures plain numbers only, so executors need nothing but
    # NumPy and PyArrow to run it.
    cells = spec.nx * spec.ny
    frame_bytes = spec.frame_bytes
    dtype = "<f4" if little_endian else ">f4"
    keep = list(range(cells)) if keep is None else list(keep)

    def decode(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            paths = batch.column("path").to_pylist()
            lengths = batch.column("length").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                raw = contents[i].as_buffer()
                if raw is None:
                    continue
                usable = min(int(lengths[i] or 0), raw.size)
                frames = usable // frame_bytes
                if frames == 0:
                    continue
                data = np.frombuffer(raw, dtype=dtype, count=frames * cells).reshape(frames, cells)
                picked = np.ascontiguousarray(data[:, keep]).reshape(-1)
                flat = pa.array(picked.astype(np.float32, copy=False), type=pa.float32())
                offsets = pa.array(np.arange(0, (frames + 1) * len(keep), len(keep), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * frames, type=pa.string()),
                     pa.array(np.arange(frames, dtype=np.int32)),
                     pa.ListArray.from_arrays(offsets, flat)],
                    schema=pa.schema([("path", pa.string()), ("frame", pa.int32()),
                                      ("values", pa.list_(pa.float32()))]))

    return decode


def grid_frames(files: DataFrame, spec: GridSpec = TEMPERATURE_GRID,
                extension: str = ".grd", keep: list[int] | None = None) -> DataFrame:
    """One row per complete frame of every grid file with a year in its name.

    ``values`` holds the cells listed in ``keep`` (all cells by default), in
    that order.  Files are selected by extension (any case) and year before
    any bytes are decoded.
    """
    selected = (files.filter(F.lower("path").endswith(extension.lower()))
                .filter(year_from_name("path").isNotNull())
                .select("path", "length", "content"))
    return selected.mapInArrow(_frame_decoder(spec, keep), FRAME_SCHEMA)


def temp_points(files: DataFrame, spec: GridSpec = TEMPERATURE_GRID, box: Box = STUDY_BOX,
                lo: float = -60.0, hi: float = 60.0) -> DataFrame:
    """Temperature points inside ``box`` with finite values in ``[lo, hi]``.

    Only the cells inside the box are decoded and shipped out of the
    decoder; the cell list follows from the grid specification alone, so it
    is a constant of at most ``nx * ny`` entries.
    """
    keep = cells_in_box(spec, box)
    if not keep:
        return files.sparkSession.createDataFrame(
            [], "path string, date date, lat double, lon double, temperature double")
    picked = F.array(*[F.lit(c) for c in keep])
    cells = grid_frames(files, spec, keep=keep).select(
        "path", "frame", F.posexplode("values").alias("k", "v"))
    cell = F.get(picked, F.col("k"))
    lat = F.lit(spec.lat0) + F.floor(cell / spec.nx) * F.lit(spec.step)
    lon = F.lit(spec.lon0) + F.pmod(cell, F.lit(spec.nx)) * F.lit(spec.step)
    value = F.col("v").cast("double")
    placed = cells.select(
        "path", date_from_frame("path", "frame").alias("date"),
        lat.alias("lat"), lon.alias("lon"), value.alias("temperature"))
    keep_rows = (is_finite("temperature") & F.col("temperature").between(lo, hi)
                 & box.contains("lat", "lon"))
    return placed.filter(keep_rows)


def _file_reader(folder: str):
    # Runs on executors: one row per file, so a task holds one file's bytes at a time.
    def read(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_stream(f"{root}/{path}") as stream:
                    content = stream.read()
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path]), "length": pa.array([len(content)], pa.int64()),
                    "content": pa.array([content], pa.binary())})

    return read


def list_grid_files(spark: SparkSession, folder: str, extension: str = ".grd") -> DataFrame:
    """Paths, relative to ``folder``, of the grid files at any depth, extension in any case.

    Hidden files and folders (leading ``.``) are left out.  Unlike in Spark's
    own file sources, a leading ``_`` has no meaning: archives use it for
    ordinary deliveries.  Only names are listed here, no file is opened.
    """
    from pyarrow.fs import FileSelector, FileSystem, FileType

    fs, root = FileSystem.from_uri(as_uri(folder))
    root = root.rstrip("/")
    names = [f.path[len(root) + 1:] for f in fs.get_file_info(FileSelector(root, recursive=True))
             if f.type == FileType.File]
    found = [(n,) for n in names if n.lower().endswith(extension.lower())
             and not any(part.startswith(".") for part in n.split("/"))]
    # A fixed number of partitions: adaptive execution would merge the few bytes of names into one task.
    return spark.createDataFrame(found, "path string").repartition(max(1, -(-len(found) // FILES_PER_TASK)))


def read_grid_files(spark: SparkSession, folder: str, extension: str = ".grd") -> DataFrame:
    """Every listed grid file as ``path, length, content``, the layout ``temp_points`` takes.

    Files are read on the executors; no content passes through the driver.
    """
    return list_grid_files(spark, folder, extension).mapInArrow(
        _file_reader(as_uri(folder)), "path string, length bigint, content binary")


def as_uri(folder: str) -> str:
    """``folder`` as Arrow's file systems take it: ``file:/x`` becomes ``file:///x``."""
    return re.sub("^file:/+", "file:///", folder).rstrip("/")


def has_year(path: str = "path") -> Column:
    """True if the file name holds a year other than 0000."""
    return F.coalesce(year_from_name(path) > 0, F.lit(False))


def scan_grid_files(spark: SparkSession, folder: str, spec: GridSpec = TEMPERATURE_GRID) -> DataFrame:
    """Every daily frame of every grid file below ``folder``: path, frame, date and all cells, nothing masked.

    Files without a year in their name have no dates and are skipped (see
    ``grid_files_without_year``); no matching file gives no rows.
    """
    return grid_frames(read_grid_files(spark, folder).filter(has_year()), spec).select(
        "path", "frame", date_from_frame("path", "frame").alias("date"), F.col("values").alias("cells"))


def grid_files_without_year(spark: SparkSession, folder: str) -> DataFrame:
    """Grid files below ``folder`` that are skipped because their name holds no year."""
    return list_grid_files(spark, folder).filter(~has_year())


def load_grid_archive(spark: SparkSession, folder: str, out_base: str) -> DataFrame:
    """The frames below ``folder``; the list of files skipped for want of a year is stored under ``out_base``."""
    grid_files_without_year(spark, folder).write.mode("errorifexists").parquet(new_version_dir(out_base))
    return scan_grid_files(spark, folder)
