"""Session helpers.

``build_session`` gives a session with the settings the jobs assume (UTC
session time zone, adaptive execution with skew-join splitting).  Jobs never
require it: they take whatever session they are handed.

``shared_dir`` returns a folder for checkpoints, saved models and streaming
state.  On a cluster it lives under ``spark.checkpoint.dir``, which must name
shared storage; only a local-mode session without that setting gets a fresh
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "gridpanel",
                  shuffle_partitions: int = 8, driver_memory: str | None = None,
                  **conf: str) -> SparkSession:
    """Create or reuse a session tuned for the panel jobs.

    ``driver_memory`` sizes the JVM heap when this call starts the JVM (in
    local mode the driver also runs every task); it has no effect on a
    session that already exists.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, made the context's checkpoint directory.

    On a cluster this is ``spark.checkpoint.dir`` (shared storage); only a
    local-mode session without that setting gets a fresh private folder.
    Iterative fits need it: MLlib checkpoints boosting and node-id state into
    it every few rounds, which keeps lineage short and makes a lost executor
    cost a few rounds instead of the whole fit.
    """
    root = _checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name shared storage for this job")
        root = tempfile.mkdtemp(prefix="gridpanel-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new folder named after ``name`` on the cluster's shared storage.

    Each call gets its own sub-folder, so reruns never collide.
    """
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, with a short plan and a known size."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the files under ``path``: names, sizes and modification times.

    Only file metadata is listed (no content is read), so it is cheap even for
    large tables.  Results derived from the files can be stored under this key
    and reused until the input changes.
    """
    import hashlib

    listing = (spark.read.format("binaryFile").load(path)
               .select("path", "length", "modificationTime").collect())
    text = "|".join(sorted(f"{r['path']}:{r['length']}:{r['modificationTime']}" for r in listing))
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def stored_result(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """Read the stored result ``name``/``key`` if a complete copy exists, else build, store and read it.

    ``build`` returns a DataFrame.  Results live under the shared checkpoint
    folder, so every executor and later step can read them; a copy is complete
    only once its ``_SUCCESS`` marker exists, and an unfinished copy is never
    read.  Each build writes a fresh folder, so nothing is overwritten.
    """
    root = checkpoint_root(spark)
    base = os.path.join(root, "results", f"{name}-{key}")
    done = complete_outputs(spark, base)
    if done:
        return spark.read.parquet(sorted(done)[-1])
    target = os.path.join(base, uuid.uuid4().hex[:12])
    build().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def complete_outputs(spark: SparkSession, base: str) -> list[str]:
    """Folders directly under ``base`` whose write has finished."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append(child.toString())
    return out
