"""Session settings the engine relies on, and the shared folder for checkpoints."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session; runtime SQL settings a job may also set itself.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Documents go to Python decoders in Arrow batches; bound them by bytes, not only rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgermatch", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the engine's settings (extra ``conf`` wins)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**ENGINE_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: state and lineage cuts must live on storage every
    executor sees, never on a machine-local folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


_scratch = threading.local()


def work_dir(spark: SparkSession, job: str, outlives_scope: bool = False) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Inside ``scratch_scope`` the folder is placed under that scope's folder instead,
    unless it ``outlives_scope``.
    """
    stack = getattr(_scratch, "roots", [])
    stack = stack[:-1] if outlives_scope else stack
    root = stack[-1] if stack else f"{checkpoint_root(spark)}/ledgermatch"
    return f"{root}/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, job: str):
    """Collect the intermediate tables written inside the block and delete them after it.

    For work that consumes its intermediates before the block ends, such as one
    micro-batch or one merge: each run would otherwise leave its written copies behind
    in the checkpoint folder. Only the fresh folder made here is ever deleted.
    """
    root = f"{checkpoint_root(spark)}/ledgermatch/{job}/{uuid.uuid4().hex}"
    if not hasattr(_scratch, "roots"):
        _scratch.roots = []
    _scratch.roots.append(root)
    try:
        yield root
    finally:
        _scratch.roots.pop()
        remove_folder(spark, root)


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, True)


# Deletes what a query shuffled as soon as it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The fresh folder that each table of ``materialize`` was written to.
_folders: WeakKeyDictionary = WeakKeyDictionary()


def materialize(df: DataFrame, job: str = "materialized", outlives_scope: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the written copy instead of recomputing
    the plan) and lets several branches read one evaluation. A written table is used
    rather than ``Dataset.checkpoint``, which evaluates the plan twice: once for its
    count and again to write the checkpoint files. Nothing needs the shuffled rows once
    the copy stands, so they are deleted at once. The result of a ``scratch_scope`` has
    to outlive it.
    """
    spark = df.sparkSession
    path = work_dir(spark, job, outlives_scope)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the written copies of tables that ``materialize`` returned, once nothing reads them any more.

    Any other DataFrame, and one already discarded, is left alone.
    """
    for table in tables:
        folder = _folders.pop(table, None)
        if folder:
            remove_folder(table.sparkSession, folder)
