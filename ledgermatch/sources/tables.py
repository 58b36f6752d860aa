"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``.

    With ``spread``, a table stored as fewer splits than the cluster has cores (one
    small file, one row group) is spread round-robin over the default parallelism.
    Document tables use it: each row is a whole page or workbook decoded in Python, so
    a few splits would leave most cores idle. Large tables already have more splits
    than cores and are left exactly as scanned; row tables are never spread, since
    their per-row work is cheaper than the extra shuffle.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread:
        want = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < want:
            df = df.repartition(want)
    return df
