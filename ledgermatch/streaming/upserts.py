"""Keyed inventory tables maintained by merging batches, in any order and replay-safe.

A table is a folder of complete copies. A merge writes a new copy beside the others, and
readers take the newest one that is complete: Spark marks a folder as such once all its
files are in place. So a merge takes effect in one step, and one that stops midway
changes nothing; the next merge starts from the same copy again. A table takes one merge
at a time.

* Sizing winners are a pure maximum over rows, so a merge is
  ``max_by(old winner ∪ batch winners)`` per key.
* Passport winners depend on fill down and group order across a whole section, which
  a batch may hold only part of. The table therefore also keeps the raw positions of all
  batches, each batch in a folder of its own, and a list of the documents in each. Winners
  are computed again for the documents that the batch touches, from the batches that hold
  parts of them; those from other documents stay as they are.

Replaying a batch leaves the winners as they were.

Copies of inventories are bucketed by their key, so that a merge shuffles what is new but
not the records that are there already.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import passport as P
from ledgermatch.operators import sizing as S
from ledgermatch.session import materialize, remove_folder, scratch_scope

PASSPORT_COLUMNS = ("scope", "server_key", "server_name", "ip", "sizing", "section", "doc_idx", "section_idx",
                    "group_idx", "row_idx")
SIZING_COLUMNS = ("scope", "server_key", "server_name", "sizing", "ip", "doc_idx", "row_idx")
POSITION_COLUMNS = ("scope", "doc_idx", "section_idx", "row_idx", "section", "component", "role", "server_name", "ip",
                    "sizing")
KEY = ["scope", "server_key"]
DOCUMENT = ["scope", "doc_idx"]

# Buckets of an inventory's copies. Names of copies say how many they have; those without any are plain files.
BUCKETS = 32

COPY_NAME = re.compile(r"copy-(\d{9})-[0-9a-f]{32}(?:-buckets-(\d+))?")
# Copies that this process wrote. Only these are ever deleted, and only once two newer ones exist,
# so that a reader has until the merge after next to finish.
_own_copies: dict[str, list[str]] = {}


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _complete_copies(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete copies in a folder, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    done = [n for n in names if COPY_NAME.fullmatch(n) and fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{n}/_SUCCESS"))]
    return sorted(done)


def newest_copy(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete copy of the table in ``folder``; null before the first one."""
    done = _complete_copies(spark, folder)
    return f"{folder}/{done[-1]}" if done else None


def publish(df: DataFrame, folder: str, buckets: int | None = BUCKETS) -> None:
    """Write ``df`` as the next copy of the table in ``folder``, in so many buckets of ``KEY`` or as plain files."""
    spark = df.sparkSession
    done = _complete_copies(spark, folder)
    number = int(COPY_NAME.fullmatch(done[-1])[1]) + 1 if done else 1
    path = f"{folder}/copy-{number:09d}-{uuid.uuid4().hex}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if buckets:
        # Spark writes buckets only for tables of the catalog; dropping this one leaves its files in place.
        path, name = f"{path}-buckets-{buckets}", f"copy_{uuid.uuid4().hex}"
        writer.format("parquet").bucketBy(buckets, *KEY).option("path", path).saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")
    else:
        writer.parquet(path)
    own = _own_copies.setdefault(folder, [])
    own.append(path)
    while len(own) > 2:
        remove_folder(spark, own.pop(0))


def _columns_schema(columns) -> str:
    return ", ".join(f"{c} {'int' if c in INT_COLUMNS else 'string'}" for c in columns)


INT_COLUMNS = ("doc_idx", "section_idx", "group_idx", "row_idx", "is_new")


def read_inventory(spark: SparkSession, folder: str, columns) -> DataFrame:
    """The keyed table in ``folder``; an empty one when no batch has been merged yet."""
    path = newest_copy(spark, folder)
    if path is None:
        return spark.createDataFrame([], _columns_schema(columns))
    buckets = COPY_NAME.fullmatch(path.rsplit("/", 1)[1])[2]
    if not buckets:
        return spark.read.schema(_columns_schema(columns)).parquet(path)
    name = f"copy_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({_columns_schema(columns)}) USING parquet OPTIONS (path = :path) "
              f"CLUSTERED BY ({', '.join(KEY)}) INTO {buckets} BUCKETS", {"path": path})
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _merged(old: DataFrame, new: DataFrame, order: list[str], columns) -> DataFrame:
    """The greatest record of each key; ``old`` stays in its buckets, which ``new`` is dealt to."""
    both = old.unionByName(new.repartition(BUCKETS, *KEY))
    return P.last_record(both, KEY, order, [c for c in columns if c not in KEY])


def merge_sizing_batch(spark: SparkSession, sheet_rows: DataFrame, folder: str) -> None:
    """Merge one batch of exported sheet rows into the keyed sizing inventory in ``folder``."""
    new = S.dedup_sizing(S.conform_sheet_rows(sheet_rows))
    old = read_inventory(spark, folder, SIZING_COLUMNS)
    publish(_merged(old, new, ["doc_idx", "row_idx"], SIZING_COLUMNS), folder)


def _batches_with(spark: SparkSession, documents: DataFrame, batch: str, folder: str) -> list[str]:
    """Note that ``batch`` holds these ``documents``; the folders of all batches that hold any of them."""
    listed, all_positions = f"{folder}/documents", f"{folder}/positions"
    found = documents.withColumn("batch", F.lit(batch))
    if not _exists(spark, f"{listed}/_SUCCESS") and _exists(spark, all_positions):
        # Tables used to keep the positions of all batches in one folder, which now counts as one batch.
        earlier = spark.read.schema(_columns_schema(POSITION_COLUMNS)).parquet(all_positions)
        found = found.unionByName(earlier.select(*DOCUMENT).distinct().withColumn("batch", F.lit("positions")))
    found.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(listed)
    known = spark.read.schema(_columns_schema((*DOCUMENT, "batch"))).parquet(listed)
    return [f"{folder}/{r.batch}" for r in known.join(documents, DOCUMENT, "left_semi").select("batch").distinct().collect()]


def merge_passport_batch(spark: SparkSession, passport_rows: DataFrame, folder: str, documents: DataFrame | None = None) -> None:
    """Merge one batch of exported passport rows into the keyed passport inventory in ``folder``/inventory.

    The batch's positions go to a folder of their own first. Should the merge stop after
    that, they are there twice once it is repeated, which makes no difference. The batch's
    documents are looked up in what was written, or in the rows of ``documents`` where a
    caller holds them in memory.
    """
    batch, inventory = f"batches/{uuid.uuid4().hex}", f"{folder}/inventory"
    schema = _columns_schema(POSITION_COLUMNS)
    with scratch_scope(spark, "merge_passport_batch"):
        P.positions(passport_rows).select(*POSITION_COLUMNS).write.parquet(f"{folder}/{batch}")
        documents = spark.read.schema(schema).parquet(f"{folder}/{batch}") if documents is None else documents
        # Written first, so that Spark knows how small it is and needn't shuffle all positions to join them.
        touched = materialize(documents.select(*DOCUMENT).distinct(), "touched_documents")
        known = spark.read.schema(schema).parquet(*{f"{folder}/{batch}", *_batches_with(spark, touched, batch, folder)})
        new = P.dedup_passport(known.join(touched, DOCUMENT, "left_semi")).select(*PASSPORT_COLUMNS)
        # Copies don't hold this column, so it is null in old records: of a document's records, the new one replaces the old one.
        old = read_inventory(spark, inventory, (*PASSPORT_COLUMNS, "is_new"))
        new = new.withColumn("is_new", F.lit(1))
        publish(_merged(old, new, ["doc_idx", "is_new", "section_idx", "group_idx", "row_idx"], PASSPORT_COLUMNS), inventory)


def export_batches(rows: DataFrame, unit: str = "month") -> list:
    """Distinct export periods of a row table, used to split it into merge batches."""
    return [r[0] for r in rows.select(F.date_trunc(unit, "exported_at").alias("p")).distinct().orderBy("p").collect()]


MONTHS = {"month": 1, "quarter": 3, "year": 12}


def in_batch(rows: DataFrame, period, unit: str = "month") -> DataFrame:
    """Rows exported in the period that starts at ``period``: a range of times, which scans can skip files by."""
    if period is None:
        return rows.where(F.col("exported_at").isNull())
    start = F.lit(period)
    return rows.where((F.col("exported_at") >= start) & (F.col("exported_at") < start + F.make_interval(months=F.lit(MONTHS[unit]))))
