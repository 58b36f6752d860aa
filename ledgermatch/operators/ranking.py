"""Row numbering within groups that stays parallel when one group is huge.

``row_number() over (partition by g order by o)`` puts a whole group in one task. Here
the rows are range-partitioned and sorted on ``(g, o)`` once, so every task holds a
contiguous slice of the global order and numbers it as it goes. A small table with each
slice's rows per group then says where the slice's part of a group begins.

Which rows share a slice depends on a sample, so two evaluations could slice
differently. The numbered rows are therefore written once to the shared checkpoint
folder, and both the result and the counts read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize

# monotonically_increasing_id() holds the partition above this many bits of row number.
ROW_BITS = 33


def dense_position(df: DataFrame, group_cols, order_cols, name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group in ``order_cols`` order.

    The order must be total within a group (ties get arbitrary but distinct positions).
    Without ``num_partitions``, Spark merges slices that turn out small.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    by = [*group_cols, *order_cols]
    sliced = df.repartitionByRange(num_partitions, *by) if num_partitions else df.repartitionByRange(*by)
    numbered = materialize(sliced.sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_slice", F.shiftright("_id", ROW_BITS))
    counts = numbered.groupBy("_slice", *group_cols).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("_slice", *group_cols, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return numbered.join(begins, ["_slice", *group_cols]).withColumn(name, F.col("_id") + F.col("_shift")).drop("_slice", "_id", "_shift")


def max_before(df: DataFrame, group_cols, order_col: str, value_col: str, name: str,
               block_size: int = 4096) -> DataFrame:
    """Add ``name``: the greatest ``value_col`` among rows of the group with a smaller ``order_col``.

    Null when no earlier row exists. Equivalent to ``max(value) over (partition by group
    order by order range between unbounded preceding and 1 preceding)``, but no window
    partition holds more than ``block_size`` order values: each block's maximum is
    aggregated (partially, on the map side), a window over the few block rows of a group
    gives what earlier blocks contribute, and a window bounded by the block adds the
    earlier rows of the same block.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    earlier_blocks = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        d.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_blk_max"))
        .select(*group_cols, "_blk", F.max("_blk_max").over(earlier_blocks).alias("_carry"))
        .where(F.col("_carry").isNotNull())
    )
    in_block = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return (
        d.join(carried, [*group_cols, "_blk"], "left")
        .withColumn(name, F.greatest(F.max(value_col).over(in_block), F.col("_carry")))
        .drop("_blk", "_carry")
    )
