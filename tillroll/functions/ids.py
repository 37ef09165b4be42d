"""Ordered surrogate keys without moving all rows into one partition.

A plain ``row_number()`` over an unpartitioned window sends every row to one
task. Here the rows are range-sorted across all partitions, the sorted table
is checkpointed so that a lost executor cannot change the row layout, and each
row's id is its position in its partition plus the row count of all earlier
partitions. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def with_ordered_id(df: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Append a dense zero-based ``id_col`` following the total order ``order``.

    ``order`` must be a total order over the rows (ties give an arbitrary but
    fixed order). The result is checkpointed and sorted by the id.
    """
    checkpoint_dir(df.sparkSession)
    part = "__tillroll_part"
    pos = "__tillroll_pos"
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(part),
        F.monotonically_increasing_id().alias(pos),
    ).checkpoint(eager=True)
    # Row counts per partition: a table with one row per partition.
    counts = sorted_df.groupBy(part).agg(F.count(F.lit(1)).alias("__n"),
                                         F.min(pos).alias("__first"))
    window = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        part, "__first",
        F.coalesce(F.sum("__n").over(window), F.lit(0)).alias("__offset"))
    ranked = (sorted_df.join(F.broadcast(offsets), part)
              .withColumn(id_col, (F.col(pos) - F.col("__first") + F.col("__offset"))
                          .cast("bigint"))
              .drop(part, pos, "__first", "__offset"))
    return ranked


def dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Map distinct values of ``key`` to dense 32-bit integers 0..n-1, in key order.

    Used where an algorithm needs compact integer ids (the recommender) but the
    source keys may exceed 32 bits.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    indexed = with_ordered_id(keys, [F.col(key)], index_col)
    return indexed.withColumn(index_col, F.col(index_col).cast("int"))


def with_running_total(df: DataFrame, order: list[Column], value: str, total_col: str) -> DataFrame:
    """Append the sum of ``value`` over all rows before each row in the total order ``order``.

    As with ``with_ordered_id``, rows are sorted across all partitions, and only one sum per
    partition is shared. The result is checkpointed.
    """
    checkpoint_dir(df.sparkSession)
    part, pos = "__tillroll_part", "__tillroll_pos"
    rows = df.orderBy(*order).select("*", F.spark_partition_id().alias(part),
                                     F.monotonically_increasing_id().alias(pos)).checkpoint(eager=True)
    # A table with one row per partition.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(part).agg(F.sum(value).alias("__sum")).select(
        part, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(part).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("__offset")
    return rows.join(F.broadcast(offsets), part).withColumn(total_col, total).drop(part, pos, "__offset")
