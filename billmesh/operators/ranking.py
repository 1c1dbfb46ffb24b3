"""Global row numbers without funnelling every row through one task.

``row_number()`` over a window with no partition moves all rows into one
partition. Instead the rows are range-partitioned on the sort order (Spark
samples the bounds), each partition is numbered locally, and a per-partition
offset is added from the partition sizes, which are tiny. The ranged rows are
checkpointed so the partition numbering cannot change between the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billmesh.storage import checkpoint_root


def in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``_part``, the number of the range of ``order`` that a row lies in; stored once."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based position in ``order`` across the whole DataFrame."""
    ranged = in_ranges(df, order)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(local))
        .drop("_part", "_offset")
    )
