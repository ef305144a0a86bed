"""Ordering helpers that stay distributed.

A ``row_number`` over a window without ``partitionBy`` moves every row into one task. Here
the rows are sorted once across the cluster and written down with their place, and a small
table of counts per partition turns places into ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.session import written

# monotonically_increasing_id holds the partition above these bits and the row's place below
PLACE_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` across the whole table.

    Every number from 1 to the row count occurs once. ``order`` should be a total order (add
    tie-break columns) where the numbering of ties matters.
    """
    placed = written(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    partition = F.shiftright("_at", PLACE_BITS)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(partition.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))  # a row per partition
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.withColumn("_pid", partition).join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + place + 1).cast("int")).drop("_pid", "_at", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column.

    ``orderBy().limit(k)`` runs as a per-partition top-k and a merge of k rows per
    partition, so only ``k`` rows per partition ever move.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
