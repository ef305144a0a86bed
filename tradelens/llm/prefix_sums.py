"""Sums over all earlier rows of a table, without moving the table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.llm.tables import settle

# monotonically_increasing_id holds the partition above these bits
PLACE_BITS = 33


def prefix_sums(rows: DataFrame, order: Sequence[Column | str], measures: dict[str, Column], within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``<name>_before`` and ``<name>_total`` for each measure (a whole number, not null).

    The first is its sum over all rows that come earlier in ``order``, the second over all rows;
    both count inside each group of ``within`` (columns without nulls). Rows are sorted once across
    the cluster. Each partition then adds up its own rows, and the totals per partition, a small
    table, say where it starts. Equal rows stand in any order.
    """
    values = rows.select("*", *[m.cast("long").alias(f"_{name}") for name, m in measures.items()])
    placed = settle(values.orderBy(*within, *order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", PLACE_BITS))
    keys = [*within, "_part"]
    totals = placed.groupBy(*keys).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in measures])
    group, earlier = Window.partitionBy(*within), Window.unboundedPreceding
    parts = totals.select(*keys, *[F.coalesce(F.sum(f"_{name}").over(group.orderBy("_part").rowsBetween(earlier, -1)), F.lit(0)).alias(f"_{name}_start") for name in measures],
                          *[F.sum(f"_{name}").over(group).alias(f"{name}_total") for name in measures])
    inside = Window.partitionBy(*keys).orderBy("_at").rowsBetween(earlier, -1)
    own = placed.select(*rows.columns, "_part", *[F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)).alias(f"_{name}_inside") for name in measures])
    sums = [c for name in measures for c in ((F.col(f"_{name}_start") + F.col(f"_{name}_inside")).alias(f"{name}_before"), F.col(f"{name}_total"))]
    return own.join(parts, keys).select(*rows.columns, *sums)
