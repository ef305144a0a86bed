"""Flattening indented outline reports.

An outline report encodes a tree by indentation: a label sets the value of its level and
clears every deeper level, and leaves carry the current value of each shallower level.
For level k the value at row r comes from the last labelled row at or before r whose
level is at most k (it is null when that row's level is shallower than k).

That "last row so far" is a prefix scan. It runs in bounded pieces: rows are cut into
chunks of ``chunk_rows`` consecutive rows, each chunk scans its own rows, and each chunk's
carry-in is the last qualifying row of the chunks before it, found on a table with one
row per chunk. No file has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def carry_levels(rows: DataFrame, group: Sequence[str], order: str, level: str, text: str, depth: int,
                 chunk_rows: int = 50_000) -> DataFrame:
    """Add ``lvl_0`` .. ``lvl_{depth-1}``: the current label of each level at every row.

    ``rows`` hold labelled rows only (skipped rows removed), ``order`` is a numeric row
    position within ``group``.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.col(order) / chunk_rows).cast("long"))
    entry = F.struct(F.col(order).alias("pos"), F.col(level).alias("lvl"), F.col(text).alias("txt"))
    local_w = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked
    for k in range(depth):
        local = local.withColumn(f"_loc_{k}", F.last(F.when(F.col(level) <= k, entry), ignorenulls=True).over(local_w))
    summary = chunked.groupBy(*group, "_chunk").agg(
        *[F.max(F.when(F.col(level) <= k, entry)).alias(f"_sum_{k}") for k in range(depth)]
    )
    carry_w = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *group, "_chunk",
        *[F.last(f"_sum_{k}", ignorenulls=True).over(carry_w).alias(f"_car_{k}") for k in range(depth)],
    )
    joined = local.join(carry, [*group, "_chunk"], "left")
    out = joined
    for k in range(depth):
        cur = F.coalesce(F.col(f"_loc_{k}"), F.col(f"_car_{k}"))
        out = out.withColumn(f"lvl_{k}", F.when(cur.getField("lvl") == k, cur.getField("txt")))
    return out.drop("_chunk", *[f"_{p}_{k}" for p in ("loc", "car") for k in range(depth)])
