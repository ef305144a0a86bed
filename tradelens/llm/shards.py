"""Contiguous shards of near-equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.prefix_sums import prefix_sums
from tradelens.llm.tables import settle, table

SHARDS = 24
# what a document takes besides its text, such as a length field
ROW_OVERHEAD = 8


def shards_by_size(rows: DataFrame, size: Column, order: Sequence[Column | str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with shard (int, from 0) and slot (long, the row's place in its shard, from 0).

    Rows keep their ``order``. The total of ``size`` is cut into equal lengths, and a row belongs
    to the one that holds its middle, so no shard misses its target by more than a row. Shards stay
    empty only where single rows are longer than a target. Null sizes count as 0, null keys come
    first, repeated rows each get their own slot, an empty table stays empty. Sizes that are all 0
    put every row into shard 0.
    """
    placed = prefix_sums(rows.withColumn("_size", F.coalesce(size.cast("long"), F.lit(0))), order, {"_row": F.lit(1), "_bytes": F.col("_size")})
    wide = lambda c: c.cast("decimal(38,0)")
    middle = wide(2 * F.col("_bytes_before") + F.col("_size")) * shards
    cut = F.when(F.col("_bytes_total") > 0, F.call_function("div", middle, wide(2 * F.col("_bytes_total")))).otherwise(0)
    dealt = settle(placed.select(*rows.columns, F.least(cut, F.lit(shards - 1)).cast("int").alias("shard"), "_row_before"))
    first = dealt.groupBy("shard").agg(F.min("_row_before").alias("_first"))  # a row per shard
    return dealt.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("_row_before") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in the order of doc_id; size is what it takes in its file."""
    text = F.encode("text", "UTF-8")
    sized = table(spark, folder, "documents").select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
                                                     F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    dealt = shards_by_size(sized, F.col("size"), ["doc_id", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
