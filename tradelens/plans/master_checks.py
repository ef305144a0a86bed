"""Checks on the master workbooks: keys that repeat and would multiply lookup rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sources import masters as M


def master_key_duplicates_frame(cells: DataFrame) -> DataFrame:
    product = M.product_rows(cells).where(F.col("item_name").isNotNull()).select(
        F.lit("Product").alias("sheet"), F.upper("item_name").alias("key"), F.col("item_name").alias("raw")
    )
    area = M.area_rows(cells).where(F.col("province") != "0").select(
        F.lit("Area").alias("sheet"), F.col("province").alias("key"), F.col("province").alias("raw")
    )
    channel_key = F.concat_ws("|", F.coalesce("sales_type", F.lit("")), F.coalesce("sub_sales_type", F.lit("")))
    channel = M.channel_rows(cells).select(F.lit("Channel").alias("sheet"), channel_key.alias("key"),
                                           channel_key.alias("raw"))
    postcode = M.postcode_rows(cells).select(F.lit("Kode Pos").alias("sheet"), F.col("postcode").alias("key"),
                                             F.col("postcode").alias("raw"))
    keys = product.unionByName(area).unionByName(channel).unionByName(postcode)
    agg = keys.groupBy("sheet", "key").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("raw").alias("variants"))
    return agg.where(F.col("rows") > 1)


def master_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master keys occurring more than once, per sheet, with their raw spellings counted."""
    return master_key_duplicates_frame(M.master_cells(spark, data_dir))
