"""Reports on the warehouse's online order export: batches, months, lead times, postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions import dates as D
from tradelens.functions import numbers as N
from tradelens.plans import sell_in as S
from tradelens.sources import masters as M
from tradelens.sources.tables import read_table


def _order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "wh_order_lines")
    return lines.select("src_file", "src_row", F.to_date(D.parse_day_first("order_date")).alias("day"))


def warehouse_batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each export file by the dekad of its first order date; repeated names get _1, _2, ..."""
    rows = _order_days(spark, data_dir)
    first = rows.groupBy("src_file").agg(F.min_by(F.when(F.col("day").isNotNull(), F.col("day")),
                                                  F.when(F.col("day").isNotNull(), F.col("src_row"))).alias("first_date"))
    base = F.when(
        F.col("first_date").isNotNull(),
        F.concat(F.date_format("first_date", "yyyy-MM"), F.lit(" D"), D.dekad_index("first_date").cast("string")),
    )
    files = first.withColumn("_base", base)
    n = F.row_number().over(Window.partitionBy("_base").orderBy("src_file"))
    label = F.when(F.col("_base").isNull(), F.lit(None).cast("string")).when(n == 1, F.col("_base")).otherwise(
        F.concat(F.col("_base"), F.lit("_"), (n - 1).cast("string"))
    )
    return files.select("src_file", "first_date", label.alias("label"))


def dominant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent order month of each export file (earliest on ties), with its share of dated rows."""
    rows = _order_days(spark, data_dir).where(F.col("day").isNotNull())
    per = rows.groupBy("src_file", D.month_start("day").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
    rank_key = F.struct(F.col("rows"), F.datediff(F.lit("2999-12-31").cast("date"), F.col("month")).alias("_early"))
    agg = per.groupBy("src_file").agg(
        F.max_by(F.struct("month", "rows"), rank_key).alias("_top"), F.sum("rows").alias("_dated")
    )
    return agg.select(
        "src_file", F.col("_top.month").alias("month"), F.col("_top.rows").alias("rows"),
        (F.col("_top.rows") / F.col("_dated")).alias("share"),
    )


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to delivery per marketplace and month of order."""
    orders = S.warehouse_orders(spark, data_dir).where(F.col("created_on").isNotNull())
    days = F.datediff(F.to_date("delivery_date"), F.to_date("created_on"))
    rows = orders.select("marketplace", D.month_start("created_on").alias("month"), days.alias("days"))
    agg = rows.groupBy("marketplace", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("days").alias("delivered"),
        F.avg("days").alias("avg_days"),
        F.count_if(F.col("days") <= 3).alias("_fast"),
    )
    return agg.select("marketplace", "month", "lines", "delivered", "avg_days",
                      N.safe_ratio("_fast", "delivered").alias("within_3"))


def unmatched_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shipping postcodes of online sell-in with no postcode master row."""
    cells = M.master_cells(spark, data_dir)
    online = S.online_sell_in_frame(S.warehouse_orders(spark, data_dir), cells, keep_postcode=True)
    codes = M.postcode_rows(cells).select(F.trim("postcode").alias("postcode")).distinct()
    missing = online.select("postcode").join(codes, "postcode", "left_anti")
    return missing.groupBy("postcode").agg(F.count(F.lit(1)).alias("rows")).orderBy("postcode")
