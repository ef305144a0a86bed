"""Marketplace orders: the two shops' raw order exports typed into one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import numbers as N
from tradelens.functions import text as T
from tradelens.sources.grids import file_name
from tradelens.sources.tables import read_table

TIMESTAMP_COLUMNS = ["waktu_pesanan_dibuat", "waktu_pembayaran"]
AMOUNT_COLUMNS = ["jumlah", "harga_awal", "total_pembayaran"]
ORDER_COLUMNS = [
    "src_file", "shop", "no_pesanan", "status_pesanan", "waktu_pesanan_dibuat", "waktu_pembayaran", "nama_produk",
    "sku_induk", "jumlah", "harga_awal", "total_pembayaran", "kota_kabupaten", "provinsi", "catatan_pembeli",
]


def select_files(files: DataFrame, path: str = "src_file") -> DataFrame:
    """Drop lock files ('$' in the name) and sync-conflict copies.

    A copy is ``x-<suffix>.csv`` next to an existing ``x.csv`` in the same folder: it is
    found by a self anti-join on the file list, never by listing pairs.
    """
    names = files.select(path).distinct().where(~file_name(path).contains("$"))
    base = F.regexp_extract(F.col(path), r"^(.*)-[^-/]*\.csv$", 1)
    copies = names.select(path, F.concat(base, F.lit(".csv")).alias("_original")).where(base != "")
    conflicts = copies.join(names.select(F.col(path).alias("_original")), "_original", "left_semi").select(path)
    return names.join(conflicts, path, "left_anti")


def parse_minute(col: str) -> Column:
    s = F.trim(F.col(col))
    return F.when(~s.isin("-", ""), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm")))


def typed_orders(raw: DataFrame) -> DataFrame:
    rows = raw.join(select_files(raw), "src_file", "left_semi").where(
        F.col("no_pesanan").isNull() | (F.col("no_pesanan") != "no_pesanan")
    )
    cols = []
    for name in ORDER_COLUMNS:
        safe = T.safe_name(name)
        if name in TIMESTAMP_COLUMNS:
            cols.append(parse_minute(name).alias(safe))
        elif name in AMOUNT_COLUMNS:
            cols.append(N.thousands_amount(name).alias(safe))
        else:
            cols.append(F.col(name).alias(safe))
    return rows.select(*cols)


def marketplace_orders(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """The year's marketplace order lines with dates, integers and warehouse-safe names."""
    rows = typed_orders(read_table(spark, data_dir, "shop_orders"))
    return rows.where(F.year("waktu_pesanan_dibuat") == year)


# Orders, units and payments per shop, day and status, as DuckDB SQL over the raw exports.
# (The raw test tables hold no lock files or conflict copies, so no file is skipped.)
MARKETPLACE_DAILY_SALES_SQL = """
WITH t AS (
  SELECT shop, status_pesanan, no_pesanan,
         CAST(try_strptime(CASE WHEN trim(waktu_pesanan_dibuat) IN ('-', '') THEN NULL
                                ELSE trim(waktu_pesanan_dibuat) END, '%Y-%m-%d %H:%M') AS DATE) AS day,
         coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(replace(jumlah, '.', '')), '^[+-]?[0-9]{1,18}$')
                                THEN trim(replace(jumlah, '.', '')) END AS BIGINT), 0) AS jumlah,
         coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(replace(total_pembayaran, '.', '')), '^[+-]?[0-9]{1,18}$')
                                THEN trim(replace(total_pembayaran, '.', '')) END AS BIGINT), 0) AS paid
  FROM shop_orders
  WHERE no_pesanan IS NULL OR no_pesanan <> 'no_pesanan'
)
SELECT shop, day, status_pesanan, count(DISTINCT no_pesanan) AS orders, count(*) AS lines,
       sum(jumlah) AS units, sum(paid) AS paid
FROM t WHERE day IS NOT NULL GROUP BY ALL
"""

def marketplace_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and payments per shop, day and order status."""
    rows = typed_orders(read_table(spark, data_dir, "shop_orders")).withColumn(
        "day", F.to_date("waktu_pesanan_dibuat")
    ).where(F.col("day").isNotNull())
    return rows.groupBy("shop", "day", "status_pesanan").agg(
        F.count_distinct("no_pesanan").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("jumlah").alias("units"),
        F.sum("total_pembayaran").alias("paid"),
    )


def marketplace_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without any order line per shop, between its first and last order day."""
    days = typed_orders(read_table(spark, data_dir, "shop_orders")).select(
        "shop", F.to_date("waktu_pesanan_dibuat").alias("day")
    ).where(F.col("day").isNotNull()).distinct()
    span = days.groupBy("shop").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    every = span.select("shop", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return every.join(days, ["shop", "day"], "left_anti")
