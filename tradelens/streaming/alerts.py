"""Streamed alerts on the open set of unmatched ERP customers.

Each ERP report file gives the set of customers with no customer master match. The set is
summarised by an order-blind fingerprint (its size and the exact sum of its members' 64-bit
hashes), so no set is ever gathered into one row. A batch replaces the summaries of the
reports that landed in it. Events follow from the summaries alone, taken in the order of the
reports' own days, so they don't depend on how the files arrived:

- ``changed`` when the open set differs from the report before,
- ``reminder`` when it is unchanged, still open, and the day moved on,
- ``cleared`` once, when an open set becomes empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions import text as T
from tradelens.streaming.landing import newest_landing, run_landed


def unmatched_customers(lines: DataFrame, customer_master: DataFrame) -> DataFrame:
    """(src_file, key) of customers whose lines lack state or city and whose master row cannot supply both.

    Keys are (customer name, address), whitespace-collapsed and upper-cased.
    """
    fixable = customer_master.where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull()).select(
        T.norm_key("customer_name").alias("name")
    ).distinct()
    lacking = lines.where(F.col("customer_state").isNull() | F.col("customer_city").isNull()).select(
        "src_file", T.norm_key("customer_name").alias("name"), T.norm_key("customer_address").alias("address")
    )
    open_set = lacking.join(fixable, "name", "left_anti").distinct()
    return open_set.select("src_file", F.concat_ws("|", F.coalesce("name", F.lit("")), F.coalesce("address", F.lit(""))).alias("key"))


def report_summaries(lines: DataFrame, customer_master: DataFrame) -> DataFrame:
    """One row per report file: its last day, the size of its open set and the fingerprint."""
    days = lines.groupBy("src_file").agg(F.max(F.to_date("created_on")).alias("report_day"))
    zero = F.lit(0).cast("decimal(38,0)")
    prints = unmatched_customers(lines, customer_master).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("open_customers"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("fingerprint"))
    return days.join(prints, "src_file", "left").select(
        "src_file", "report_day", F.coalesce("open_customers", F.lit(0).cast("long")).alias("open_customers"),
        F.coalesce("fingerprint", zero).cast("string").alias("fingerprint"))


def events_of(summaries: DataFrame) -> DataFrame:
    """The alerts that a series of reports gives; reports without one are left out."""
    order = Window.orderBy(F.asc_nulls_first("report_day"), "src_file")  # a row per report
    before = lambda c: F.lag(c).over(order)
    told = summaries.withColumns({"_open": F.coalesce(before("open_customers"), F.lit(0)), "_print": before("fingerprint"), "_day": before("report_day")})
    event = (F.when((F.col("open_customers") == 0) & (F.col("_open") > 0), "cleared")
             .when((F.col("open_customers") > 0) & ~F.col("fingerprint").eqNullSafe(F.col("_print")), "changed")
             .when((F.col("open_customers") > 0) & (F.col("report_day") > F.col("_day")), "reminder"))
    return told.withColumn("event", event).where("event is not null").select("src_file", "report_day", "event", "open_customers", "fingerprint")


def exception_changes(spark: SparkSession, landing_dir: str, schema, customer_master: DataFrame, work_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Summarise every landed ERP report not yet processed, then stop."""
    def process(batch: DataFrame, batch_id: int) -> None:
        (report_summaries(newest_landing(batch), customer_master).repartition("src_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("src_file").parquet(os.path.join(work_dir, "reports")))

    run_landed(spark, landing_dir, schema, os.path.join(work_dir, "checkpoint"), process, files_per_batch)


def read_events(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts over all reports seen so far."""
    return events_of(spark.read.parquet(os.path.join(work_dir, "reports")).withColumn("src_file", F.col("src_file").cast("string")))
