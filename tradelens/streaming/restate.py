"""Streamed sell-out with late restatements.

Chains resend overlapping extracts; for each series (chain, centre, measure) and date the
newest extract holding that date wins, whatever order the files arrive in. The job keeps the
daily totals of every extract file, and every micro-batch

1. replaces the totals of the files that landed (the newest landing of each), and
2. rebuilds the months that these files have or had dates in, from the totals of all files.

The totals lie in a folder per month and file, so only those of the months at hand are read.
Both steps give the same result when a batch is replayed. No watermark is used, since a
watermark would drop exactly the late corrections this job exists for. Files and months also
get one row marked as absent, so that those left without rows replace the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import dates as D
from tradelens.functions import numbers as N
from tradelens.plans.sellout import file_manifest, merged_window_rows
from tradelens.session import path_exists, written
from tradelens.streaming.landing import LANDED, newest_landing, run_landed

TOTAL_KEYS = ["chain", "dc", "measure", "date", "kode_branch", "plu"]


def _daily_totals(rows: DataFrame, *more: str) -> DataFrame:
    zero = F.lit(0).cast("long")
    return rows.groupBy(*more, "chain", "dc", F.col("kind").alias("measure"), "date", "kode_branch", "plu").agg(
        F.coalesce(F.sum(N.whole_number("measure")), zero).alias("total"), F.count(F.lit(1)).alias("rows")
    ).withColumn("month", D.month_start("date"))


TOTALS = ("chain string, dc string, measure string, date date, kode_branch string, plu string, total long, rows long, "
          "end date, present boolean, month date, src_file string")
PUBLISHED = "chain string, dc string, measure string, date date, kode_branch string, plu string, total long, rows long, present boolean, month date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path``; none before anything was written."""
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return stored.where("present")


def _replace(rows: DataFrame, keys: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``keys`` names by its columns; those without rows keep a mark only."""
    names = keys.columns
    marks = keys.withColumn("present", F.lit(False))
    (rows.withColumn("present", F.lit(True)).unionByName(marks, allowMissingColumns=True).hint("rebalance", *names)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path))


def _process(spark: SparkSession, published_dir: str, totals_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        # the dates that each file holds are few beside its rows: they are parsed and checked here, once each
        held = written(batch.select("src_file", LANDED, "file_modified", "tgl").distinct(), "held-dates")
        files = [r[0] for r in held.select("src_file").distinct().collect()]  # a name per file of one batch
        if not files:
            return
        manifest = file_manifest(held).select("src_file", "chain", "dc", F.col("measure").alias("kind"), "start", "end")
        dates = newest_landing(held).join(F.broadcast(manifest), "src_file").withColumn("date", D.parse_indonesian_short("tgl")).where("date between start and end")
        dates = written(dates.select("src_file", LANDED, "tgl", "chain", "dc", "kind", "end", "date").distinct(), "dates")
        fresh = _daily_totals(batch.join(F.broadcast(dates), ["src_file", LANDED, "tgl"]), "src_file", "end")
        before = _table(spark, totals_dir, TOTALS).where(F.col("src_file").isin(files))
        touched = written(before.select("month", "src_file").union(dates.select(D.month_start("date"), "src_file")).distinct(), "touched-months")
        _replace(fresh, touched, totals_dir)

        months = touched.select("month").distinct()
        listed = [r[0] for r in months.collect()]
        totals = _table(spark, totals_dir, TOTALS).where(F.col("month").isin(listed))
        series = ["chain", "dc", "measure", "date"]
        holders = written(totals.select(*series, "end", "src_file").distinct(), "holders")
        winner = holders.groupBy(*series).agg(F.max(F.struct("end", "src_file")).alias("win")).select(*series, F.col("win.src_file").alias("src_file"))
        rebuilt = totals.join(winner, [*series, "src_file"], "left_semi").select(*TOTAL_KEYS, "total", "rows", "month")
        _replace(rebuilt, months, published_dir)

    return run


def restate_periods(spark: SparkSession, landing_dir: str, schema, published_dir: str, work_dir: str,
                    files_per_batch: int | None = None) -> None:
    """Process every landed extract file not yet processed, then stop.

    ``work_dir`` holds the stream checkpoint and the daily totals of each file.
    """
    run_landed(spark, landing_dir, schema, os.path.join(work_dir, "checkpoint"),
               _process(spark, published_dir, os.path.join(work_dir, "file-totals")), files_per_batch)


def read_published(spark: SparkSession, published_dir: str) -> DataFrame:
    return _table(spark, published_dir, PUBLISHED).select(*TOTAL_KEYS, "total", "rows")


def batch_totals(rows: DataFrame) -> DataFrame:
    """The same daily totals computed in one batch over all rows (the stream's expected result)."""
    return _daily_totals(merged_window_rows(rows, file_manifest(rows))).select(*TOTAL_KEYS, "total", "rows")
