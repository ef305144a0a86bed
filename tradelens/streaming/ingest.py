"""Incremental ingest of warehouse export files into the online order table.

New files are read with Structured Streaming's file source and a declared schema; the
checkpoint records which files were processed, so a restart resumes where it stopped.
Each micro-batch is typed and validated with the same code as the batch job and appended to
the table, so the table has as many files as the batches need, however many exports there are.
With its rows, a batch appends one row per export file that tells when it landed. Readers take
each export from the append with its newest landing, the last one where a batch was replayed,
so a file landing again replaces its earlier rows instead of adding to them, also when none of
its new rows are accepted. Each export file must land whole in one landing file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.sell_in import warehouse_orders_frame
from tradelens.streaming.landing import LANDED, newest_landing, run_landed

ORDER_TABLE_COLUMNS = [
    "source", "marketplace", "created_on", "sent_on", "order_number", "item_name", "order_status",
    "ordered_quantity", "unit_price",
]


def _write_batch(product_master: DataFrame, table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = newest_landing(batch).drop(LANDED)
        orders = warehouse_orders_frame(rows, product_master).select(*ORDER_TABLE_COLUMNS)
        landings = batch.groupBy(F.col("src_file").alias("source")).agg(F.max(f"{LANDED}.time").alias("landed"))
        append = F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex}")  # later ones are larger
        orders.unionByName(landings, allowMissingColumns=True).withColumn("append", append).write.mode("append").parquet(table_dir)

    return write


def ingest_new_files(spark: SparkSession, landing_dir: str, schema, product_master: DataFrame, table_dir: str,
                     checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Process every landing file not yet processed, then stop."""
    run_landed(spark, landing_dir, schema, checkpoint_dir, _write_batch(product_master, table_dir), files_per_batch)


def read_order_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published order table."""
    rows = spark.read.parquet(table_dir)
    newest = rows.where("landed is not null").groupBy("source").agg(F.max_by("append", F.struct("landed", "append")).alias("append"))
    return rows.where("landed is null").join(F.broadcast(newest), ["source", "append"], "left_semi").select(*ORDER_TABLE_COLUMNS)  # a row per export file


def diff_builds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Order-blind multiset comparison on the shared columns: rows whose counts differ.

    Both sides are tagged and counted in one aggregation over all columns, so null values
    compare equal and no join is needed.
    """
    cols = [c for c in a.columns if c in b.columns]
    tagged = a.select(*cols, F.lit(1).alias("_a")).unionByName(b.select(*cols, F.lit(0).alias("_a")))
    agg = tagged.groupBy(*cols).agg(
        F.count_if(F.col("_a") == 1).alias("count_a"), F.count_if(F.col("_a") == 0).alias("count_b")
    )
    return agg.where(F.col("count_a") != F.col("count_b"))
