"""Export files as they land, for streamed jobs.

A landing file holds the rows of one or more export files (``src_file``). The same export may
land again, unchanged or with newer content; its newest landing counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED = "_landed"


def run_landed(spark: SparkSession, landing_dir: str, schema, checkpoint_dir: str, process: Callable[[DataFrame, int], None],
               files_per_batch: int | None = None) -> None:
    """Give every landing file not yet processed to ``process`` (rows, batch id), then stop."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    landed = F.struct(F.col("_metadata.file_modification_time").alias("time"), F.col("_metadata.file_path").alias("path"))
    query = (reader.load(landing_dir).withColumn(LANDED, landed).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def newest_landing(batch: DataFrame) -> DataFrame:
    """The rows of each export file's newest landing in the batch."""
    # the filter on the count keeps this aggregate in the plan, so few rows are left to sort for the newest
    landings = batch.groupBy("src_file", LANDED).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0)
    newest = landings.groupBy("src_file").agg(F.max(LANDED).alias(LANDED))
    return batch.join(F.broadcast(newest), ["src_file", LANDED], "left_semi")  # a row per file of one batch
