"""Reading the text tables and cutting lineage at shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root, scratch_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries that are put together and run in the block go when each ends.

    Spark keeps them until the driver's next full garbage collection otherwise, so those of many
    short steps add up on the executors' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the folder of ``spark.checkpoint.dir``.

    The files are shared by all executors, so nothing is recomputed or lost when one goes.
    Spark removes them with the DataFrame where its cleaner is set to do so. Shuffle files that
    only this computation needed are removed at once.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint()  # the setting holds for DataFrames made under it


def row_count(df: DataFrame) -> int:
    """Rows of ``df``, counted without leaving shuffle files behind."""
    with shuffles_removed(df.sparkSession):
        return df.count()


@contextmanager
def kept_while(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a Parquet table in the shared folder, for as long as the block runs.

    Smaller than what ``settle`` keeps, and gone at once afterwards; what is made of it must be
    settled inside the block.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "kept")
    with shuffles_removed(spark):
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


# ids and a few numbers beside them: what is sent to every executor stays under about 32 MB;
# the driver needs several times as much while it sends them
BROADCAST_ROWS = 1_000_000
ROWS_PER_PARTITION = 50_000


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has so many narrow ``rows``, in no more partitions than they need."""
    return df.coalesce(1 + rows // ROWS_PER_PARTITION)


def small(narrow: DataFrame) -> DataFrame:
    """Settled, ``narrow`` rows, marked to be sent to every executor if there are few enough.

    What is joined to them then need not be shuffled; with more rows Spark joins as it sees fit.
    """
    return F.broadcast(narrow) if row_count(narrow) <= BROADCAST_ROWS else narrow
