"""Publishing: a failed check leaves production unchanged; month extracts are sorted."""

import os
import tempfile

from pyspark.sql import functions as F

from tradelens.operators import sinks


def test_publish_checked_keeps_production_on_failure(spark):
    root = tempfile.mkdtemp(prefix="publish-test-")
    target = os.path.join(root, "prod")
    good = spark.createDataFrame([(i, "x") for i in range(100)], "id long, v string")
    assert sinks.publish_checked(good, target, [sinks.volume_check(0.1), sinks.schema_check()]) == []
    small = spark.createDataFrame([(i, "y") for i in range(50)], "id long, v string")
    problems = sinks.publish_checked(small, target, [sinks.volume_check(0.1)])
    assert problems and spark.read.parquet(target).count() == 100
    wider = spark.createDataFrame([(i, "x", 1) for i in range(100)], "id long, v string, extra int")
    assert sinks.publish_checked(wider, target, [sinks.schema_check()])
    assert sinks.publish_checked(good, target, [sinks.fill_check("v", 0.95)]) == []


def test_export_by_period_sorted(spark):
    root = tempfile.mkdtemp(prefix="export-test-")
    df = spark.createDataFrame([("2025-01", 3), ("2025-01", 1), ("2025-02", 2), ("2025-01", None)], "m string, k int")
    sinks.export_by_period(df, root, "m", ["k"], fmt="parquet")
    back = spark.read.parquet(os.path.join(root, "m=2025-01"))
    assert [r["k"] for r in back.collect()] == [1, 3, None]


def test_replace_partitions_on_disk(spark):
    root = tempfile.mkdtemp(prefix="replace-test-")
    path = os.path.join(root, "t")
    spark.createDataFrame([(1, "a"), (2, "b")], "month int, v string").write.partitionBy("month").parquet(path)
    for _ in range(2):
        fresh = spark.read.parquet(path).where("month = 2").withColumn("v", F.lit("c"))
        sinks.replace_partitions_on_disk(fresh, path, ["month"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("month", "v").collect()) == [(1, "a"), (2, "c")]
