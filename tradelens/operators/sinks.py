"""Writing published tables.

Plain Parquet has no atomic table swap, so publishing is staged: a draft is written
first, checks run on the draft, and production is overwritten only when every check
passes. A failed check leaves production as it was. Month-partitioned tables are
rewritten with dynamic partition overwrite, so only the months present in the new data
change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.session import path_exists, scratch_dir, written


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in order, cast; absent columns are null."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, schema: StructType | None = None, partition_by: Sequence[str] = ()) -> None:
    """Parquet with zstd, optionally conformed to a fixed schema and partitioned."""
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_by_period(df: DataFrame, path: str, period: str, sort_by: Sequence[str], fmt: str = "csv") -> None:
    """One extract per period, a folder of files in the order of ``sort_by``, nulls last.

    Rows are dealt out by that order, so a large period is written by several tasks; its files
    follow each other by name.
    """
    order = [F.col(period), *[F.col(c).asc_nulls_last() for c in sort_by]]
    (df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(period)
     .option("header", "true").format(fmt).save(path))


def replace_partitions_on_disk(fresh: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``fresh``.

    ``fresh`` is staged to a new folder first, because it may be derived from ``path``
    itself and Spark cannot overwrite a path it is reading.
    """
    spark = fresh.sparkSession
    staging = scratch_dir(spark, "stage")
    fresh.write.parquet(staging)
    (spark.read.parquet(staging).repartition(*partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def publish_draft(draft: DataFrame, target: str, checks: Sequence[Callable[[DataFrame, DataFrame | None], str | None]],
                  partition_by: Sequence[str] = ()) -> tuple[str, list[str]]:
    """Publish ``draft`` at ``target`` if all ``checks`` (draft, production) -> problem or None pass.

    Returns the outcome and the problems: 'refused' leaves production as it was, 'unchanged'
    means that production holds exactly these rows already, and 'published' that the draft has
    replaced it. The draft is written before it is checked, and production is copied to the
    shared folder before it is replaced.
    """
    spark = draft.sparkSession
    draft = written(draft, "draft")
    production = spark.read.parquet(target) if path_exists(spark, target) else None
    problems = [p for p in (check(draft, production) for check in checks) if p]
    if problems:
        return "refused", problems
    if production is not None:
        if draft.dtypes == production.dtypes and same_rows(draft, production):
            return "unchanged", []
        written(production, "replaced")
    write_table(draft, target, partition_by=partition_by)
    spark.catalog.refreshByPath(target)
    return "published", []


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both hold the same rows equally often, in any order."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def publish_checked(df: DataFrame, target: str, checks: Sequence[Callable[[DataFrame, DataFrame | None], str | None]],
                    partition_by: Sequence[str] = ()) -> list[str]:
    """``publish_draft``, returning the problems alone."""
    return publish_draft(df, target, checks, partition_by)[1]


def schema_check(allowed_new: Sequence[str] = ()) -> Callable[[DataFrame, DataFrame | None], str | None]:
    """No dropped columns and no unapproved new ones against production."""
    def check(draft: DataFrame, production: DataFrame | None) -> str | None:
        if production is None:
            return None
        dropped = set(production.columns) - set(draft.columns)
        added = set(draft.columns) - set(production.columns) - set(allowed_new)
        if dropped or added:
            return f"schema: dropped {sorted(dropped)}, new {sorted(added)}"
        return None
    return check


def volume_check(tolerance: float) -> Callable[[DataFrame, DataFrame | None], str | None]:
    """No empty draft and no row-count drop over ``tolerance`` against production."""
    def check(draft: DataFrame, production: DataFrame | None) -> str | None:
        n = draft.count()
        if n == 0:
            return "volume: no rows"
        if production is not None:
            old = production.count()
            if n < old * (1 - tolerance):
                return f"volume: {n} rows against {old}"
        return None
    return check


def fill_check(column: str, minimum: float, valid: Callable[[F.Column], F.Column] | None = None):
    """At least ``minimum`` of the draft's rows hold a valid ``column``."""
    def check(draft: DataFrame, production: DataFrame | None) -> str | None:
        ok = valid(F.col(column)) if valid else F.col(column).isNotNull()
        rate = draft.agg(F.avg(ok.cast("double"))).collect()[0][0]
        if rate is None or rate < minimum:
            return f"fill: {column} {rate} under {minimum}"
        return None
    return check
