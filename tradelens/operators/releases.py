"""Publishing tables together, so that readers see all of them change at once or not at all.

Every part of a table (the whole table, or one of its months) is written to a new folder. A
release is a small numbered file that names the folder of every part; the newest one is what
readers see. It is written last, under a name that only one publisher can take. A run that stops
before that changes nothing, and the folders of earlier releases stay as copies.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass
class Release:
    """What a store holds: per table its schema (as JSON) and the folder of each part."""

    number: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    parts: dict[str, dict[str, str]] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def current(spark: SparkSession, store: str) -> Release:
    """The newest release of ``store``; an empty one before the first."""
    files, folder = _files(spark, f"{store}/releases")
    if not files.exists(folder):
        return Release()
    numbers = [int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()]
    if not numbers:
        return Release()
    text = spark.read.text(f"{store}/releases/{max(numbers):09d}", wholetext=True).first()[0]
    return Release(**json.loads(text))


def stage(rows: DataFrame, store: str, by: Sequence[str] = (), keys: DataFrame | None = None) -> dict[str, str]:
    """Write ``rows`` to a new folder; the folders of its parts by name. Nothing is published yet.

    Parts are the combinations of the columns ``by``, named by their values with a slash between
    them. ``keys`` names further ones, which are written without rows.
    """
    spark, path = rows.sparkSession, f"{store}/parts/{uuid4().hex}"
    marked = rows.withColumn("_present", F.lit(True))
    if not by:
        marked.write.parquet(path)
        return {"": path}
    if keys is not None:
        marked = marked.unionByName(keys.select(*by).distinct().withColumn("_present", F.lit(False)), allowMissingColumns=True)
    # the columns stay in the files as well, since each folder is read by itself
    named = marked.withColumns({f"_{c}": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in by})
    named.write.partitionBy(*[f"_{c}" for c in by]).parquet(path)
    files, folder = _files(spark, path)
    found = [("", folder)]
    for _ in by:
        found = [(f"{name}/{unquote(f.getPath().getName().split('=', 1)[1])}", f.getPath()) for name, above in found for f in files.listStatus(above) if f.isDirectory()]
    return {name[1:]: place.toString() for name, place in found}


def promote(spark: SparkSession, store: str, tables: dict[str, tuple[DataFrame, dict[str, str]]], whole: bool = True) -> Release:
    """Publish staged parts of several tables at once; ``tables`` has the rows and parts of each.

    With ``whole`` the parts are all that their tables have from now on; else they replace parts of
    the same name and the others stay. Fails if another publisher was faster.
    """
    old = current(spark, store)
    schemas = old.schemas | {name: rows.schema.json() for name, (rows, _) in tables.items()}
    parts = old.parts | {name: ({} if whole else old.parts.get(name, {})) | staged for name, (_, staged) in tables.items()}
    new = Release(old.number + 1, schemas, parts)
    files, draft = _files(spark, f"{store}/drafts/{uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(new.__dict__).encode()))
    out.close()
    _, target = _files(spark, f"{store}/releases/{new.number:09d}")
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"release {new.number} of {store} was published by another run")
    return new


def read_released(spark: SparkSession, store: str, table: str, only: Sequence[str] | None = None) -> DataFrame | None:
    """The published rows of ``table``, or of its parts ``only``; None before it was published."""
    release = current(spark, store)
    if table not in release.parts:
        return None
    schema = StructType.fromJson(json.loads(release.schemas[table]))
    return read_parts(spark, schema, [path for part, path in release.parts[table].items() if only is None or part in only])


def read_parts(spark: SparkSession, schema: StructType, folders: Sequence[str]) -> DataFrame:
    """The rows of staged parts, with the columns of ``schema``."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType(schema.fields).add("_present", "boolean")).parquet(*folders).where("_present").drop("_present")
