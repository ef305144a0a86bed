"""The jobs that publish sales tables: together, as a whole, and only after their checks.

Each works on a store of ``tradelens.operators.releases`` and may stop at any point without
harm to what was published before.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.operators.releases import current, promote, read_parts, read_released, stage
from tradelens.plans import sell_in, sellout
from tradelens.session import written

# columns that a rebuilt sales table may have in addition to the published one
NEW_COLUMNS_ALLOWED = {"warehouse_orders": {"dispatch_date", "delivery_date"}}
ONLINE_CUT_DAY = 15


# --------------------------------------------------------------------------- several tables together


@dataclass
class TableCheck:
    """What changes in the columns of a table that is to be promoted."""

    table: str
    added: list[str]
    dropped: list[str]
    blocked: bool


def promote_sales_tables(spark: SparkSession, store: str, tables: Mapping[str, DataFrame],
                         allowed: Mapping[str, Collection[str]] = NEW_COLUMNS_ALLOWED,
                         staged: Mapping[str, dict[str, str]] | None = None) -> tuple[bool, list[TableCheck]]:
    """Replace all published ``tables`` at once, or none if the columns of one changed in a way not ``allowed``.

    ``staged`` has the parts of tables that lie in ``store`` already, with these columns at least;
    they are published without another copy.
    """
    schemas, checks = current(spark, store).schemas, []
    for name, rows in tables.items():
        old = set(StructType.fromJson(json.loads(schemas[name])).names) if name in schemas else set(rows.columns)
        added, dropped = sorted(set(rows.columns) - old), sorted(old - set(rows.columns))
        checks.append(TableCheck(name, added, dropped, bool(dropped or set(added) - set(allowed.get(name, ())))))
    if any(c.blocked for c in checks):
        return False, checks
    promote(spark, store, {name: (rows, (staged or {}).get(name) or stage(rows, store)) for name, rows in tables.items()})
    return True, checks


def stage_sales_tables(spark: SparkSession, store: str, data_dir: str) -> tuple[dict[str, DataFrame], dict[str, dict[str, str]]]:
    """Build the four sales tables in ``store``, each written once; their rows and their parts."""
    staged = {}

    def keep(rows: DataFrame, name: str) -> DataFrame:
        staged[name] = stage(rows, store)
        return read_parts(spark, rows.schema, list(staged[name].values()))

    return sell_in.sales_tables(spark, data_dir, keep), staged


# --------------------------------------------------------------------------- sell-in as monthly files


def publish_sell_in_months(spark: SparkSession, store: str, rows: DataFrame, months: Sequence[str]) -> None:
    """Publish ``months`` ('yyyy-MM') of sell-in, each as an offline file and two online ones.

    The second online file holds the days after the 15th. A file without rows is written too. The
    months given are replaced as a whole, others stay.
    """
    label = F.date_format("month", "yyyy MM MMM")
    late = F.dayofmonth("sent_on") > ONLINE_CUT_DAY
    kind = F.when(F.col("part") == "offline", "Offline").when(late, "Online (2)").otherwise("Online (1)")
    wanted = spark.createDataFrame([(f"{m}-01",) for m in months], "month string").select(F.col("month").cast("date").alias("month"))
    files = wanted.select("month", F.explode(F.array(*[F.lit(k) for k in ("Offline", "Online (1)", "Online (2)")])).alias("kind")).select(
        "month", F.concat(label, F.lit(" "), F.col("kind")).alias("file"))
    named = rows.join(F.broadcast(wanted), "month", "left_semi").withColumn("file", F.concat(label, F.lit(" "), kind))  # a row per month
    promote(spark, store, {"sell_in": (named, stage(named, store, ["month", "file"], files))}, whole=False)


# --------------------------------------------------------------------------- each content once


def content_prints(rows: DataFrame, ignore: Collection[str]) -> DataFrame:
    """Per src_file its row count and a print of its rows: equal for equal rows in any order, repeats counted."""
    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in rows.columns if c not in {"src_file", *ignore}]
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)")).cast("string")
    return rows.groupBy("src_file").agg(F.count("*").alias("rows"), F.concat_ws(":", F.count("*"), total(0), total(1)).alias("content"))


def publish_new_payloads(spark: SparkSession, store: str, rows: DataFrame, ignore: Collection[str] = ("file_modified",)) -> DataFrame:
    """Publish the delivered files whose content was never published, under whatever name.

    Of files with equal content in one delivery the first by name counts. Their rows and the
    prints of their contents are published together, for the next delivery to know. Returns
    src_file, rows and action ('published' or 'skipped').
    """
    files = written(content_prints(rows, ignore), "prints")
    known = read_released(spark, store, "contents")
    new = files if known is None else files.join(known, "content", "left_anti")
    taken = written(new.groupBy("content").agg(F.min("src_file").alias("src_file")), "taken")
    fresh = rows.join(taken.select("src_file"), "src_file", "left_semi").select(rows.columns)
    contents, run = taken.select("content"), uuid4().hex
    promote(spark, store, {name: (table, {run: stage(table, store)[""]}) for name, table in (("rows", fresh), ("contents", contents))}, whole=False)
    action = F.when(F.col("taken"), "published").otherwise("skipped")
    return files.join(taken.select("src_file", F.lit(True).alias("taken")), "src_file", "left").select("src_file", "rows", action.alias("action"))


# --------------------------------------------------------------------------- the nightly run


@dataclass
class NightlyResult:
    """'waiting', 'current', 'refused' or 'published', with the draft's and the baseline's rows per source."""

    result: str
    draft: dict[str, int] | None
    baseline: dict[str, int]


def nightly_sell_in(spark: SparkSession, store: str, build: Callable[[], DataFrame], now: float, inputs: Mapping[str, float], limits: Mapping[str, float],
                    tolerance: float = 0.02) -> NightlyResult:
    """One slot of the nightly run; times are in hours.

    It waits while an input is older than its limit, and does nothing if the last publish is no
    older than any input. Else ``build`` gives a draft. The draft is refused if one of its sources
    (report_source) is empty or has shrunk by more than ``tolerance`` since the last publish. The
    table and its counts, the baseline of the next run, are published together.
    """
    last = read_released(spark, store, "baseline")
    stored = last.collect() if last is not None else []  # a row per source
    baseline = {r["report_source"]: r["rows"] for r in stored}
    if any(now - inputs[name] > limit for name, limit in limits.items()):
        return NightlyResult("waiting", None, baseline)
    if stored and stored[0]["published"] >= max(inputs.values()):
        return NightlyResult("current", None, baseline)
    rows = build()
    parts = stage(rows, store)
    draft = spark.read.parquet(parts[""])
    counts = {r[0]: r[1] for r in draft.groupBy("report_source").count().collect()}
    if not counts or any(counts.get(source, 0) < max(1, n * (1 - tolerance)) for source, n in baseline.items()):
        return NightlyResult("refused", counts, baseline)
    memory = spark.createDataFrame([(source, n, float(now)) for source, n in counts.items()], "report_source string, rows long, published double")
    promote(spark, store, {"primary_sales": (rows, parts), "baseline": (memory, stage(memory, store))})
    return NightlyResult("published", counts, baseline)


# --------------------------------------------------------------------------- only what is out of date


def branch_months(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Branch sell-out with the month of the files it comes from; each (chain, month) from its own files alone."""
    files = sellout.chosen_files(manifest, sellout.complete_cuts(manifest))
    return sellout.branch_sell_out_frame(rows, files, ["month"])


def publish_branch_months(spark: SparkSession, store: str, months: DataFrame, keys: DataFrame | None = None) -> None:
    """Replace the given (chain, month) of the published branch sell-out; ``keys`` may name empty ones."""
    promote(spark, store, {"branch_sell_out": (months, stage(months, store, ["chain", "month"], keys))}, whole=False)


def rebuild_stale_months(spark: SparkSession, store: str, rows: DataFrame, published_at) -> int:
    """Rebuild each (chain, month) with an extract file modified after ``published_at``. Returns how many there were.

    Only rows of their files are read, and only their folders are written.
    """
    manifest = sellout.manifest_table(rows).where("chain is not null and month is not null")
    stale = written(manifest.where(F.col("modified") > F.lit(published_at)).select("chain", "month").distinct(), "stale")
    count = stale.count()
    if count:
        files = written(manifest.join(stale, ["chain", "month"], "left_semi"), "stale-files")
        publish_branch_months(spark, store, branch_months(rows, files), stale)
    return count
