"""Sell-out: what retail chains sold to shoppers, from branch-level extracts.

Chains deliver one extract per measure (Value or Qty), distribution centre and cut of a
month; a month usually has a cut to the 18th and a full-month cut, and some cuts lack
one of the two measure files. Version choice runs on a small file manifest first (one
row per extract file); rows are then read only for the chosen files, through a
semi-join on the file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions import dates as D
from tradelens.functions import numbers as N
from tradelens.functions import text as T
from tradelens.operators.lookups import first_per_key, lookup
from tradelens.operators.sinks import export_by_period
from tradelens.session import scratch_dir, written
from tradelens.sources import masters as M
from tradelens.sources.grids import file_name
from tradelens.sources.tables import read_table

# Extract file names: <chain>_<Value|Qty>_<yyyymmdd start>_sd_<yyyymmdd end>_<dc>.csv
EXTRACT_NAME = r"^(.+?)_(Value|Qty)_(\d{8})_sd_(\d{8})_(.+)$"
# Product category by the first keyword found in the product text (case-sensitive).
CATEGORY_RULES = [
    ("B.LOT", "BODY LOTION"),
    ("B.WSH", "BODY WASH"),
    ("DEO", "DEODORANT"),
    ("EDT W", "WOMEN PARFUME & EDT"),
    ("EDT M", "MEN PARFUME & EDT"),
    ("H.CRM", "HAND CREAM"),
    ("F.CARE", "FACE CARE"),
    ("HAIR", "HAIR CARE"),
]
BUNDLE_MARK = "PLU K"
BRANCH_KEYS = ["chain", "date", "kode_branch", "branch_name", "plu", "descp"]


def sellout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chain_sellout")


# --------------------------------------------------------------------------- manifest


def file_manifest(rows: DataFrame) -> DataFrame:
    """One row per extract file: chain, measure, window, month and centre from its name."""
    # The filter on the count keeps this per-file aggregate in the plan, so names are
    # parsed once per file rather than once per row.
    files = rows.groupBy("src_file").agg(
        F.max("file_modified").alias("modified"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("rows") > 0)
    stem = F.regexp_replace(file_name("src_file"), r"\.csv$", "")
    ok = stem.rlike(EXTRACT_NAME)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(stem, EXTRACT_NAME, i))

    start = F.try_to_date(part(3), "yyyyMMdd")
    return files.select(
        "src_file",
        part(1).alias("chain"),
        part(2).alias("measure"),
        start.alias("start"),
        F.try_to_date(part(4), "yyyyMMdd").alias("end"),
        D.month_start(start).alias("month"),
        part(5).alias("dc"),
        "modified",
        "rows",
    )


def manifest_table(rows: DataFrame) -> DataFrame:
    """The manifest written as a small table: rows joined to it by file are then not shuffled by file name."""
    return written(file_manifest(rows), "manifest")


# Extract-file manifest from file names, as DuckDB SQL over the raw sell-out table.
SELLOUT_FILE_MANIFEST_SQL = """
WITH f AS (
  SELECT src_file, max(file_modified) AS modified, count(*) AS rows,
         regexp_replace(regexp_extract(src_file, '[^/]*$'), '\\.csv$', '') AS stem
  FROM chain_sellout GROUP BY src_file
), p AS (
  SELECT *, regexp_matches(stem, '^(.+?)_(Value|Qty)_(\\d{8})_sd_(\\d{8})_(.+)$') AS ok FROM f
)
SELECT src_file,
       CASE WHEN ok THEN regexp_extract(stem, '^(.+?)_(Value|Qty)_(\\d{8})_sd_(\\d{8})_(.+)$', 1) END AS chain,
       CASE WHEN ok THEN regexp_extract(stem, '^(.+?)_(Value|Qty)_(\\d{8})_sd_(\\d{8})_(.+)$', 2) END AS measure,
       CASE WHEN ok THEN CAST(try_strptime(regexp_extract(stem, '_(\\d{8})_sd_', 1), '%Y%m%d') AS DATE) END AS start,
       CASE WHEN ok THEN CAST(try_strptime(regexp_extract(stem, '_sd_(\\d{8})_', 1), '%Y%m%d') AS DATE) END AS "end",
       CASE WHEN ok THEN CAST(date_trunc('month', try_strptime(regexp_extract(stem, '_(\\d{8})_sd_', 1), '%Y%m%d'))
         AS DATE) END AS month,
       CASE WHEN ok THEN regexp_extract(stem, '^(.+?)_(Value|Qty)_(\\d{8})_sd_(\\d{8})_(.+)$', 5) END AS dc,
       modified, rows
FROM p
"""

# Category of each distinct product text by the ordered keyword rules, as DuckDB SQL.
CLASSIFY_SELLOUT_PRODUCTS_SQL = """
SELECT descp,
       CASE WHEN contains(descp, 'B.LOT') THEN 'BODY LOTION'
            WHEN contains(descp, 'B.WSH') THEN 'BODY WASH'
            WHEN contains(descp, 'DEO') THEN 'DEODORANT'
            WHEN contains(descp, 'EDT W') THEN 'WOMEN PARFUME & EDT'
            WHEN contains(descp, 'EDT M') THEN 'MEN PARFUME & EDT'
            WHEN contains(descp, 'H.CRM') THEN 'HAND CREAM'
            WHEN contains(descp, 'F.CARE') THEN 'FACE CARE'
            WHEN contains(descp, 'HAIR') THEN 'HAIR CARE' END AS category,
       contains(descp, 'PLU K') AS bundle,
       count(*) AS rows
FROM chain_sellout GROUP BY descp
"""

def sellout_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of chain sell-out extracts derived from the file names."""
    return file_manifest(sellout_rows(spark, data_dir))


def complete_cuts(manifest: DataFrame, end_day: int | None = None) -> DataFrame:
    """Per (chain, dc, month): the newest cut holding both a Value and a Qty file.

    ``end_day`` restricts the candidates to cuts ending on that day of the month.
    """
    m = manifest
    if end_day is not None:
        m = m.where(F.dayofmonth("end") == end_day)
    cuts = m.groupBy("chain", "dc", "month", "end").agg(
        F.max(F.when(F.col("measure") == "Value", F.col("src_file"))).alias("value_file"),
        F.max(F.when(F.col("measure") == "Qty", F.col("src_file"))).alias("qty_file"),
    )
    complete = F.col("value_file").isNotNull() & F.col("qty_file").isNotNull()
    per_month = cuts.groupBy("chain", "dc", "month").agg(
        F.max(F.when(complete, F.col("end"))).alias("cut_end"),
        F.max_by(F.struct("value_file", "qty_file"), F.when(complete, F.col("end"))).alias("_files"),
        F.max(F.when(~complete, F.col("end"))).alias("_partial_end"),
    )
    return per_month.where(F.col("cut_end").isNotNull()).select(
        "chain", "dc", "month", "cut_end",
        F.col("_files.value_file").alias("value_file"),
        F.col("_files.qty_file").alias("qty_file"),
        F.coalesce(F.col("_partial_end") > F.col("cut_end"), F.lit(False)).alias("newer_partial"),
    )


def latest_complete_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chain, centre and month the newest cut with both a Value and a Qty file."""
    return complete_cuts(sellout_file_manifest(spark, data_dir))


def chosen_files(manifest: DataFrame, cuts: DataFrame) -> DataFrame:
    """(src_file, chain, dc, measure, month) of the files the chosen cuts name."""
    names = cuts.select(F.explode(F.array("value_file", "qty_file")).alias("src_file"))
    return manifest.join(names, "src_file", "left_semi").select("src_file", "chain", "dc", "measure", "month")


# --------------------------------------------------------------------------- rows of chosen files


def store_and_stock_feeds_frame(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    files = chosen_files(manifest, complete_cuts(manifest)).select("src_file")
    return rows.join(files, "src_file", "left_semi")


def store_and_stock_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows, unchanged, of the newest complete cut of each month."""
    rows = sellout_rows(spark, data_dir)
    return store_and_stock_feeds_frame(rows, manifest_table(rows))


def branch_sell_out_frame(rows: DataFrame, files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily value and quantity per branch and product from the given (chosen) files.

    Files that differ in the columns ``by`` are added up apart.

    One aggregation computes both measures: a key missing from one measure, or whose
    values are all null, gets 0 for it, which is what a full outer join of two separate
    sums with zero fill gives, without a second shuffle.
    """
    keys = [*by, *BRANCH_KEYS]
    kinds = files.select("src_file", *by, "chain", F.col("measure").alias("kind"))
    tagged = rows.join(kinds, "src_file").where(~F.col("descp").contains(BUNDLE_MARK)).select(
        *by, "chain",
        D.parse_indonesian_short("tgl").alias("date"),
        "kode_branch", "branch_name", "plu", "descp", "kind",
        N.whole_number("measure").alias("amount"),
    )
    keyed = tagged.where(F.greatest(*[F.col(k).isNull() for k in BRANCH_KEYS]) == F.lit(False))
    zero = F.lit(0).cast("long")
    sums = keyed.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "Value", F.col("amount"))), zero).alias("value"),
        F.coalesce(F.sum(F.when(F.col("kind") == "Qty", F.col("amount"))), zero).alias("qty"),
        F.count_if(F.col("kind").isin("Value", "Qty")).alias("_n"),
    )
    return sums.where((F.col("_n") > 0) & (F.col("value") != F.col("qty"))).drop("_n")


def branch_sell_out_rows(spark: SparkSession, data_dir: str, end_day: int | None = None) -> DataFrame:
    rows = sellout_rows(spark, data_dir)
    manifest = manifest_table(rows)
    return branch_sell_out_frame(rows, chosen_files(manifest, complete_cuts(manifest, end_day)))


def branch_sell_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sell-out value and quantity per branch and product from the newest complete cut."""
    return branch_sell_out_rows(spark, data_dir)


# --------------------------------------------------------------------------- chain sales


def category_of(col: Column | str) -> Column:
    return T.first_keyword(col, CATEGORY_RULES)


def chain_sales_frame(branch: DataFrame, cells: DataFrame) -> DataFrame:
    products = first_per_key(
        M.product_rows(cells).select(F.upper(F.trim("item_name")).alias("key"), "row_no", "brand"),
        ["key"], ["row_no"],
    )
    rows = branch.withColumn("_key", F.upper(F.trim("descp"))).withColumn("category", category_of("descp"))
    rows = lookup(rows, products, [("_key", "key")], ["brand"], null_safe=False)
    rows = rows.where(F.col("date").isNotNull() & F.col("kode_branch").isNotNull() & F.col("category").isNotNull())
    return rows.select(
        "date",
        F.col("kode_branch").alias("branch"),
        "brand",
        "category",
        F.col("descp").alias("product"),
        F.col("value").cast("double").alias("value_idr"),
        F.col("qty").cast("double").alias("value_qty"),
        F.col("chain").alias("account"),
    )


def chain_sales_rows(spark: SparkSession, data_dir: str, end_day: int | None = None) -> DataFrame:
    return chain_sales_frame(branch_sell_out_rows(spark, data_dir, end_day), M.master_cells(spark, data_dir))


def chain_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain sell-out in the common 8-column layout with brand and category."""
    return chain_sales_rows(spark, data_dir)


def uncategorised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch sell-out rows that chain_sales drops because no category keyword matched."""
    return branch_sell_out(spark, data_dir).where(category_of("descp").isNull())


def classify_sellout_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every distinct sell-out product text, with its row count."""
    rows = sellout_rows(spark, data_dir)
    return rows.groupBy("descp").agg(F.count(F.lit(1)).alias("rows")).select(
        "descp", category_of("descp").alias("category"), F.col("descp").contains(BUNDLE_MARK).alias("bundle"), "rows"
    )


def sellout_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and quantity per account, category and month, with the category's share of the month."""
    sales = chain_sales(spark, data_dir)
    agg = sales.groupBy("account", D.month_start("date").alias("month"), "category").agg(
        F.sum("value_idr").alias("value_idr"),
        F.sum("value_qty").alias("value_qty"),
        F.count_distinct("branch").alias("branches"),
    )
    total = F.sum("value_idr").over(Window.partitionBy("account", "month"))
    return agg.withColumn("value_share", N.safe_ratio(F.col("value_idr"), total))


def branch_sellout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sell-out per branch with the change from the branch's previous calendar month."""
    branch = branch_sell_out(spark, data_dir)
    monthly = branch.groupBy("chain", "kode_branch", D.month_start("date").alias("month")).agg(
        F.sum("value").alias("value"), F.sum("qty").alias("qty")
    )
    prev = monthly.select(
        "chain", "kode_branch", F.add_months("month", 1).alias("month"), F.col("value").alias("prev_value")
    )
    out = monthly.join(prev, ["chain", "kode_branch", "month"], "left")
    change = F.when(F.col("prev_value") != 0, (F.col("value") - F.col("prev_value")) / F.col("prev_value"))
    return out.select("chain", "kode_branch", "month", "value", "qty", "prev_value", change.alias("change"))


def monthly_extracts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write branch sell-out as one sorted extract per month (to a new folder without ``path``), and read it back."""
    path = path or scratch_dir(spark, "extracts")
    rows = branch_sell_out(spark, data_dir).withColumn("month", D.month_start("date"))
    export_by_period(rows, path, "month", ["date", "kode_branch", "plu"], "parquet")
    return spark.read.schema(rows.schema).parquet(path).select(
        "month", "chain", "date", "kode_branch", "branch_name", "plu", "descp", "value", "qty")


def recent_dekads(as_of: str, n: int = 3) -> list[tuple[str, str]]:
    """(start, end) of the dekad holding ``as_of`` (clipped to it) and the n-1 whole dekads before."""
    import calendar
    import datetime as dt

    day = dt.date.fromisoformat(as_of)
    out = []
    cur_end = day
    for _ in range(n):
        k = min((cur_end.day - 1) // 10 + 1, 3)
        start = cur_end.replace(day=(k - 1) * 10 + 1)
        if not out:
            end = day
        else:
            end = cur_end.replace(day=calendar.monthrange(cur_end.year, cur_end.month)[1]) if k == 3 else \
                cur_end.replace(day=k * 10)
        out.append((start.isoformat(), end.isoformat()))
        cur_end = start - dt.timedelta(days=1)
    return out


def recent_dekad_sellout(spark: SparkSession, data_dir: str, as_of: str = "2025-01-25", n: int = 3) -> DataFrame:
    """Branch sell-out of the last ``n`` dekads as of a date, the newest clipped to that date."""
    branch = branch_sell_out(spark, data_dir)
    period_start, period_end = None, None
    for start, end in recent_dekads(as_of, n):
        inside = (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date"))
        s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
        period_start = F.when(inside, s) if period_start is None else period_start.when(inside, s)
        period_end = F.when(inside, e) if period_end is None else period_end.when(inside, e)
    tagged = branch.select(period_start.alias("period_start"), period_end.alias("period_end"), "chain",
                           "kode_branch", "value", "qty").where(F.col("period_start").isNotNull())
    return tagged.groupBy("period_start", "chain", "kode_branch").agg(
        F.first("period_end").alias("period_end"), F.sum("value").alias("value"), F.sum("qty").alias("qty")
    ).select("period_start", "period_end", "chain", "kode_branch", "value", "qty")


# --------------------------------------------------------------------------- overlapping windows


def merged_window_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each (series, date) takes all its rows from the newest file holding that date.

    The winner is chosen on distinct (series, date, file) candidates, a table far smaller
    than the rows, and the rows are then kept by a semi-join on (file, date). The
    manifest's measure kind is returned as ``kind`` beside the row's own ``measure`` text.
    """
    m = manifest.select("src_file", "chain", "dc", F.col("measure").alias("kind"), "start", "end", "month")
    dated = rows.join(m, "src_file").withColumn("date", D.parse_indonesian_short("tgl")).where(
        F.col("date").isNotNull()
    )
    candidates = dated.where((F.col("date") >= F.col("start")) & (F.col("date") <= F.col("end"))).select(
        "chain", "dc", "kind", "date", "end", "src_file"
    ).distinct()
    winners = candidates.groupBy("chain", "dc", "kind", "date").agg(
        F.max(F.struct("end", "src_file")).getField("src_file").alias("src_file")
    )
    return dated.join(winners.select("src_file", "date"), ["src_file", "date"], "left_semi")


def merge_sellout_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """From overlapping extracts, each date keeps all its rows from the newest file holding it."""
    rows = sellout_rows(spark, data_dir)
    merged = merged_window_rows(rows, manifest_table(rows))
    return merged.select("src_file", "date", "row_no", "kode_branch", "plu", "descp", "measure")


def dekad_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out quantity per chain, product and dekad from the merged Qty extracts."""
    rows = sellout_rows(spark, data_dir)
    merged = merged_window_rows(rows, manifest_table(rows)).where(F.col("kind") == "Qty")
    qty = merged.select("chain", "date", "plu", N.whole_number("measure").alias("qty")).where(F.col("qty").isNotNull())
    return qty.groupBy("chain", D.dekad_start("date").alias("dekad_start"), "plu").agg(
        F.sum("qty").alias("qty"),
        F.count_distinct("date").cast("int").alias("days"),
        F.first(D.dekad_end("date")).alias("dekad_end"),
        F.first(D.dekad_index("date")).alias("dekad"),
    ).select("chain", "dekad_start", "dekad_end", "dekad", "plu", "qty", "days")


def day_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without merged sell-out rows per extract series, through the last day its files cover."""
    rows = sellout_rows(spark, data_dir)
    manifest = manifest_table(rows)
    series = manifest.where(F.col("month").isNotNull()).groupBy(
        "chain", "dc", F.col("measure"), "month"
    ).agg(F.max("end").alias("through"))
    days = series.select(
        "chain", "dc", "measure", "month", F.explode(F.sequence(F.col("month"), F.col("through"))).alias("day")
    )
    covered = merged_window_rows(rows, manifest).select(
        "chain", "dc", F.col("kind").alias("measure"), "month", F.col("date").alias("day")
    ).distinct()
    return days.join(covered, ["chain", "dc", "measure", "month", "day"], "left_anti")


def window_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract's row dates against the window its name states."""
    rows = sellout_rows(spark, data_dir)
    manifest = manifest_table(rows)
    dated = rows.select("src_file", D.parse_indonesian_short("tgl").alias("date"))
    stats = dated.join(manifest.select("src_file", "start", "end"), "src_file").groupBy(
        "src_file"
    ).agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("date").cast("int").alias("days"),
        F.count_if((F.col("date") < F.col("start")) | (F.col("date") > F.col("end"))).alias("outside"),
        F.count_if(F.col("date").isNull()).alias("bad_dates"),
    )
    out = manifest.select("src_file", "start", "end").join(stats, "src_file", "left").select(
        "src_file", "start", "end", "min_date", "max_date",
        F.coalesce("days", F.lit(0)).alias("days"),
        (F.datediff("end", "start") + 1).cast("int").alias("expected"),
        F.coalesce("outside", F.lit(0).cast("long")).alias("outside"),
        F.coalesce("bad_dates", F.lit(0).cast("long")).alias("bad_dates"),
    )
    ok = (
        (F.col("min_date") == F.col("start")) & (F.col("max_date") == F.col("end"))
        & (F.col("days") == F.col("expected")) & (F.col("outside") == 0) & (F.col("bad_dates") == 0)
    )
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def latest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract series and month, the snapshot file with the latest end inside the month."""
    manifest = sellout_file_manifest(spark, data_dir)
    eligible = D.month_start("end") == F.col("month")
    order = F.struct("end", "modified", "src_file")
    agg = manifest.groupBy("chain", "dc", "measure", "month").agg(
        F.max(F.when(eligible, order)).alias("_win"), F.count(F.lit(1)).alias("_files")
    )
    return agg.where(F.col("_win").isNotNull()).select(
        "chain", "dc", "measure", "month",
        F.col("_win.src_file").alias("src_file"),
        F.col("_win.end").alias("end"),
        (F.col("_files") - 1).alias("superseded"),
    )


# --------------------------------------------------------------------------- publishing checks


def replace_partitions(history: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """History rows whose key has no fresh row, plus every fresh row (idempotent)."""
    fresh_keys = fresh.select(*keys).distinct()
    return history.join(fresh_keys, keys, "left_anti").unionByName(fresh)


def lost_partitions(production: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys production holds and the new build lacks, with production's row count."""
    counts = production.groupBy(*keys).agg(F.count(F.lit(1)).alias("production_rows"))
    return counts.join(new.select(*keys).distinct(), keys, "left_anti")


def replace_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each (account, month) present in fresh sell-out and keep all other history.

    History is the sell-out as of the cut to the 18th; fresh is the newest complete cut of
    the even-numbered months.
    """
    month = D.month_start("date").alias("month")
    history = chain_sales_rows(spark, data_dir, end_day=18).withColumn("month", month)
    fresh = chain_sales(spark, data_dir).withColumn("month", month).where(F.month("date") % 2 == 0)
    return replace_partitions(history, fresh, ["account", "month"]).drop("month")


def lost_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """(account, month) pairs production has and a build without each account's latest month lacks."""
    production = chain_sales(spark, data_dir).withColumn("month", D.month_start("date"))
    latest = production.groupBy("account").agg(F.max("month").alias("_latest"))
    new = production.join(latest, "account").where(F.col("month") != F.col("_latest")).drop("_latest")
    return lost_partitions(production, new, ["account", "month"])


def feed_freshness(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31 00:00:00",
                   limit_hours: dict[str, float] | None = None, default_limit: float = 30.0) -> DataFrame:
    """Age of the newest extract per chain against its limit, as of a given instant."""
    manifest = sellout_file_manifest(spark, data_dir)
    newest = manifest.groupBy("chain").agg(F.max("modified").alias("newest"))
    limit = F.lit(default_limit).cast("double")
    for chain, hours in (limit_hours or {}).items():
        limit = F.when(F.col("chain") == chain, F.lit(float(hours))).otherwise(limit)
    def seconds(c: Column) -> Column:
        return c.cast("timestamp").cast("double")

    age = (seconds(F.lit(as_of).cast("timestamp_ntz")) - seconds(F.col("newest"))) / 3600.0
    return newest.select("chain", "newest", age.alias("age_hours"), limit.alias("limit_hours")).withColumn(
        "fresh", F.col("age_hours") <= F.col("limit_hours")
    )


def sellin_vs_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units shipped to customers against units sold by retail chains, per brand and month.

    Both sides are tagged and summed in one aggregation, so a brand-month present on only
    one side gets 0 for the other without a full outer join.
    """
    from tradelens.plans.sell_in import primary_sales_full

    brand = F.upper(F.trim("brand"))
    sin = primary_sales_full(spark, data_dir).select(
        "month", brand.alias("brand"), F.col("quantity").alias("_in"), F.lit(None).cast("double").alias("_out")
    ).where(F.col("brand") != "")
    sout = chain_sales(spark, data_dir).select(
        D.month_start("date").alias("month"), brand.alias("brand"), F.lit(None).cast("long").alias("_in"),
        F.col("value_qty").alias("_out"),
    ).where(F.col("brand").isNotNull())
    agg = sin.unionByName(sout).groupBy("month", "brand").agg(
        F.coalesce(F.sum("_in"), F.lit(0).cast("long")).alias("sell_in"),
        F.coalesce(F.sum("_out"), F.lit(0.0)).alias("sell_out"),
    )
    return agg.withColumn("ratio", N.safe_ratio("sell_out", "sell_in"))


def month_to_date(branch: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each branch's month up to ``as_of`` against the previous month: its same days, and all of it.

    ``branch`` is daily branch sell-out. By default ``as_of`` is the 18th of its latest month.
    """
    day = F.lit(as_of).cast("date") if as_of else F.date_add(F.trunc(F.max("date"), "month"), 17)
    dated = branch.crossJoin(F.broadcast(branch.agg(day.alias("as_of"))))  # a single row
    first = F.trunc("as_of", "month")
    before = F.add_months(first, -1)
    this, previous = F.col("date") >= first, F.col("date") < first
    same_days = previous & (F.dayofmonth("date") <= F.dayofmonth("as_of"))
    total = lambda rows, c: F.coalesce(F.sum(F.when(rows, F.col(c))), F.lit(0).cast("long"))
    out = dated.where((F.col("date") >= before) & (F.col("date") <= F.col("as_of"))).groupBy("as_of", "chain", "kode_branch").agg(
        total(this, "value").alias("mtd_value"), total(this, "qty").alias("mtd_qty"),
        total(previous, "value").alias("prev_value"), total(previous, "qty").alias("prev_qty"), total(same_days, "value").alias("prev_to_date"))
    return out.withColumn("change", N.safe_ratio(F.col("mtd_value") - F.col("prev_to_date"), "prev_to_date"))


def branch_month_to_date(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """How each chain branch does this month so far."""
    return month_to_date(branch_sell_out(spark, data_dir), as_of)
