"""Sales exports loaded from the files in which they arrive.

Every loader takes a landing folder (see ``tradelens.sources.csv_files``) and a folder for its
report, a table of the files that were rejected and why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import numbers as N
from tradelens.functions import text as T
from tradelens.operators.lookups import first_per_key, lookup
from tradelens.operators.sinks import publish_draft
from tradelens.plans.sellout import category_of
from tradelens.sources import masters as M
from tradelens.sources.csv_files import by_position, csv_records, line_records, named_columns

ORDER_COLUMNS = [
    "marketplace", "order_date", "order_number", "item_upc", "item_name", "ordered_quantity", "order_status", "customer_name",
    "shipping_city", "shipping_postcode", "order_packing_date", "delivery_date", "dispatch_scheduled_date", "unit_price",
    "dispatch_date", "discount_value",
]
EXTRACT_COLUMNS = ["kode_branch", "branch_name", "tgl", "plu", "descp"]
HISTORY_TEXTS = ["sales_type", "city", "no_pesanan", "customer_name", "item_name"]
# fields that the exporting machines write for a missing value
MISSING_VALUES = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
SALES_COLUMNS = ["date", "branch", "brand", "category", "product", "value_idr", "value_qty", "account"]


def _report(rejected: DataFrame, report_dir: str) -> None:
    rejected.coalesce(1).write.mode("append").parquet(report_dir)  # a row per rejected file


def load_warehouse_orders(spark: SparkSession, folder: str, report_dir: str) -> DataFrame:
    """The warehouse's order lines as text, whatever the order of a file's columns; line breaks become spaces."""
    rows, rejected = named_columns(csv_records(spark, folder), ORDER_COLUMNS)
    _report(rejected, report_dir)
    return rows.select("src_file", "row_no", *[T.line_breaks_to_space(c).alias(c) for c in ORDER_COLUMNS])


def load_chain_extracts(spark: SparkSession, folder: str, report_dir: str) -> DataFrame:
    """Sell-out rows of the chains' portal files, which open with lines of their own above the header."""
    header = F.transform(F.slice("cells", 1, len(EXTRACT_COLUMNS)), lambda c: F.trim(c)) == F.array(*[F.lit(c) for c in EXTRACT_COLUMNS])
    rows, rejected = named_columns(line_records(spark, folder, "|", len(EXTRACT_COLUMNS) + 1), EXTRACT_COLUMNS, header, last="measure")
    _report(rejected, report_dir)
    return rows


def load_sales_history(spark: SparkSession, folder: str, report_dir: str) -> DataFrame:
    """Years of distributor orders from files of many machines as one typed table.

    Missing text is empty, a missing quantity 0; a quantity loses its fraction, a date its time.
    """
    names = ["src_row", "created_on", "sent_on", *HISTORY_TEXTS, "quantity"]
    rows, rejected = named_columns(line_records(spark, folder, ",;"), names, optional=names)
    _report(rejected, report_dir)
    given = lambda c: F.when(~F.col(c).isin(MISSING_VALUES), F.col(c))
    amount = N.as_double(given("quantity"))
    return rows.select(
        "src_file", given("src_row").try_cast("bigint").alias("src_row"), *[F.to_date(given(c).try_cast("timestamp")).alias(c) for c in ("created_on", "sent_on")],
        *[F.coalesce(given(c), F.lit("")).alias(c) for c in HISTORY_TEXTS], F.coalesce(F.when(F.abs(amount) < 9.2e18, amount.cast("bigint")), F.lit(0)).alias("quantity"))


def _plain(name: str) -> Column:
    return F.upper(F.trim(F.regexp_replace(F.coalesce(F.col(name), F.lit("")), "[\r\n]", " ")))


def load_chain_summaries(spark: SparkSession, folder: str, report_dir: str, cells: DataFrame) -> DataFrame:
    """Chain sales from summary files named ``<layout>-<chain>-<branch>.csv``.

    Layout A has no header and brings category and brand; B is read by its header, C by position.
    For B and C, category and brand follow the rules for chain sell-out. Rows without a branch or
    a category are dropped.
    """
    positions = {"A": ("|", ["date", "branch", "category", "brand", "product", "value", "qty", "mark"]), "C": (",", ["date", "branch", "product", "value", "qty"])}
    loaded = [by_position(line_records(spark, folder, sep, len(names), f"{layout}-*"), names) for layout, (sep, names) in positions.items()]
    titles = {"date": "date", "BRANCH": "branch", "Product": "product", "Value IDR": "value", "Value Qty": "qty"}
    rows, rejected = named_columns(line_records(spark, folder, ",", len(titles), "B-*"), list(titles))
    loaded.append((rows.withColumnsRenamed(titles), rejected))
    every, refused = loaded[0]
    for rows, rejected in loaded[1:]:
        every, refused = every.unionByName(rows, allowMissingColumns=True), refused.unionByName(rejected)
    _report(refused, report_dir)

    ready = F.col("src_file").startswith("A-")
    amount = lambda c: F.replace(F.col(c), F.lit(","), F.lit(".")).try_cast("double")
    sales = every.select(
        F.col("date").try_cast("date").alias("date"), _plain("branch").alias("branch"), F.when(ready, F.col("brand")).alias("_brand"), F.col("category").alias("_category"), ready.alias("_ready"),
        _plain("product").alias("product"), amount("value").alias("value_idr"), amount("qty").alias("value_qty"), F.regexp_extract("src_file", "^[ABC]-(.*)-[^-]*$", 1).alias("account"))
    products = first_per_key(M.product_rows(cells).select(F.upper(F.trim("item_name")).alias("key"), "row_no", "brand"), ["key"], ["row_no"])
    sales = lookup(sales, products, [("product", "key")], ["brand"], null_safe=False)
    sales = sales.withColumn("brand", F.nullif(F.when(F.col("_ready"), F.col("_brand")).otherwise(F.col("brand")), F.lit("")))
    sales = sales.withColumn("category", F.when(F.col("_ready"), F.col("_category")).otherwise(category_of("product")))
    return sales.where("branch <> '' and category <> ''").select(*SALES_COLUMNS)


def publish_chain_sales(sales: DataFrame, target: str, chains: Sequence[str]) -> tuple[str, list[str]]:
    """Write the chain sales table, unless one of ``chains`` has no rows in it. Returns the outcome and the problems."""
    def complete(draft: DataFrame, production: DataFrame | None) -> str | None:
        there = {r[0] for r in draft.select("account").distinct().collect()}  # a name per chain
        lacking = sorted(set(chains) - there)
        return f"chains without files: {', '.join(lacking)}" if lacking else None

    return publish_draft(sales, target, [complete])
