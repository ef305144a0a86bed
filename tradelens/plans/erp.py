"""ERP sales: the quarterly outline report, flat sale lines, order headers and invoices.

The ERP exports a sales outline (an indented tree of date, sales type, geography,
customer, salesperson, order and status with item leaves) and flat sale lines per
quarter. These jobs flatten the outline, attach order headers, customer geography and
invoice dates, and produce the follow-up reports the sales and finance teams use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import dates as D
from tradelens.functions import numbers as N
from tradelens.functions import text as T
from tradelens.operators.lookups import first_per_key, lookup, lookup_flag
from tradelens.operators.ordering import global_rank
from tradelens.operators.outline import carry_levels
from tradelens.sources import masters as M
from tradelens.sources.grids import cell
from tradelens.sources.tables import read_table

# Outline levels 0-9 above the item leaf (level 10), in indentation order.
OUTLINE_LEVELS = [
    "created_on_label", "customer_level1", "customer_level2", "state", "city", "customer_name",
    "customer_entity", "sales_person", "order_reference", "status",
]
OUTLINE_MEASURES = ["qty_ordered", "qty_to_deliver", "qty_delivered", "qty_to_invoice", "qty_invoiced"]
INDENT = 5
OUTLINE_HEADER_ROWS = 3
GOODS_MARK = "[8"
DONE = "Sales Done"
GENERAL = "GENERAL"
# Hierarchy of the subtotal outline rebuilt from flat lines, top to bottom.
SUBTOTAL_LEVELS = [
    "created_on", "customer_level1", "customer_level2", "customer_state", "customer_city", "customer_name",
    "sales_person", "order_reference", "status", "item_name",
]
HISTORY_TEXT = [
    "customer_level1", "customer_level2", "customer_state", "customer_city", "customer_name", "customer_address",
    "sales_person", "order_reference", "item_name", "status", "delivery_status", "payment_terms", "checked",
]


def erp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "erp_lines")


# --------------------------------------------------------------------------- outline


def unnest_outline_frame(grid: DataFrame, chunk_rows: int = 50_000) -> DataFrame:
    """One flat row per item leaf of outline grids, with its ten level labels and five quantities."""
    label = cell(0)
    text = F.trim(label)
    lead = F.length(F.regexp_extract(label, r"^( *)", 1))
    rows = grid.where(F.col("row_no") >= OUTLINE_HEADER_ROWS).select(
        "file", "row_no",
        (F.floor(lead / INDENT) - 1).cast("int").alias("level"),
        text.alias("text"),
        *[N.as_double(cell(i + 1)).alias(m) for i, m in enumerate(OUTLINE_MEASURES)],
    ).where(F.col("text").isNotNull() & (F.col("text") != "") & (F.col("text") != "Total"))
    carried = carry_levels(rows, ["file"], "row_no", "level", "text", len(OUTLINE_LEVELS), chunk_rows)
    leaves = carried.where((F.col("level") == len(OUTLINE_LEVELS)) & F.col("text").contains(GOODS_MARK))
    return leaves.select(
        "file", "row_no",
        *[F.col(f"lvl_{k}").alias(name) for k, name in enumerate(OUTLINE_LEVELS)],
        F.col("text").alias("item_name"),
        *OUTLINE_MEASURES,
    )


def outline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells").where(F.col("file").startswith("erp/"))


def unnest_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ERP sales outline flattened to one row per item leaf."""
    return unnest_outline_frame(outline_grid(spark, data_dir))


def _invoice_first_dates(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("so_number", "item_name").agg(F.min("accounting_date").alias("invoice_on"))


def erp_quarter_report(spark: SparkSession, data_dir: str, quarter: str = "2025 Q3",
                       excluded_customers: tuple[str, ...] = ()) -> DataFrame:
    """Quarterly ERP report: outline leaves with headers, filters, customer geography and invoice date."""
    start, end = D.quarter_bounds(quarter)
    leaves = unnest_outline(spark, data_dir).withColumn(
        "created_on", D.parse_dmy_abbrev("created_on_label", sep=" ", two_digit_year=False)
    )
    orders = read_table(spark, data_dir, "erp_orders").select(
        F.col("order_reference").alias("h_ref"), "effective_date", "payment_terms", "delivery_address"
    )
    rows = leaves.join(orders, leaves["order_reference"] == orders["h_ref"], "left").drop("h_ref")
    rows = rows.withColumn("sent_on", F.to_date("effective_date"))
    qty = F.when(F.col("payment_terms") == "CBD", F.col("qty_ordered")).otherwise(F.col("qty_delivered"))
    kept = rows.where(
        (F.col("status") == DONE) & F.col("sent_on").isNotNull()
        & ~F.coalesce(F.col("customer_level1") == GENERAL, F.lit(False))
        & ~F.coalesce(F.col("customer_level2") == GENERAL, F.lit(False))
        & D.in_half_open("created_on", start, end)
    )
    if excluded_customers:
        kept = kept.where(~F.coalesce(F.col("customer_name").isin(list(excluded_customers)), F.lit(False)))
    kept = kept.withColumn("customer_address_key", T.excel_key("customer_name", "delivery_address")).withColumn(
        "quantity", qty
    )
    customers = first_per_key(
        M.customer_rows(M.master_cells(spark, data_dir)).select(
            T.excel_key("customer_name", "address").alias("key"), "row_no", "customer_state", "customer_city"
        ),
        ["key"], ["row_no"],
    )
    geo = lookup(kept, customers, [("customer_address_key", "key")], ["customer_state", "customer_city"],
                 null_safe=False)
    inv = _invoice_first_dates(read_table(spark, data_dir, "erp_invoices")).select(
        F.col("so_number").alias("i_so"), F.col("item_name").alias("i_item"), "invoice_on"
    )
    out = geo.join(inv, (geo["order_reference"] == inv["i_so"]) & (geo["item_name"] == inv["i_item"]), "left")
    return out.select(
        "created_on", "customer_level1", "customer_level2", "customer_state", "customer_city", "customer_name",
        "sales_person", "item_name", "order_reference", "qty_ordered", "qty_delivered", "status", "sent_on",
        "payment_terms", "customer_address_key", "quantity", F.lit("-Not Found").alias("checked"), "invoice_on",
    )


def outline_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals at every prefix of the sales hierarchy plus a grand total, with indent depth."""
    lines = erp_lines(spark, data_dir)
    keyed = lines.select(
        *[F.coalesce(F.to_date("created_on").cast("string") if c == "created_on" else F.col(c), F.lit("None")).alias(c)
          for c in SUBTOTAL_LEVELS],
        "qty_ordered", "qty_delivered", "qty_invoiced",
    )
    zero = F.lit(0.0)
    agg = keyed.rollup(*SUBTOTAL_LEVELS).agg(
        F.coalesce(F.sum("qty_ordered"), zero).alias("qty_ordered"),
        F.coalesce(F.sum("qty_delivered"), zero).alias("qty_delivered"),
        F.coalesce(F.sum("qty_invoiced"), zero).alias("qty_invoiced"),
        F.grouping_id().alias("_gid"),
    )
    depth = (F.lit(len(SUBTOTAL_LEVELS)) - F.bit_count("_gid")).cast("int")
    return agg.select(depth.alias("depth"), *SUBTOTAL_LEVELS, "qty_ordered", "qty_delivered", "qty_invoiced")


def team_outline(lines: DataFrame, team: Column, teams: Sequence[str]) -> DataFrame:
    """The sales outline with five quantities side by side per team.

    ``team`` tells the team of a line. One row per prefix of the sales hierarchy, its deepest
    label as ``title``; a team without lines there has zeros. The rows come in outline order,
    each below its parent.
    """
    keyed = lines.select(
        *[F.coalesce(F.to_date("created_on").cast("string") if c == "created_on" else F.col(c), F.lit("None")).alias(c)
          for c in SUBTOTAL_LEVELS],
        "qty_ordered", "qty_delivered", "qty_invoiced", team.alias("_team"),
    )
    total = lambda name, c: F.coalesce(F.sum(F.when(F.col("_team") == name, F.col(c))), F.lit(0.0))
    columns = []
    for name in teams:
        ordered, delivered, invoiced = (total(name, c) for c in ("qty_ordered", "qty_delivered", "qty_invoiced"))
        columns += [ordered.alias(f"{name}_qty_ordered"), (ordered - delivered).alias(f"{name}_qty_to_deliver"), delivered.alias(f"{name}_qty_delivered"),
                    (delivered - invoiced).alias(f"{name}_qty_to_invoice"), invoiced.alias(f"{name}_qty_invoiced")]
    agg = keyed.rollup(*SUBTOTAL_LEVELS).agg(*columns, F.grouping_id().alias("_gid"))
    depth = (F.lit(len(SUBTOTAL_LEVELS)) - F.bit_count("_gid")).cast("int")
    title = F.coalesce(*[F.col(c) for c in reversed(SUBTOTAL_LEVELS)], F.lit("Total"))
    out = agg.select(depth.alias("depth"), title.alias("title"), *SUBTOTAL_LEVELS, *[c for c in agg.columns if c not in SUBTOTAL_LEVELS and c != "_gid"])
    return out.orderBy(*[F.asc_nulls_first(c) for c in SUBTOTAL_LEVELS])


# --------------------------------------------------------------------------- invoices and orders


# Latest invoice date per normalized order, as DuckDB SQL over the raw invoice table.
LATEST_INVOICE_DATES_SQL = """
SELECT upper(trim(regexp_replace(so_number, '[\\s\u00a0]+', ' ', 'g'))) AS "order",
       max(accounting_date) AS invoice_on,
       count(accounting_date) AS lines
FROM erp_invoices
WHERE so_number IS NOT NULL
GROUP BY 1
HAVING max(accounting_date) IS NOT NULL
"""

# Business quarter of each order in UTC+7, as DuckDB SQL.
ERP_ORDER_QUARTERS_SQL = """
SELECT order_reference, creation_date,
       CAST(creation_date + INTERVAL 7 HOUR AS DATE) AS local_date,
       CAST(year(creation_date + INTERVAL 7 HOUR) AS INTEGER) AS year,
       CAST(quarter(creation_date + INTERVAL 7 HOUR) AS INTEGER) AS quarter,
       CAST((year(creation_date + INTERVAL 7 HOUR) - 2023) * 4 + quarter(creation_date + INTERVAL 7 HOUR) AS INTEGER)
         AS quarter_no,
       year(creation_date + INTERVAL 7 HOUR) || ' Q' || quarter(creation_date + INTERVAL 7 HOUR) AS label
FROM erp_orders
"""

# Delivered quantity per salesperson, sales type and quarter, as DuckDB SQL.
ERP_SALES_BY_SALESPERSON_SQL = """
SELECT year(created_on) || ' Q' || quarter(created_on) AS quarter, sales_person, customer_level1,
       sum(qty_delivered) AS quantity,
       count(DISTINCT order_reference) AS orders,
       count(DISTINCT customer_name) AS customers
FROM erp_lines
WHERE status = 'Sales Done' AND starts_with(item_name, '[8')
GROUP BY ALL
"""

def latest_invoice_frame(invoices: DataFrame) -> DataFrame:
    rows = invoices.where(F.col("so_number").isNotNull()).select(
        T.norm_key("so_number").alias("order"), "accounting_date"
    )
    return rows.groupBy("order").agg(
        F.max("accounting_date").alias("invoice_on"), F.count("accounting_date").alias("lines")
    ).where(F.col("invoice_on").isNotNull())


def latest_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid invoice date per normalized sales order."""
    return latest_invoice_frame(read_table(spark, data_dir, "erp_invoices"))


def erp_order_quarters(spark: SparkSession, data_dir: str, utc_offset_hours: int = 7,
                       first_year: int = 2023) -> DataFrame:
    """Business quarter of each ERP order, taken in local (UTC+7) time, with a running number."""
    orders = read_table(spark, data_dir, "erp_orders")
    local = F.col("creation_date") + F.expr(f"INTERVAL {int(utc_offset_hours)} HOURS")
    out = orders.select("order_reference", "creation_date", local.alias("_local"))
    year, quarter = F.year("_local"), F.quarter("_local")
    return out.select(
        "order_reference", "creation_date",
        F.to_date("_local").alias("local_date"),
        year.cast("int").alias("year"),
        quarter.cast("int").alias("quarter"),
        ((year - first_year) * 4 + quarter).cast("int").alias("quarter_no"),
        F.concat(year.cast("string"), F.lit(" Q"), quarter.cast("string")).alias("label"),
    )


def missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the ERP lines lacking state or city, ranked by quantity for the master owners."""
    lines = erp_lines(spark, data_dir).where(F.col("customer_state").isNull() | F.col("customer_city").isNull())
    agg = lines.groupBy("customer_name", "customer_address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("qty_delivered"), F.lit(0.0)).alias("quantity"),
        F.min(F.to_date("created_on")).alias("first_order"),
        F.max(F.to_date("created_on")).alias("last_order"),
    )
    order = [F.desc("quantity"), F.asc_nulls_first("customer_name"), F.asc_nulls_first("customer_address")]
    return global_rank(agg, order)


def erp_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ERP order: ordered, delivered and invoiced quantities and the header status."""
    lines = erp_lines(spark, data_dir).groupBy("order_reference").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_ordered").alias("ordered"),
        F.sum("qty_delivered").alias("delivered"),
        F.sum("qty_invoiced").alias("invoiced"),
        F.min(F.to_date("created_on")).alias("first_created"),
    )
    headers = read_table(spark, data_dir, "erp_orders").groupBy("order_reference").agg(
        F.when(F.count_distinct("status") <= 1, F.first("status", ignorenulls=True)).alias("header_status"),
        F.lit(True).alias("_has"),
    )
    out = lines.join(headers, "order_reference", "left")
    return out.select(
        "order_reference", "lines", "ordered", "delivered", "invoiced",
        N.safe_ratio("delivered", "ordered").alias("fill_rate"),
        "header_status",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_header"),
        "first_created",
    )


def invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from shipment to latest invoice per month of shipment."""
    lines = erp_lines(spark, data_dir).where(F.col("sent_on").isNotNull()).select(
        F.to_date("sent_on").alias("sent"), T.norm_key("order_reference").alias("_order")
    )
    inv = latest_invoice_dates(spark, data_dir).select(F.col("order").alias("_order"), "invoice_on")
    rows = lines.join(inv, "_order", "left").withColumn("lag", F.datediff("invoice_on", "sent"))
    return rows.groupBy(D.month_start("sent").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("invoice_on").alias("invoiced"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"),
    )


def erp_rolling_frame(spark: SparkSession, data_dir: str, quarter: str) -> DataFrame:
    prev_start, _ = D.quarter_bounds(D.previous_quarter(quarter))
    _, end = D.quarter_bounds(quarter)
    lines = erp_lines(spark, data_dir).where(D.in_half_open("created_on", prev_start, end))
    lines = lines.where(
        F.col("item_name").startswith(GOODS_MARK)
        & ~F.coalesce(F.col("customer_name").contains(GENERAL), F.lit(False))
        & ~F.coalesce(F.col("customer_level1").contains(GENERAL), F.lit(False))
        & (F.col("status") == DONE)
    )
    headers = first_per_key(
        read_table(spark, data_dir, "erp_orders").select(
            "order_reference", "payment_terms", "salesperson", "creation_date", "customer"
        ),
        ["order_reference"], ["creation_date", "customer", "payment_terms", "salesperson"],
    ).select(F.col("order_reference").alias("h_ref"), "payment_terms", F.col("salesperson").alias("h_salesperson"))
    rows = lines.drop("payment_terms").join(headers, lines["order_reference"] == headers["h_ref"], "left")
    inv = latest_invoice_dates(spark, data_dir).select(F.col("order").alias("_order"), "invoice_on")
    rows = rows.withColumn("_order", T.norm_key("order_reference")).join(inv, "_order", "left")
    customers = first_per_key(
        M.customer_rows(M.master_cells(spark, data_dir)).select(
            T.norm_key("customer_name").alias("key"), "row_no",
            F.col("customer_state").alias("m_state"), F.col("customer_city").alias("m_city"),
        ),
        ["key"], ["row_no"],
    )
    rows = rows.withColumn("_ckey", T.norm_key("customer_name"))
    rows = lookup_flag(rows, customers, [("_ckey", "key")], ["m_state", "m_city"], "_hit", null_safe=False)
    return rows.select(
        F.to_date("created_on").alias("created_on"),
        "order_reference", "customer_name",
        F.when(F.col("_hit"), F.col("m_state")).otherwise(F.col("customer_state")).alias("customer_state"),
        F.when(F.col("_hit"), F.col("m_city")).otherwise(F.col("customer_city")).alias("customer_city"),
        "item_name",
        N.round_half_even("qty_delivered").alias("quantity"),
        "payment_terms",
        F.col("h_salesperson").alias("salesperson"),
        "invoice_on",
        F.when(F.col("_hit"), F.lit("Yes")).otherwise(F.lit("No")).alias("matched"),
    )


def erp_rolling_report(spark: SparkSession, data_dir: str, quarter: str = "2026 Q1") -> DataFrame:
    """Two-quarter ERP report from flat lines with latest invoice date and customer geography override."""
    return erp_rolling_frame(spark, data_dir, quarter)


def erp_rolling_unmatched(spark: SparkSession, data_dir: str, quarter: str = "2026 Q1") -> DataFrame:
    """Distinct customers of the rolling report with no customer master match, sorted."""
    rows = erp_rolling_frame(spark, data_dir, quarter).where(F.col("matched") == "No")
    return rows.select("customer_name").distinct().orderBy(F.asc_nulls_last("customer_name"))


def erp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarter's ERP lines in one history table with upper-cased text."""
    lines = erp_lines(spark, data_dir)
    cols: list[Column] = [F.col("src_file")]
    for name in [
        "created_on", "customer_level1", "customer_level2", "customer_state", "customer_city", "customer_name",
        "customer_address", "sales_person", "order_reference", "item_name", "qty_ordered", "qty_delivered",
        "qty_invoiced", "status", "delivery_status", "sent_on", "payment_terms", "checked",
    ]:
        if name in ("created_on", "sent_on"):
            cols.append(F.to_date(name).alias(name))
        elif name in HISTORY_TEXT:
            cols.append(F.upper(name).alias(name))
        else:
            cols.append(F.col(name))
    return lines.select(*cols)


def erp_sales_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ERP quantity per salesperson, sales type and quarter."""
    lines = erp_lines(spark, data_dir).where((F.col("status") == DONE) & F.col("item_name").startswith(GOODS_MARK))
    return lines.groupBy(D.quarter_label("created_on").alias("quarter"), "sales_person", "customer_level1").agg(
        F.sum("qty_delivered").alias("quantity"),
        F.count_distinct("order_reference").alias("orders"),
        F.count_distinct("customer_name").alias("customers"),
    )


# --------------------------------------------------------------------------- order records as sent

STATUS_LABELS = {"sale": "Sales Order", "done": "Sales Done"}
INVOICE_LABELS = {"no": "Nothing to Invoice", "to invoice": "To Invoice", "invoiced": "Fully Invoiced"}
UNPLACED_STATUSES = ["draft", "sent", "cancel"]
ORDER_RECORD_COLUMNS = ["quarter", "order_reference", "creation_date", "customer", "delivery_address", "total", "invoice_status", "effective_date",
                        "payment_terms", "salesperson", "status"]


def flat_orders(records: DataFrame) -> DataFrame:
    """Placed orders from the ERP's JSON records (``value``), one row each, with the quarter in Jakarta.

    A field holds a value, a pair of id and label, which gives the label, or false, which is null.
    """
    fields = records.select(F.parse_json("value").alias("v"))

    def given(name: str, path: str = "", kind: str = "string") -> Column:
        filled = F.schema_of_variant(F.variant_get("v", f"$.{name}", "variant")) != "BOOLEAN"
        return F.when(filled, F.try_variant_get("v", f"$.{name}{path}", kind))

    def labelled(name: str, labels: dict[str, str]) -> Column:
        code = given(name)
        return F.coalesce(*[F.when(code == k, F.lit(v)) for k, v in labels.items()], code)

    placed = fields.where(~F.coalesce(given("status").isin(UNPLACED_STATUSES), F.lit(False)))
    rows = placed.select(
        given("order_reference").alias("order_reference"), *[given(c).try_cast("timestamp").alias(c) for c in ("creation_date", "effective_date")],
        *[given(c, "[1]").alias(c) for c in ("customer", "delivery_address", "payment_terms", "salesperson")], given("total", kind="double").alias("total"),
        labelled("status", STATUS_LABELS).alias("status"), labelled("invoice_status", INVOICE_LABELS).alias("invoice_status"))
    return rows.withColumn("quarter", D.quarter_label(F.col("creation_date") + F.expr("interval 7 hours"))).select(*ORDER_RECORD_COLUMNS)


def export_orders(records: DataFrame, path: str) -> DataFrame:
    """Write the placed orders in a table per quarter, and read them back."""
    rows = flat_orders(records)
    rows.write.partitionBy("quarter").parquet(path)
    return records.sparkSession.read.schema(rows.schema).parquet(path).select(*ORDER_RECORD_COLUMNS)
