"""Sell-in: what the supplier shipped to its customers, offline and online.

Three offline feeds (the distributor ordering tool, the ERP and the accounting system) and
the warehouse's online order export are conformed to one layout, looked up against the
product, area and channel masters, and cut into monthly offline and online parts. The
monthly parts stack into the typed primary sales table, which the all-channel and
geography tables and the sell-in reports read.

All months are built in one pass: each row carries the month it belongs to, so the
primary table is one plan over the feeds rather than one job per month.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions import dates as D
from tradelens.functions import numbers as N
from tradelens.functions import text as T
from tradelens.operators.lookups import first_per_key, lookup, lookup_flag
from tradelens.session import scratch_dir, written
from tradelens.sources import masters as M
from tradelens.sources.tables import read_table

# The marketplaces the warehouse may export, exactly as written in the export.
ALLOWED_MARKETPLACES = [
    "MPL_Shopia Mall", "MPL_Tokta Shop", "MPL_Lazora", "MPL_Shopia Star",
    "END_Nexus", "WNJ_Manual Order", "WNJ_OfficialWebsite", "MPL_Zaloria",
]
# Numbering prefixes and the e-commerce prefix deleted from accounting sales types.
ACCOUNTING_SALES_TYPE_PREFIXES = [f"{i:02d}. " for i in range(1, 12)] + ["Ecommerce - "]
OWN_COMPANY = "PT OWN GROUP INDONESIA"
SISTER_COMPANY = "LINGKAR OWN"
EMPLOYEE_MARK = "EMPLOYE"
ERP_SALES_START = "2025-01-01"
# files that share a month of the stored order table, so that no task writes a whole month
ORDER_FILES_PER_MONTH = 16
PRIMARY_FIRST_MONTH = "2025-01"
PRIMARY_LAST_MONTH = "2026-12"

SELL_IN_COLUMNS = [
    "part", "report_source", "created_on", "sent_on", "no_pesanan", "sales_type", "sub_sales_type",
    "channel_group", "channel", "sub_channel", "region", "province", "city", "customer_name",
    "payment_terms", "item_name", "quantity", "brand", "category", "sub_category", "variant",
    "product_name", "type_of_item",
]
PRODUCT_COLUMNS = ["brand", "category", "sub_category", "variant", "product_name", "type_of_item"]
PRIMARY_COLUMNS = [
    "month", "part", "report_source", "created_on", "sent_on", "no_pesanan", "sales_type", "sub_sales_type",
    "channel_group", "channel", "region", "province", "city", "customer_name", "item_name", "quantity",
    "brand", "category",
]
ALL_CHANNEL_COLUMNS = [
    "brand", "category", "channel", "created_on", "city", "customer_name", "order_number", "product_name",
    "quantity", "sent_on", "sub_channel", "type_of_item", "variant",
]


def _s(value=None) -> Column:
    return F.lit(value).cast("string")


# --------------------------------------------------------------------------- accounting


def accounting_net_sales_frame(deliveries: DataFrame, returns: DataFrame) -> DataFrame:
    """Deliveries netted against returns, one clean row per delivery line, per year.

    Each delivery meets every return of the same year with equal (do_number, customer,
    item_name), null matching null. After recoding and the company filters only the
    first row per do_number||item_name of a year is kept (file, row, then return row).
    """
    def year_of(c: str) -> Column:
        return F.regexp_extract(F.col(c), r"(\d{4})", 1).cast("int")

    d = deliveries.select(
        year_of("src_file").alias("year"), "src_file", "src_row", "created_on", "sent_on", "so_number",
        "do_number", "sales_type", "customer", "city", "item_name", "quantity", "price",
    )
    r = returns.select(
        year_of("src_file").alias("r_year"),
        F.col("do_number").alias("r_do"),
        F.col("customer").alias("r_customer"),
        F.col("item_name").alias("r_item"),
        F.col("src_row").alias("r_src_row"),
        N.round_half_even("quantity").alias("r_qty"),
    )
    joined = d.join(
        r,
        (d["year"] == r["r_year"]) & d["do_number"].eqNullSafe(r["r_do"])
        & d["customer"].eqNullSafe(r["r_customer"]) & d["item_name"].eqNullSafe(r["r_item"]),
        "left",
    )
    qty_sales = N.round_half_even("quantity")
    qty_return = F.coalesce(F.col("r_qty"), F.lit(0).cast("long"))
    shaped = joined.select(
        "year", "src_file", "src_row", "r_src_row", "created_on", "sent_on", "so_number", "do_number",
        F.upper(T.delete_literals("sales_type", ACCOUNTING_SALES_TYPE_PREFIXES)).alias("sales_type"),
        F.upper("customer").alias("customer"),
        F.upper("city").alias("city"),
        F.upper("item_name").alias("item_name"),
        qty_sales.alias("qty_sales"),
        F.col("price").cast("long").alias("revenue"),
        qty_return.alias("qty_return"),
        (qty_sales - qty_return).alias("quantity"),
    ).where(
        F.col("sales_type").isNotNull()
        & (F.col("customer").isNull() | (F.col("customer") != OWN_COMPANY))
    ).withColumn("_key", F.concat(F.col("do_number"), F.col("item_name")))
    first = first_per_key(shaped, ["year", "_key"], ["src_file", "src_row", "r_src_row"])
    kept = first.where(
        ~F.coalesce(F.col("customer").contains(SISTER_COMPANY), F.lit(False))
        & (F.col("sales_type") != "SALES TYPE")
    )
    return kept.select(
        "year", "created_on", "sent_on", "so_number", "do_number", "sales_type", "customer", "city",
        "item_name", "qty_sales", "revenue", "qty_return", "quantity",
    )


def accounting_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting deliveries netted against returns, per year."""
    return accounting_net_sales_frame(
        read_table(spark, data_dir, "acct_deliveries"), read_table(spark, data_dir, "acct_returns")
    )


# --------------------------------------------------------------------------- warehouse


def marketplace_file_status(lines: DataFrame) -> DataFrame:
    """Per export file: rows, INT transfers, blanks, kept rows and unknown marketplaces."""
    mp = F.col("marketplace")
    is_int = F.coalesce(F.upper(mp).contains("INT"), F.lit(False))
    is_blank = (mp.isNull() | (F.trim(mp) == "")) & ~is_int
    allowed = mp.isin(ALLOWED_MARKETPLACES)
    is_unknown = ~is_int & ~is_blank & ~F.coalesce(allowed, F.lit(False))
    agg = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_int).alias("int_rows"),
        F.count_if(is_blank).alias("blank_rows"),
        F.count_if(F.coalesce(allowed, F.lit(False))).alias("kept_rows"),
        F.array_join(F.array_sort(F.collect_set(F.when(is_unknown, mp))), ",").alias("unknown"),
    )
    return agg.select("src_file", "rows", "int_rows", "blank_rows", "kept_rows", "unknown",
                      (F.col("unknown") != "").alias("rejected"))


# Per-file marketplace check, as DuckDB SQL over the raw warehouse export.
MARKETPLACE_DOMAIN_CHECK_SQL = """
WITH t AS (
  SELECT src_file, marketplace,
         coalesce(contains(upper(marketplace), 'INT'), false) AS is_int,
         (marketplace IS NULL OR trim(marketplace) = '') AND NOT coalesce(contains(upper(marketplace), 'INT'), false)
           AS is_blank,
         coalesce(marketplace IN ('MPL_Shopia Mall', 'MPL_Tokta Shop', 'MPL_Lazora', 'MPL_Shopia Star', 'END_Nexus',
                                  'WNJ_Manual Order', 'WNJ_OfficialWebsite', 'MPL_Zaloria'), false) AS allowed
  FROM wh_order_lines
)
SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE is_int) AS int_rows,
       count(*) FILTER (WHERE is_blank) AS blank_rows, count(*) FILTER (WHERE allowed) AS kept_rows,
       coalesce(string_agg(DISTINCT marketplace, ',' ORDER BY marketplace)
                FILTER (WHERE NOT is_int AND NOT is_blank AND NOT allowed), '') AS unknown,
       coalesce(string_agg(DISTINCT marketplace, ',') FILTER (WHERE NOT is_int AND NOT is_blank AND NOT allowed), '')
         <> '' AS rejected
FROM t GROUP BY src_file
"""

def marketplace_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse export file: dropped transfer and blank rows, and files rejected for an unknown marketplace."""
    return marketplace_file_status(read_table(spark, data_dir, "wh_order_lines"))


def ingest_check_frame(status: DataFrame, max_bad: int = 5) -> DataFrame:
    """One verdict row: a build proceeds only with files and at most ``max_bad`` rejected ones."""
    return status.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("rejected")).alias("rejected_files"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("rejected"), F.col("src_file")))), ",").alias(
            "rejected_list"
        ),
    ).withColumn("pass", (F.col("files") > 0) & (F.col("rejected_files") <= max_bad))


def ingest_check(spark: SparkSession, data_dir: str, max_bad: int = 5) -> DataFrame:
    """Whether a warehouse build may proceed, from the per-file marketplace check."""
    return ingest_check_frame(marketplace_domain_check(spark, data_dir), max_bad)


def _clean_text(c: str) -> Column:
    return F.coalesce(T.line_breaks_to_space(c), _s(""))


def warehouse_orders_frame(lines: DataFrame, product_master: DataFrame) -> DataFrame:
    """Validated, dated and typed warehouse order lines with product attributes.

    Rows with a blank or transfer (INT) marketplace are dropped; a file holding any
    marketplace outside the allowed list yields no rows at all.
    """
    status = marketplace_file_status(lines).where(F.col("rejected")).select("src_file")
    mp = F.col("marketplace")
    kept = lines.where(
        mp.isNotNull() & (F.trim(mp) != "") & ~F.upper(mp).contains("INT")
    ).join(status, "src_file", "left_anti")

    def first_filled(*cols: str) -> Column:
        out = None
        for c in cols:
            cond = F.col(c).isNotNull() & (F.col(c) != "")
            out = F.when(cond, F.col(c)) if out is None else out.when(cond, F.col(c))
        return out

    typed = kept.select(
        F.col("src_file").alias("source"),
        F.upper(_clean_text("marketplace")).alias("marketplace"),
        D.parse_day_first("order_date").alias("created_on"),
        D.parse_day_first(first_filled("delivery_date", "dispatch_date", "dispatch_scheduled_date")).alias("sent_on"),
        _clean_text("order_number").alias("order_number"),
        _clean_text("item_upc").alias("item_upc"),
        F.upper(_clean_text("item_name")).alias("item_name"),
        F.upper(_clean_text("order_status")).alias("order_status"),
        F.upper(_clean_text("customer_name")).alias("customer_name"),
        F.upper(_clean_text("shipping_city")).alias("shipping_city"),
        _clean_text("shipping_postcode").alias("shipping_postcode"),
        N.to_int_truncate("ordered_quantity").alias("ordered_quantity"),
        N.to_int_truncate("unit_price").alias("unit_price"),
        N.to_int_truncate("discount_value").alias("discount_value"),
        D.parse_day_first("dispatch_date").alias("dispatch_date"),
        D.parse_day_first("delivery_date").alias("delivery_date"),
    )
    products = first_per_key(
        product_master.select(F.upper(F.trim("item_name")).alias("key"), "row_no", *PRODUCT_COLUMNS),
        ["key"], ["row_no"],
    )
    out = lookup(typed, products, [("item_name", "key")], PRODUCT_COLUMNS, null_safe=False)
    return out.select(
        "source", "marketplace", "created_on", "sent_on", "order_number", "item_upc", "item_name", "order_status",
        "customer_name", "shipping_city", "shipping_postcode", "ordered_quantity", "unit_price", "discount_value",
        *PRODUCT_COLUMNS, "dispatch_date", "delivery_date",
    )


def warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online order table from the warehouse export."""
    cells = M.master_cells(spark, data_dir)
    return warehouse_orders_frame(read_table(spark, data_dir, "wh_order_lines"), M.product_rows(cells))


# --------------------------------------------------------------------------- online sell-in


def sale_date() -> Column:
    """The day a warehouse order counts as sold: when it was sent, else when it was made."""
    return F.to_date(F.coalesce(F.col("sent_on"), F.col("created_on")))


def store_order_table(orders: DataFrame, path: str) -> None:
    """Write the warehouse orders in a folder per month of sale."""
    by_month = orders.withColumn("sale_month", D.month_start(sale_date()))
    by_month.repartition("sale_month", F.pmod(F.xxhash64("order_number"), F.lit(ORDER_FILES_PER_MONTH))).write.partitionBy("sale_month").parquet(path)


def read_order_table(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """The stored warehouse orders; with ``month`` ('yyyy-MM') only that month's folder is read."""
    orders = spark.read.parquet(path)
    if month is not None:
        orders = orders.where(F.col("sale_month") == F.lit(D.month_bounds(month)[0]).cast("date"))
    return orders.drop("sale_month")


def online_sell_in_frame(orders: DataFrame, cells: DataFrame, month: str | None = None,
                         keep_postcode: bool = False) -> DataFrame:
    """Online sell-in rows with geography, channel and product.

    With ``month`` ('yyyy-MM') only that month's rows are kept; without it every dated row is
    kept and tagged with its ``month``. The first row of a postcode in the master gives its place;
    channel and product rows with equal keys multiply the orders.
    """
    rows = orders.where(F.trim("order_status").isin("DELIVERED", "DISPATCHED") & sale_date().isNotNull())
    if month is not None:
        rows = rows.where(D.in_half_open(sale_date(), *D.month_bounds(month)))
    sales_type = F.replace(F.upper(T.after_first("marketplace", "_")), F.lit("NEXUS"), F.lit("ENDORSE"))
    no_code = F.col("shipping_postcode").isNull() | (F.trim("shipping_postcode") == "")
    base = rows.select(
        D.month_start(sale_date()).alias("month"), F.to_date("created_on").alias("created_on"), sale_date().alias("sent_on"),
        sales_type.alias("sales_type"), sales_type.alias("customer_name"), F.col("order_number").alias("no_pesanan"), "item_name",
        F.col("ordered_quantity").alias("quantity"), "unit_price", "shipping_postcode",
        F.when(no_code, F.lit("-")).otherwise(F.col("shipping_postcode")).alias("postcode"),
    )
    places = first_per_key(M.postcode_rows(cells).select(F.trim("postcode").alias("code"), "row_no", "province", "city"), ["code"], ["row_no"])
    out = lookup(base, places, [("shipping_postcode", "code")], ["province", "city"], null_safe=False)
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit("-")) for c in ("province", "city")})
    channels = M.channel_rows(cells).withColumn("key", F.trim("sales_type"))
    out = lookup(out, channels, [("sales_type", "key")], ["channel_group", "channel", "sub_channel"], null_safe=False)
    products = M.product_rows(cells).withColumn("key", F.upper("item_name"))
    out = lookup(out, products, [("item_name", "key")], PRODUCT_COLUMNS, null_safe=False)
    out = out.where(F.col("type_of_item").isNull() | F.col("type_of_item").isin("ACTIVITY", "REGULER"))
    columns = ["created_on", "sent_on", "sales_type", "customer_name", "no_pesanan", "item_name", "quantity", "unit_price",
               "province", "city", "channel_group", "channel", "sub_channel", *PRODUCT_COLUMNS]
    return out.select(*([] if month else ["month"]), *columns, *(["postcode"] if keep_postcode else []))


def online_sell_in(spark: SparkSession, data_dir: str, month: str = "2026-01", order_table: str | None = None) -> DataFrame:
    """One month of online sell-in, from the order table stored at ``order_table`` or, without one, stored anew."""
    if order_table is None:
        order_table = scratch_dir(spark, "order-table")
        store_order_table(warehouse_orders(spark, data_dir), order_table)
    return online_sell_in_frame(read_order_table(spark, order_table, month), M.master_cells(spark, data_dir), month)


# --------------------------------------------------------------------------- offline feeds


def _upper_raw(c: str) -> Column:
    return F.upper(F.col(c))


def estock_feed(estock: DataFrame) -> DataFrame:
    return estock.select(
        F.lit("E-STOCK").alias("report_source"),
        F.to_date("created_on").alias("created_on"),
        F.to_date("sent_on").alias("sent_on"),
        _upper_raw("no_pesanan").alias("no_pesanan"),
        _upper_raw("sales_type").alias("sales_type"),
        _s().alias("sub_sales_type"),
        _s().alias("province"),
        _upper_raw("city").alias("city"),
        _upper_raw("customer_name").alias("customer_name"),
        _s().alias("payment_terms"),
        _upper_raw("item_name").alias("item_name"),
        N.round_half_even("quantity").alias("quantity"),
    )


def erp_feed(lines: DataFrame) -> DataFrame:
    checked = F.col("checked")
    kept = lines.where(
        (F.col("status") == "Sales Done")
        & (F.col("sent_on") >= F.lit(ERP_SALES_START).cast("timestamp"))
        & checked.isNotNull() & ~checked.contains("Reported")
    )
    qty = F.when(F.col("payment_terms") == "CBD", F.col("qty_ordered")).otherwise(F.col("qty_delivered"))
    return kept.select(
        F.lit("ERP").alias("report_source"),
        F.to_date("created_on").alias("created_on"),
        F.to_date("sent_on").alias("sent_on"),
        _upper_raw("order_reference").alias("no_pesanan"),
        _upper_raw("customer_level1").alias("sales_type"),
        _upper_raw("customer_level2").alias("sub_sales_type"),
        F.upper(F.replace(F.col("customer_state"), F.lit(" (ID)"), F.lit(""))).alias("province"),
        _upper_raw("customer_city").alias("city"),
        _upper_raw("customer_name").alias("customer_name"),
        F.col("payment_terms"),
        _upper_raw("item_name").alias("item_name"),
        N.round_half_even(qty).alias("quantity"),
    )


def accounting_feed(net_sales: DataFrame) -> DataFrame:
    kept = net_sales.where(~F.coalesce(F.col("customer").contains(EMPLOYEE_MARK), F.lit(True)))
    return kept.select(
        F.lit("ACCOUNTING").alias("report_source"),
        "created_on",
        "sent_on",
        F.upper("do_number").alias("no_pesanan"),
        F.upper("sales_type").alias("sales_type"),
        _s().alias("sub_sales_type"),
        _s().alias("province"),
        F.upper("city").alias("city"),
        F.upper("customer").alias("customer_name"),
        _s().alias("payment_terms"),
        F.upper("item_name").alias("item_name"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def offline_feeds(spark: SparkSession, data_dir: str, first_month: str | None = None,
                  last_month: str | None = None) -> DataFrame:
    """The three offline feeds conformed to one layout, before any lookup.

    The months ('yyyy-MM') bound the raw sent_on, so the scans skip what lies outside.
    """
    def within(rows: DataFrame) -> DataFrame:
        if first_month is not None:
            rows = rows.where(F.col("sent_on") >= F.lit(D.month_bounds(first_month)[0]).cast(rows.schema["sent_on"].dataType))
        if last_month is not None:
            rows = rows.where(F.col("sent_on") < F.lit(D.month_bounds(last_month)[1]).cast(rows.schema["sent_on"].dataType))
        return rows

    estock = estock_feed(within(read_table(spark, data_dir, "estock_lines")))
    erp = erp_feed(within(read_table(spark, data_dir, "erp_lines")))
    acct = accounting_feed(within(accounting_net_sales(spark, data_dir)))
    return estock.unionByName(erp).unionByName(acct)


def offline_with_masters(feeds: DataFrame, cells: DataFrame) -> DataFrame:
    """Product, region and channel lookups; null matches null and duplicate keys multiply."""
    products = first_per_key(M.product_rows(cells), ["item_name"], ["row_no"]).select(
        F.upper("item_name").alias("key"), *PRODUCT_COLUMNS
    )
    out = lookup(feeds, products, [("item_name", "key")], PRODUCT_COLUMNS)
    areas = first_per_key(M.area_rows(cells).select("province", "region", "row_no"), ["province"], ["row_no"])
    areas = areas.where(F.col("province").isNull() | (F.col("province") != "0"))
    out = lookup(out, areas.withColumnRenamed("province", "area_province"), [("province", "area_province")],
                 ["region"])
    channels = M.channel_rows(cells).select(
        F.col("sales_type").alias("ch_sales_type"), F.col("sub_sales_type").alias("ch_sub_sales_type"),
        "channel_group", "channel", "sub_channel",
    )
    return lookup(out, channels, [("sales_type", "ch_sales_type"), ("sub_sales_type", "ch_sub_sales_type")],
                  ["channel_group", "channel", "sub_channel"])


def _online_as_sell_in(online: DataFrame) -> DataFrame:
    """Online rows in the sell-in layout; those that the channel master counts to another group are left out."""
    return online.where("channel_group = 'ONLINE'").select(
        "month",
        F.lit("online").alias("part"),
        F.lit("ONLINE").alias("report_source"),
        "created_on", "sent_on", "no_pesanan", "sales_type",
        _s().alias("sub_sales_type"),
        "channel_group", "channel", "sub_channel",
        _s().alias("region"),
        "province", "city", "customer_name",
        _s().alias("payment_terms"),
        "item_name", "quantity", *PRODUCT_COLUMNS,
    )


def sell_in_all_months(spark: SparkSession, data_dir: str, first_month: str | None = None,
                       last_month: str | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Offline and online sell-in of every month, tagged with ``month`` and ``part``.

    A row belongs to the month of its sent_on (offline) or of its sale date (online).
    ``first_month``/``last_month`` ('yyyy-MM') bound the months kept. ``orders`` are the
    warehouse orders where they are stored already.
    """
    cells = M.master_cells(spark, data_dir)
    base = offline_with_masters(offline_feeds(spark, data_dir, first_month, last_month), cells)
    online_group = F.coalesce(F.col("channel_group") == "ONLINE", F.lit(False))
    offline = base.select(
        D.month_start("sent_on").alias("month"),
        F.when(online_group, F.lit("online")).otherwise(F.lit("offline")).alias("part"),
        *[c for c in SELL_IN_COLUMNS if c != "part"],
    ).where(F.col("month").isNotNull())
    online = _online_as_sell_in(online_sell_in_frame(warehouse_orders(spark, data_dir) if orders is None else orders, cells))
    rows = offline.unionByName(online)
    if first_month is not None:
        rows = rows.where(F.col("month") >= F.lit(D.month_bounds(first_month)[0]).cast("date"))
    if last_month is not None:
        rows = rows.where(F.col("month") < F.lit(D.month_bounds(last_month)[1]).cast("date"))
    return rows


def sell_in_monthly(spark: SparkSession, data_dir: str, month: str = "2026-01", order_table: str | None = None) -> DataFrame:
    """One month of sell-in: the offline part and the online part, ``part`` telling which.

    With ``order_table``, where ``store_order_table`` keeps the warehouse orders, only the month's folder is read.
    """
    orders = read_order_table(spark, order_table, month) if order_table else None
    return sell_in_all_months(spark, data_dir, month, month, orders).select(*SELL_IN_COLUMNS)


# --------------------------------------------------------------------------- primary sales


def typed_primary(rows: DataFrame) -> DataFrame:
    """Text nulls become '' and numeric nulls 0; dates stay dates."""
    out = []
    for name, dtype in rows.dtypes:
        if dtype == "string":
            out.append(F.coalesce(F.col(name), _s("")).alias(name))
        elif dtype in ("bigint", "int", "double"):
            out.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
        else:
            out.append(F.col(name))
    return rows.select(*out)


def primary_sales_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's typed sell-in with all of its columns (the primary table's wide form)."""
    return typed_primary(sell_in_all_months(spark, data_dir, PRIMARY_FIRST_MONTH, PRIMARY_LAST_MONTH))


def sales_tables(spark: SparkSession, data_dir: str, keep: Callable[[DataFrame, str], DataFrame] = written) -> dict[str, DataFrame]:
    """The four sales tables, each made from those before it, which ``keep`` stores and reads back."""
    cells = M.master_cells(spark, data_dir)
    orders = keep(warehouse_orders(spark, data_dir), "warehouse_orders")
    primary = keep(typed_primary(sell_in_all_months(spark, data_dir, PRIMARY_FIRST_MONTH, PRIMARY_LAST_MONTH, orders)), "primary_sales")
    sales = keep(all_channel_frame(primary, orders).select(*ALL_CHANNEL_COLUMNS), "all_channel_sales")
    return {"primary_sales": primary.select(*PRIMARY_COLUMNS), "warehouse_orders": orders, "all_channel_sales": sales,
            "order_geography": keep(order_geography_frame(sales, cells), "order_geography")}


def primary_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary sales table: every month of sell-in stacked and typed."""
    return primary_sales_full(spark, data_dir).select(*PRIMARY_COLUMNS)


# --------------------------------------------------------------------------- all channels


def all_channel_frame(primary: DataFrame, orders: DataFrame) -> DataFrame:
    """All-channel rows of the wide primary sales and the warehouse orders, plus ``_side`` ('p' primary, 'w' warehouse) and ``_channel_group``."""
    primary = primary.select(
        "brand", "category", "channel", "created_on", "city", "customer_name",
        F.col("no_pesanan").alias("order_number"), "product_name", "quantity", "sent_on", "sub_channel",
        "type_of_item", "variant", F.lit("p").alias("_side"), F.col("channel_group").alias("_channel_group"),
    )
    wh = orders.select(
        "brand", "category", F.lit("ONLINE").alias("channel"), F.to_date("created_on").alias("created_on"),
        F.col("shipping_city").alias("city"), F.col("marketplace").alias("customer_name"), "order_number",
        "product_name", F.col("ordered_quantity").alias("quantity"), F.to_date("sent_on").alias("sent_on"),
        F.col("marketplace").alias("sub_channel"), "type_of_item", "variant", F.lit("w").alias("_side"),
        _s().alias("_channel_group"),
    )
    return primary.unionByName(wh)


def all_channel_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_channel_frame(primary_sales_full(spark, data_dir), warehouse_orders(spark, data_dir))


def all_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 13-column table of all channels: primary sales plus every warehouse order line."""
    return all_channel_tagged(spark, data_dir).select(*ALL_CHANNEL_COLUMNS)


def _without_city_marks(sales: DataFrame) -> DataFrame:
    """``sales`` with null for cities that only say there is none."""
    city = F.col("city")
    return sales.withColumn("city", F.when(city.isin("nan", "", "-"), _s()).otherwise(city))


def _geography_rows(sales: DataFrame, cells: DataFrame) -> DataFrame:
    sales = _without_city_marks(sales)
    master = M.city_rows(cells).select(
        F.upper(F.trim("city")).alias("key"), "row_no", "std_city", F.col("province").alias("adm1")
    )
    master = first_per_key(master, ["key"], ["row_no"])
    keyed = sales.withColumn("_key", F.upper(F.trim("city")))
    out = lookup_flag(keyed, master, [("_key", "key")], ["std_city", "adm1"], "_matched")
    return out.select(
        "brand", "category", "channel", "created_on", "city",
        F.when(F.col("_matched"), F.col("std_city")).otherwise(F.lit("-")).alias("std_city"),
        F.when(F.col("_matched"), F.col("adm1")).otherwise(F.lit("-")).alias("province"),
        "customer_name", "order_number", "product_name", "quantity", "sent_on", "sub_channel", "type_of_item",
        "variant", "_matched",
    )


def order_geography_frame(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """All-channel ``sales`` with standard province and city names, duplicate rows dropped."""
    # what is looked up follows from the city, so rows are told apart before it makes them wider
    return _geography_rows(_without_city_marks(sales).select(*ALL_CHANNEL_COLUMNS).distinct(), cells).drop("_matched")


def order_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_geography_frame(all_channel_sales(spark, data_dir), M.master_cells(spark, data_dir))


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales cities that found no standard city, with their row counts."""
    rows = _geography_rows(all_channel_sales(spark, data_dir), M.master_cells(spark, data_dir)).where(~F.col("_matched"))
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("city").asc_nulls_last())


# --------------------------------------------------------------------------- reports on primary sales


def _non_empty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def sell_in_by_region_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per month by region, channel and brand."""
    p = primary_sales_full(spark, data_dir)
    return p.groupBy("month", "region", "channel", "brand").agg(
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_non_empty("no_pesanan")).alias("orders"),
    )


def channel_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of a month's sell-in quantity."""
    p = primary_sales_full(spark, data_dir)
    agg = p.groupBy("month", "channel_group", "channel").agg(F.sum("quantity").alias("quantity"))
    total = F.sum("quantity").over(Window.partitionBy("month"))
    return agg.withColumn("share", N.safe_ratio(F.col("quantity"), total))


def top_products_monthly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items of each month, with their share of the month."""
    p = primary_sales_full(spark, data_dir)
    agg = p.groupBy("month", "item_name").agg(F.sum("quantity").alias("quantity"))
    w = Window.partitionBy("month")
    ranked = agg.withColumn("rank", F.row_number().over(w.orderBy(F.desc("quantity"), F.asc("item_name")))).withColumn(
        "share", N.safe_ratio(F.col("quantity"), F.sum("quantity").over(w))
    )
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "item_name", "quantity", "share"
    )


def active_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and first-time customers per sell-in source and month."""
    p = primary_sales_full(spark, data_dir).where(F.col("customer_name") != "")
    per = p.groupBy("report_source", "month", T.norm_key("customer_name").alias("cust")).agg(
        F.sum("quantity").alias("quantity")
    )
    first = per.groupBy("report_source", "cust").agg(F.min("month").alias("first_month"))
    joined = per.join(first, ["report_source", "cust"])
    return joined.groupBy("report_source", "month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new"),
        F.sum("quantity").alias("quantity"),
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last date and quantity per sell-in source and month."""
    p = primary_sales_full(spark, data_dir)
    return p.groupBy("report_source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sent_on").alias("first_sent"),
        F.max("sent_on").alias("last_sent"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct(_non_empty("customer_name")).alias("customers"),
    )


def top_unmatched_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` items with the most sell-in quantity and no product master match."""
    p = primary_sales_full(spark, data_dir).where(F.col("brand") == "")
    agg = p.groupBy("item_name").agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity"))
    ranked = agg.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("quantity"), F.asc("item_name")))
    )
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int").alias("rank"), "item_name", "rows",
                                                   "quantity")


def _period_bucket(sent_on: Column) -> Column:
    m = D.month_start(sent_on)
    lo, hi = D.month_bounds(PRIMARY_FIRST_MONTH)[0], D.month_bounds(PRIMARY_LAST_MONTH)[1]
    inside = (m >= F.lit(lo).cast("date")) & (m < F.lit(hi).cast("date"))
    return F.when(m.isNull(), F.lit(None).cast("date")).when(inside, m).otherwise(F.lit("1900-01-01").cast("date"))


def reconcile_sell_in_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows against primary sales per source and month, with undated and out-of-period buckets."""
    cells = M.master_cells(spark, data_dir)
    online = online_sell_in_frame(warehouse_orders(spark, data_dir), cells)
    a = offline_feeds(spark, data_dir).select(F.col("report_source").alias("source"), "sent_on", "quantity").unionByName(
        online.select(F.lit("ONLINE").alias("source"), "sent_on", "quantity")
    )
    b = primary_sales_full(spark, data_dir).select(F.col("report_source").alias("source"), "sent_on", "quantity")
    tagged = a.select("source", "sent_on", "quantity", F.lit(True).alias("_a")).unionByName(
        b.select("source", "sent_on", "quantity", F.lit(False).alias("_a"))
    )
    is_a = F.col("_a")
    return tagged.groupBy("source", _period_bucket(F.col("sent_on")).alias("month")).agg(
        F.count_if(is_a).alias("rows_a"),
        F.coalesce(F.sum(F.when(is_a, F.col("quantity"))), F.lit(0).cast("long")).alias("qty_a"),
        F.count_if(~is_a).alias("rows_b"),
        F.coalesce(F.sum(F.when(~is_a, F.col("quantity"))), F.lit(0).cast("long")).alias("qty_b"),
    ).withColumn("diff_rows", F.col("rows_a") - F.col("rows_b"))


def volume_check_frame(current: DataFrame, baseline: DataFrame | None, tolerance: float = 0.02) -> DataFrame:
    """Per source: current rows against the last clean run's baseline.

    ``current`` and ``baseline`` hold (report_source, rows). The next baseline advances to
    the current counts only when every source passes.
    """
    spark = current.sparkSession
    if baseline is None:
        baseline = spark.createDataFrame([], "report_source string, rows bigint")
    joined = current.select("report_source", F.col("rows").cast("long").alias("rows")).join(
        baseline.select("report_source", F.col("rows").cast("long").alias("baseline")), "report_source", "full"
    )
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    passed = (rows > 0) & (F.col("baseline").isNull() | (rows >= F.col("baseline") * (1 - tolerance)))
    checked = joined.select("report_source", rows.alias("rows"), "baseline", passed.alias("pass"))
    all_pass = F.min(F.col("pass").cast("int")).over(Window.partitionBy()) == 1
    return checked.withColumn("next_baseline", F.when(all_pass, F.col("rows")).otherwise(F.col("baseline")))


def volume_check(spark: SparkSession, data_dir: str, baseline: DataFrame | None = None,
                 tolerance: float = 0.02) -> DataFrame:
    """Fail a build on zero rows or a drop past ``tolerance`` against the last clean run."""
    current = primary_sales_full(spark, data_dir).groupBy("report_source").agg(F.count(F.lit(1)).alias("rows"))
    return volume_check_frame(current, baseline, tolerance)


def double_counted_orders(primary: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per month of sent_on: orders of either side, and those that the month has on both (null is a month of its own)."""
    sides = primary.select("order_number", "quantity", "sent_on", F.lit(True).alias("_p")).unionByName(
        warehouse.select("order_number", "quantity", "sent_on", F.lit(False).alias("_p")))
    qty = lambda side: F.sum(F.when(side, F.col("quantity")))
    orders = sides.groupBy(D.month_start("sent_on").alias("month"), F.coalesce("order_number", F.lit("")).alias("_order")).agg(
        F.max("_p").alias("_in_p"), F.min("_p").alias("_all_p"), qty(F.col("_p")).alias("p_qty"), qty(~F.col("_p")).alias("w_qty"))
    named = F.col("_order") != ""
    both = named & F.col("_in_p") & ~F.col("_all_p")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long"))
    return orders.groupBy("month").agg(
        F.count_if(named & F.col("_in_p")).alias("p_orders"), F.count_if(named & ~F.col("_all_p")).alias("w_orders"), F.count_if(both).alias("both"),
        total(F.col("p_qty")).alias("p_qty"), total(F.col("w_qty")).alias("w_qty"), total(F.when(both, F.col("p_qty"))).alias("both_qty"))


def online_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online sales counted twice in the all-channel table, per month of sent_on."""
    rows = all_channel_tagged(spark, data_dir)
    return double_counted_orders(rows.where((F.col("_side") == "p") & (F.col("_channel_group") == "ONLINE")), rows.where(F.col("_side") == "w"))


def sell_in_sheet_parts(spark: SparkSession, data_dir: str, month: str = "2026-01",
                        split_days: tuple[int, ...] = (15,), max_rows: int = 1_048_575) -> DataFrame:
    """Cut a month's online sell-in at ``split_days``; a part with more than ``max_rows`` rows is an error."""
    import calendar

    year, mon = int(month[:4]), int(month[5:7])
    last = calendar.monthrange(year, mon)[1]
    cuts = sorted({d for d in split_days if 1 <= d <= last - 1})
    bounds, lo = [], 1
    for d in cuts + [last]:
        bounds.append((lo, d))
        lo = d + 1
    online = sell_in_monthly(spark, data_dir, month).where(F.col("part") == "online")
    day = F.dayofmonth("sent_on")
    in_month = D.month_start("sent_on") == F.lit(f"{month}-01").cast("date")
    part_no = None
    for i, (a, b) in enumerate(bounds, start=1):
        cond = in_month & (day >= a) & (day <= b)
        part_no = F.when(cond, F.lit(i)) if part_no is None else part_no.when(cond, F.lit(i))
    counts = online.select(part_no.alias("part")).where(F.col("part").isNotNull()).groupBy("part").agg(
        F.count(F.lit(1)).alias("rows")
    )
    parts = spark.createDataFrame(
        [(i, f"{month}-{a:02d}", f"{month}-{b:02d}") for i, (a, b) in enumerate(bounds, start=1)],
        "part int, first_day string, last_day string",
    )
    out = parts.join(counts, "part", "left").select(
        F.col("part").cast("int"),
        F.col("first_day").cast("date"),
        F.col("last_day").cast("date"),
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
    )
    checked = written(out.withColumn("ok", F.col("rows") <= max_rows), "sheet-parts")
    over = [r["part"] for r in checked.where("not ok").select("part").collect()]  # a few parts a month
    if over:
        raise ValueError(f"parts {over} of {month} have more than {max_rows} rows")
    return checked


def returns_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold, returned and net quantity per accounting item, with the return rate."""
    net = accounting_net_sales(spark, data_dir)
    agg = net.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_sales").alias("qty_sales"),
        F.sum("qty_return").alias("qty_return"),
        F.sum("quantity").alias("quantity"),
    )
    return agg.withColumn("return_rate", N.safe_ratio("qty_return", "qty_sales"))


def accounting_all_years(frozen: DataFrame, deliveries: DataFrame, returns: DataFrame) -> DataFrame:
    """Stored accounting sales of frozen years with all other years rebuilt from deliveries and returns.

    ``frozen`` is as published: all text, dates as dd/MM/yyyy and numbers with decimals. Its
    years are never recomputed.
    """
    rebuilt = accounting_net_sales_frame(deliveries, returns)

    def typed(name: str, kind: str) -> Column:
        if kind == "date":
            return F.to_date(name, "dd/MM/yyyy")
        return F.bround(F.col(name).cast("decimal(30,4)"), 0).cast(kind) if kind in ("int", "bigint") else F.col(name)

    stored = written(frozen.select(*[typed(c, kind).alias(c) for c, kind in rebuilt.dtypes]), "frozen-years")
    years = stored.select("year").distinct()
    return rebuilt.join(F.broadcast(years), "year", "left_anti").select(rebuilt.columns).unionByName(stored)  # a row per year


def refresh_primary_sales(spark: SparkSession, data_dir: str, published_dir: str, day: str = "2026-09-18") -> None:
    """Rebuild the month of ``day`` and the one before in the published primary sales (partitioned by month).

    Only these two are written, after both have been built; a month without rows any more
    loses its old ones. Other months stay as they are.
    """
    last = datetime.date.fromisoformat(day).replace(day=1)
    months = [(last - datetime.timedelta(days=1)).replace(day=1), last]
    rows = typed_primary(sell_in_all_months(spark, data_dir, *[f"{m:%Y-%m}" for m in months])).select(*PRIMARY_COLUMNS)
    fresh = written(rows, "primary-months")
    marks = spark.createDataFrame([(m,) for m in months], "month date").join(fresh.select("month").distinct(), "month", "left_anti")
    (fresh.withColumn("present", F.lit(True)).unionByName(marks.withColumn("present", F.lit(False)), allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(published_dir))


def publish_primary_sales(rows: DataFrame, published_dir: str) -> None:
    """Write the whole primary sales table, partitioned by month."""
    rows.withColumn("present", F.lit(True)).write.mode("overwrite").partitionBy("month").parquet(published_dir)


def read_primary_sales(spark: SparkSession, published_dir: str) -> DataFrame:
    """The published primary sales."""
    return spark.read.parquet(published_dir).where("present").select(*PRIMARY_COLUMNS)


def year_report(sales: DataFrame) -> DataFrame:
    """Monthly and year-to-date quantity per (channel_group, brand) against the year before.

    ``sales`` has month, channel_group, brand and quantity. Every month from the first to the
    last has a row for every pair; sums without rows are 0.
    """
    pair = ["channel_group", "brand"]
    zero = F.lit(0).cast("long")
    sums = written(sales.groupBy("month", *pair).agg(F.coalesce(F.sum("quantity"), zero).alias("quantity")), "monthly-sums")
    span = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    months = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    full = sums.select(*pair).distinct().crossJoin(F.broadcast(months)).join(sums, ["month", *pair], "left").withColumn(
        "quantity", F.coalesce("quantity", zero))
    to_date = Window.partitionBy(*pair, F.year("month")).orderBy("month")
    both = written(full.withColumn("ytd_quantity", F.sum("quantity").over(to_date)), "year-to-date")
    before = both.select(F.add_months("month", 12).alias("month"), *pair, F.col("quantity").alias("prev_quantity"), F.col("ytd_quantity").alias("prev_ytd"))
    out = both.join(before, ["month", *pair], "left").withColumns(
        {c: F.coalesce(c, zero) for c in ("prev_quantity", "prev_ytd")})
    change = lambda now, then: N.safe_ratio(F.col(now) - F.col(then), then)
    return out.select("month", *pair, "quantity", "prev_quantity", change("quantity", "prev_quantity").alias("change"),
                      "ytd_quantity", "prev_ytd", change("ytd_quantity", "prev_ytd").alias("ytd_change"))


def sell_in_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly sell-in report over all primary sales."""
    return year_report(primary_sales(spark, data_dir))
