"""Data products against reference SQL, hand-worked cases and invariants."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tradelens.plans import erp, marketplace, sell_in, sellout
from tradelens.plans.sell_in import accounting_net_sales_frame, marketplace_file_status, volume_check_frame

TABLES = ["erp_invoices", "erp_orders", "erp_lines", "chain_sellout", "shop_orders", "wh_order_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(mid_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(mid_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("fn, sql", [
    (erp.latest_invoice_dates, erp.LATEST_INVOICE_DATES_SQL),
    (erp.erp_order_quarters, erp.ERP_ORDER_QUARTERS_SQL),
    (erp.erp_sales_by_salesperson, erp.ERP_SALES_BY_SALESPERSON_SQL),
    (sellout.sellout_file_manifest, sellout.SELLOUT_FILE_MANIFEST_SQL),
    (sellout.classify_sellout_products, sellout.CLASSIFY_SELLOUT_PRODUCTS_SQL),
    (marketplace.marketplace_daily_sales, marketplace.MARKETPLACE_DAILY_SALES_SQL),
    (sell_in.marketplace_domain_check, sell_in.MARKETPLACE_DOMAIN_CHECK_SQL),
])
def test_matches_reference_sql(spark, duck, mid_dir, fn, sql):
    ours = fn(spark, mid_dir)
    theirs = duck.sql(sql)
    assert [c.lower() for c in theirs.columns] == [c.lower() for c in ours.columns]
    assert _rows(ours.collect()) == _rows(theirs.fetchall())


def test_returns_net_against_one_delivery(spark):
    # made-up delivery of 10 returned twice (2 then 3): repeated lines collapse to the first
    d = spark.createDataFrame(
        [("accounting/Sales_2026_0.xlsx", 1, dt.date(2026, 1, 2), dt.date(2026, 1, 3), "SO1", "DO1", "01. MT", "Toko A",
          "Kota", "Soap", 10.0, 1000)],
        "src_file string, src_row long, created_on date, sent_on date, so_number string, do_number string, "
        "sales_type string, customer string, city string, item_name string, quantity double, price long")
    r = spark.createDataFrame(
        [("accounting/Sales_Return_2026_0.xlsx", 1, dt.date(2026, 1, 5), "DO1", "R1", "Toko A", "Soap", 2.0),
         ("accounting/Sales_Return_2026_0.xlsx", 2, dt.date(2026, 1, 6), "DO1", "R2", "Toko A", "Soap", 3.0)],
        "src_file string, src_row long, return_date date, do_number string, return_number string, customer string, "
        "item_name string, quantity double")
    out = accounting_net_sales_frame(d, r).collect()
    assert len(out) == 1
    assert (out[0]["sales_type"], out[0]["qty_sales"], out[0]["qty_return"], out[0]["quantity"]) == ("MT", 10, 2, 8)


def test_marketplace_check_rejects_unknown(spark):
    rows = spark.createDataFrame([("f", "MPL_Lazora"), ("f", "INT_X"), ("f", " "), ("g", "MPL_Lazora"), ("g", "OTHER")],
                                 "src_file string, marketplace string")
    got = {r["src_file"]: (r["kept_rows"], r["int_rows"], r["blank_rows"], r["unknown"], r["rejected"])
           for r in marketplace_file_status(rows).collect()}
    assert got == {"f": (1, 1, 1, "", False), "g": (1, 0, 0, "OTHER", True)}


def test_volume_check(spark):
    cur = spark.createDataFrame([("A", 98), ("B", 97)], "report_source string, rows long")
    base = spark.createDataFrame([("A", 100), ("B", 100)], "report_source string, rows long")
    got = {r["report_source"]: (r["pass"], r["next_baseline"]) for r in volume_check_frame(cur, base).collect()}
    assert got == {"A": (True, 100), "B": (False, 100)}


def test_sell_in_month_parts(spark, small_dir):
    month = sell_in.sell_in_monthly(spark, small_dir, "2026-01")
    assert month.columns[:2] == ["part", "report_source"]
    parts = {r["part"] for r in month.select("part").distinct().collect()}
    assert parts <= {"offline", "online"}
    offline = month.where(F.col("part") == "offline")
    assert offline.where(F.col("channel_group") == "ONLINE").count() == 0
    assert offline.where((F.col("sent_on") < "2026-01-01") | (F.col("sent_on") >= "2026-02-01")).count() == 0


def test_primary_sales_is_typed(spark, small_dir):
    p = sell_in.primary_sales(spark, small_dir)
    strings = [c for c, t in p.dtypes if t == "string"]
    nulls = p.select([F.count_if(F.col(c).isNull()).alias(c) for c in strings + ["quantity"]]).collect()[0]
    assert all(v == 0 for v in nulls)


def test_channel_shares_add_up(spark, small_dir):
    mix = sell_in.channel_mix_monthly(spark, small_dir)
    sums = mix.groupBy("month").agg(F.sum("share").alias("s")).where(F.col("s").isNotNull()).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_subtotal_depths_add_up(spark, small_dir):
    sub = erp.outline_subtotals(spark, small_dir)
    per = sub.groupBy("depth").agg(F.sum("qty_ordered").alias("q")).collect()
    totals = {r["depth"]: r["q"] for r in per}
    assert set(totals) == set(range(11))
    assert all(abs(v - totals[0]) < 1e-6 for v in totals.values())


def test_outline_leaves_once(spark, mid_dir):
    leaves = erp.unnest_outline(spark, mid_dir)
    assert leaves.count() == leaves.select("file", "row_no").distinct().count() > 0
    small_chunks = erp.unnest_outline_frame(erp.outline_grid(spark, mid_dir), chunk_rows=97)
    assert leaves.exceptAll(small_chunks).count() == 0 and small_chunks.exceptAll(leaves).count() == 0
