"""Streamed jobs on small landing folders whose rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tradelens.session import scratch_dir
from tradelens.streaming import alerts, ingest, restate

SELLOUT = ("src_file string, file_modified timestamp, row_no long, kode_branch string, branch_name string, tgl string, "
           "plu string, descp string, measure string")


def extract(spark, name, rows):
    data = [(name, None, i, "B1", "ONE", day, "P1", "SHAMPOO", amount) for i, (day, amount) in enumerate(rows)]
    return spark.createDataFrame(data, SELLOUT)


def published(spark, folder):
    return {str(r["date"]): r["total"] for r in restate.read_published(spark, folder).collect()}


@pytest.fixture
def folders(spark):
    work = scratch_dir(spark, "streaming-test")
    return [os.path.join(work, p) for p in ("landing", "published", "work")]


def test_restatement_with_repeats_and_newer_content(spark, folders):
    landing, out, work = folders
    early, late = "sellout/AA_Qty_20250101_sd_20250118_DC1.csv", "sellout/AA_Qty_20250101_sd_20250131_DC1.csv"

    def land(df):
        df.coalesce(1).write.mode("append").parquet(landing)

    def run():
        restate.restate_periods(spark, landing, SELLOUT, out, work)
        return published(spark, out)

    land(extract(spark, late, []))  # a landing file without rows changes nothing
    assert run() == {}
    land(extract(spark, late, [("05-Jan-25", "7")]))
    land(extract(spark, early, [("05-Jan-25", "1"), ("06-Jan-25", "2")]))
    land(extract(spark, early, [("05-Jan-25", "1"), ("06-Jan-25", "2")]))  # the same export twice in a batch
    assert run() == {"2025-01-05": 7, "2025-01-06": 2}
    land(extract(spark, late, [("07-Jan-25", "9")]))  # newer content without the 5th, which the early cut still has
    assert run() == {"2025-01-05": 1, "2025-01-06": 2, "2025-01-07": 9}
    land(extract(spark, early, [("05-Jan-25", "1")]))
    land(extract(spark, late, [("01-Feb-25", "3")]))  # outside its window: the file is empty now
    assert run() == {"2025-01-05": 1}


ORDERS = ("src_file string, src_row long, marketplace string, order_date string, order_number string, item_upc string, item_name string, "
          "ordered_quantity string, order_status string, customer_name string, shipping_city string, shipping_postcode string, "
          "order_packing_date string, delivery_date string, dispatch_scheduled_date string, unit_price string, dispatch_date string, discount_value string")


def orders(spark, name, marketplace, numbers):
    row = lambda i, n: (name, i, marketplace, "05/01/2025 10:00", n, "1", "SOAP", "2", "DELIVERED", "X", "CITY", "12345", None, None, None, "100", None, "0")
    return spark.createDataFrame([row(i, n) for i, n in enumerate(numbers)], ORDERS)


def test_ingest_replaces_repeated_changed_and_rejected_files(spark, folders):
    landing, out, work = folders
    products = spark.createDataFrame([(0, "SOAP", "B", "C", "S", "V", "SOAP", "REGULER")],
                                     "row_no long, item_name string, brand string, category string, sub_category string, variant string, product_name string, type_of_item string")

    def land(df):
        df.coalesce(1).write.mode("append").parquet(landing)

    def run():
        ingest.ingest_new_files(spark, landing, ORDERS, products, out, os.path.join(work, "checkpoint"))
        return sorted(r["order_number"] for r in ingest.read_order_table(spark, out).collect())

    for _ in range(2):
        land(orders(spark, "a.csv", "MPL_Lazora", ["A1", "A2"]))
    land(orders(spark, "b.csv", "MPL_Lazora", ["B1"]))
    assert run() == ["A1", "A2", "B1"]
    land(orders(spark, "a.csv", "MPL_Lazora", ["A3"]))
    assert run() == ["A3", "B1"]
    land(orders(spark, "a.csv", "XXX_Unheard", ["A4"]))  # the whole file is rejected
    assert run() == ["B1"]


def test_order_table_has_few_files_for_many_exports(spark, folders):
    landing, out, work = folders
    products = spark.createDataFrame([], "row_no long, item_name string, brand string, category string, sub_category string, variant string, product_name string, type_of_item string")
    rows = orders(spark, "x", "MPL_Lazora", [str(i) for i in range(60)])
    rows.withColumn("src_file", F.concat(F.col("order_number"), F.lit(".csv"))).coalesce(1).write.parquet(landing)
    ingest.ingest_new_files(spark, landing, ORDERS, products, out, os.path.join(work, "checkpoint"))
    assert ingest.read_order_table(spark, out).select("source").distinct().count() == 60
    assert len(spark.read.parquet(out).inputFiles()) < 30


def test_dates_of_extracts_are_checked_once_each(spark, folders, monkeypatch):
    landing, out, work = folders
    name = "sellout/AA_Qty_20250101_sd_20250131_DC1.csv"
    extract(spark, name, [(f"0{1 + i % 2}-Jan-25", "1") for i in range(50)]).coalesce(1).write.parquet(landing)
    seen, manifest = [], restate.file_manifest
    monkeypatch.setattr(restate, "file_manifest", lambda rows: seen.append(rows.count()) or manifest(rows))
    restate.restate_periods(spark, landing, SELLOUT, out, work)
    assert published(spark, out) == {"2025-01-01": 25, "2025-01-02": 25}
    assert seen == [2]


def test_alerts_follow_the_reports_own_order(spark):
    reports = [("r1", "2025-03-31", 2, "5"), ("r2", "2025-06-30", 2, "5"), ("r3", "2025-09-30", 3, "9"), ("r4", "2025-12-31", 0, "0"), ("r5", "2026-03-31", 0, "0")]
    rows = spark.createDataFrame(reports, "src_file string, report_day string, open_customers long, fingerprint string")
    rows = rows.withColumn("report_day", F.col("report_day").cast("date"))
    want = [("r1", "changed"), ("r2", "reminder"), ("r3", "changed"), ("r4", "cleared")]
    for order in ("src_file", "fingerprint"):
        assert sorted((r["src_file"], r["event"]) for r in alerts.events_of(rows.orderBy(order)).collect()) == want
