"""Online sell-in, worked out by hand. Orders and masters are made up."""

import datetime

import pytest

from tradelens.plans import sell_in
from tradelens.session import scratch_dir

ORDERS = ("marketplace string, created_on timestamp, sent_on timestamp, order_number string, item_name string, order_status string, "
          "shipping_postcode string, ordered_quantity long, unit_price long, dispatch_date timestamp")


def order(number, market="MPL_LAZORA", created="2026-01-05 09:00", sent="2026-01-07 10:00", item="SOAP", status="DELIVERED", postcode="12345", dispatched=None):
    at = lambda text: text and datetime.datetime.fromisoformat(text)
    return (market, at(created), at(sent), number, item, status, postcode, 2, 100, at(dispatched))


@pytest.fixture
def cells(spark):
    book, rows = "masters/Master Data.xlsx", []
    rows += [(book, "Product", i, cells) for i, cells in enumerate([[], [], [], ["1", "Soap", "B1", "C", "S", "V", "P1", "REGULER"], ["2", "SOAP", "B2", "C", "S", "V", "P2", "ACTIVITY"],
                                                                   ["3", "Pack", "B3", "C", "S", "V", "P3", "BUNDLE"], ["4", " Gel", "B4", "C", "S", "V", "P4", "REGULER"]])]
    rows += [(book, "Channel", i, cells) for i, cells in enumerate([[], ["ONLINE", " LAZORA ", None, "MARKET", "L"], ["ONLINE", "ENDORSE", None, "GIFT", "E1"], ["OFFLINE", "ENDORSE", None, "GIFT", "E2"]])]
    rows += [("masters/Kode Pos.xlsx", "Kode Pos", i, cells) for i, cells in enumerate([[], ["12345 ", "WEST", "FIRST"], ["12345", "EAST", "SECOND"], ["777", None, "TOWN"]])]
    return spark.createDataFrame(rows, "file string, sheet string, row_no long, cells array<string>")


def found(spark, cells, *orders):
    rows = sell_in.online_sell_in_frame(spark.createDataFrame(list(orders), ORDERS), cells, "2026-01").collect()
    return sorted(rows, key=lambda r: (r["no_pesanan"], r["channel_group"] or "", r["brand"] or ""))


def test_sale_date_decides_the_month_and_is_sent_on(spark, cells):
    rows = found(spark, cells, order("a", item="X", dispatched="2026-01-06 00:00"), order("b", item="X", sent=None), order("c", sent="2026-02-01 00:00"),
                 order("d", item="X", created="2025-12-30 08:00", sent="2026-01-31 23:59"), order("e", created=None, sent=None))
    assert [(r["no_pesanan"], str(r["created_on"]), str(r["sent_on"])) for r in rows] == [
        ("a", "2026-01-05", "2026-01-07"), ("b", "2026-01-05", "2026-01-05"), ("d", "2025-12-30", "2026-01-31")]


def test_only_sent_orders_count(spark, cells):
    rows = found(spark, cells, *[order(s, item="X", status=s) for s in ("DELIVERED ", "DISPATCHED", "CANCELLED", "RETURNED", "")])
    assert [r["no_pesanan"] for r in rows] == ["DELIVERED ", "DISPATCHED"]


def test_first_postcode_row_gives_the_place(spark, cells):
    rows = found(spark, cells, *[order(str(i), item="X", postcode=p) for i, p in enumerate(["12345", "12345 ", "777", "", None])])
    assert [(r["province"], r["city"]) for r in rows] == [("WEST", "FIRST"), ("-", "-"), ("-", "TOWN"), ("-", "-"), ("-", "-")]


def test_channel_and_product_keys_multiply_rows(spark, cells):
    rows = found(spark, cells, order("a"), order("b", market="END_NEXUS", item="X"), order("c", item="PACK"), order("d", market="SHOP", item="GEL"))
    assert [(r["no_pesanan"], r["sales_type"], r["customer_name"], r["channel_group"], r["sub_channel"], r["brand"]) for r in rows] == [
        ("a", "LAZORA", "LAZORA", "ONLINE", "L", "B1"), ("a", "LAZORA", "LAZORA", "ONLINE", "L", "B2"),
        ("b", "ENDORSE", "ENDORSE", "OFFLINE", "E2", None), ("b", "ENDORSE", "ENDORSE", "ONLINE", "E1", None), ("d", "", "", None, None, None)]


def test_only_the_months_folder_is_read(spark):
    path = scratch_dir(spark, "orders")
    sell_in.store_order_table(spark.createDataFrame([order("a"), order("b", sent="2026-02-03 00:00"), order("c", created=None, sent=None)], ORDERS), path)
    january = sell_in.read_order_table(spark, path, "2026-01")
    assert [r["order_number"] for r in january.collect()] == ["a"]
    plan = january._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan
    assert sell_in.read_order_table(spark, path).count() == 3


def test_monthly_sell_in_takes_online_rows_of_the_online_group_only(spark, small_dir):
    online = sell_in.online_sell_in(spark, small_dir, "2025-01")
    monthly = sell_in.sell_in_monthly(spark, small_dir, "2025-01").where("report_source = 'ONLINE'")
    common = [c for c in online.columns if c != "unit_price"]
    want = online.where("channel_group = 'ONLINE'").select(common)
    assert want.count() and want.exceptAll(monthly.select(common)).isEmpty() and monthly.select(common).exceptAll(want).isEmpty()
    assert {r[0] for r in monthly.select("part").distinct().collect()} == {"online"}
