"""Published tables, checks and reports on rows worked out by hand. All rows are made up."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tradelens.operators.ordering import global_rank
from tradelens.plans import erp, sell_in, sellout


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_ranks_cover_every_number_once(spark):
    rows = spark.range(1_200_000).select(F.expr("id % 1000").alias("v"), "id", F.concat(F.lit("text "), F.col("id")).alias("other"))
    ranked = global_rank(rows, [F.desc("v"), F.asc("id")]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"),
                                                              F.count_if(F.expr("rank <> (999 - v) * 1200 + id div 1000 + 1"))).first()
    assert tuple(ranked) == (1_200_000, 1, 1_200_000, 0)


def test_orders_count_as_double_only_within_a_month(spark):
    side = "order_number string, quantity long, sent_on date"
    primary = [("A", 2, date(2025, 1, 3)), ("A", 1, date(2025, 1, 9)), ("B", 5, date(2025, 1, 4)), ("", 7, date(2025, 1, 5)), ("C", 1, None)]
    warehouse = [("A", 3, date(2025, 1, 20)), ("B", 5, date(2025, 2, 1)), (None, 4, date(2025, 1, 1)), ("C", 2, None)]
    got = sell_in.double_counted_orders(spark.createDataFrame(primary, side), spark.createDataFrame(warehouse, side))
    assert {r["month"]: tuple(r)[1:] for r in got.collect()} == {
        date(2025, 1, 1): (2, 1, 1, 15, 7, 3), date(2025, 2, 1): (0, 1, 0, 0, 5, 0), None: (1, 1, 1, 1, 2, 1)}


SHARES = "date date, category string, brand string, market_share double, plu double, account string"


def test_month_to_date_against_a_shorter_month(spark):
    rows = [("C", "1", date(2026, 3, 30), 10, 1), ("C", "1", date(2026, 3, 31), 99, 9), ("C", "1", date(2026, 2, 28), 4, 2), ("C", "1", date(2026, 1, 31), 50, 5), ("C", "2", date(2026, 2, 1), 3, 1)]
    branch = spark.createDataFrame(rows, "chain string, kode_branch string, date date, value long, qty long")
    got = sellout.month_to_date(branch, "2026-03-30").drop("as_of", "chain")
    assert rows_of(got, *got.columns) == [("1", 10, 1, 4, 2, 4, 1.5), ("2", 0, 0, 3, 1, 3, -1.0)]
    assert {str(r["as_of"]) for r in sellout.month_to_date(branch).collect()} == {"2026-03-18"}


def test_year_report_fills_months_and_compares_years(spark):
    rows = [(date(2025, 11, 1), "OFF", "X", 4), (date(2025, 12, 1), "OFF", "X", 6), (date(2025, 12, 1), "OFF", "X", 6), (date(2026, 12, 1), "OFF", "X", 18)]
    report = sell_in.year_report(spark.createDataFrame(rows, "month date, channel_group string, brand string, quantity long"))
    got = {str(r["month"])[:7]: tuple(r)[3:] for r in report.collect()}
    assert len(got) == 14 and got["2025-12"] == (12, 0, None, 16, 0, None)
    assert got["2026-11"] == (0, 4, -1.0, 0, 4, -1.0) and got["2026-12"] == (18, 12, 0.5, 18, 16, 0.125)


def test_outline_sets_teams_side_by_side(spark):
    levels = [c for c in erp.SUBTOTAL_LEVELS if c != "created_on"]
    rows = [(date(2025, 1, 2), *(["X"] * len(levels)), 5.0, 3.0, 1.0, "a"), (date(2025, 1, 2), None, *(["Y"] * (len(levels) - 1)), 2.0, None, None, "b")]
    lines = spark.createDataFrame(rows, ", ".join(["created_on date", *[f"{c} string" for c in levels], "qty_ordered double, qty_delivered double, qty_invoiced double, team string"]))
    got = erp.team_outline(lines, F.col("team"), ["a", "b"]).collect()
    assert len(got) == 2 + 2 * len(levels) and [r["title"] for r in got[:3]] == ["Total", "2025-01-02", "None"]
    assert tuple(got[0])[-10:] == (5.0, 2.0, 3.0, 2.0, 1.0, 2.0, 2.0, 0.0, 0.0, 0.0)
    assert tuple(got[2])[-10:] == (0.0, 0.0, 0.0, 0.0, 0.0, 2.0, 2.0, 0.0, 0.0, 0.0)
