"""Scalar functions on hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from tradelens.functions import dates as D
from tradelens.functions import numbers as N
from tradelens.functions import text as T
from tradelens.plans.sellout import category_of, recent_dekads


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    assert one_col(spark, ["01-okt-26", "01-Okt-26", "31-Feb-26", "x"], D.parse_dmy_abbrev) == [
        dt.date(2026, 10, 1), dt.date(2026, 10, 1), None, None]
    assert one_col(spark, ["01-Okt-26", "01-okt-26", "05-May-25"], D.parse_indonesian_short) == [
        dt.date(2026, 10, 1), None, None]
    assert one_col(spark, ["03/04/2026", "3/4/2026 10:30", "32/01/2026", ""], D.parse_day_first) == [
        dt.datetime(2026, 4, 3), dt.datetime(2026, 4, 3, 10, 30), None, None]
    assert one_col(spark, ["46266", "46266.5", None], D.excel_serial_to_date) == [dt.date(2026, 9, 1), None, None]


def test_sheet_date_formats(spark):
    df = spark.createDataFrame([("2026-09-01",), ("1/9/2026",), ("1 Sep 2026",), ("01-Agu-26",), ("46266",), ("TBC",)],
                               "v string")
    parsed, fmt = D.parse_sheet_date(F.col("v"))
    got = [tuple(r) for r in df.select(parsed, fmt).collect()]
    assert got == [
        (dt.date(2026, 9, 1), "yyyy-MM-dd"), (dt.date(2026, 9, 1), "d/M/yyyy"), (dt.date(2026, 9, 1), "d MMM yyyy"),
        (dt.date(2026, 8, 1), "d-MMM-yy"), (dt.date(2026, 9, 1), "excel serial"), (None, None)]


def test_numbers(spark):
    assert one_col(spark, ["2.5", "3.5", "1,200", "x"], N.to_int_round) == [2, 4, 1200, None]
    assert one_col(spark, ["1.234", "12.5", "", "1.234.000"], N.thousands_amount) == [1234, 125, 0, 1234000]
    assert one_col(spark, ["12,5", "12.5", "1.234.567", "abc"], N.decimal_amount) == [12.5, 12.5, 0.0, 0.0]
    assert one_col(spark, ["1,000", "5", "2.9", "-2.9", None], N.to_int_truncate) == [0, 5, 2, -2, 0]
    assert one_col(spark, ["12", "-", " 7 ", "1.5"], N.whole_number) == [12, None, 7, None]


def test_text(spark):
    # made-up cell text with a tab, a no-break space and a line break
    assert one_col(spark, [" a\t b  c\n", None], T.norm_key) == ["A B C", None]
    assert one_col(spark, ["MPL_Shopia Mall", "NoUnderscore", None], T.after_first) == ["Shopia Mall", "", None]
    assert one_col(spark, ["a\r\nb\nc"], T.line_breaks_to_space) == ["a b c"]


def test_category_rules(spark):
    got = one_col(spark, ["B.LOT EDP", "X DEO EDT W", "SOAP", None], category_of)
    assert got == ["BODY LOTION", "DEODORANT", None, None]


def test_dekads(spark):
    assert recent_dekads("2026-09-18", 3) == [
        ("2026-09-11", "2026-09-18"), ("2026-09-01", "2026-09-10"), ("2026-08-21", "2026-08-31")]
    df = spark.createDataFrame([(dt.date(2026, 2, 28),), (dt.date(2026, 2, 10),), (dt.date(2026, 2, 11),)], "d date")
    got = [tuple(r) for r in df.select(D.dekad_index("d"), D.dekad_start("d"), D.dekad_end("d")).collect()]
    assert got == [(3, dt.date(2026, 2, 21), dt.date(2026, 2, 28)), (1, dt.date(2026, 2, 1), dt.date(2026, 2, 10)),
                   (2, dt.date(2026, 2, 11), dt.date(2026, 2, 20))]


def test_quarter_helpers():
    assert D.quarter_bounds("2026 Q4") == ("2026-10-01", "2027-01-01")
    assert D.previous_quarter("2026 Q1") == "2025 Q4"
