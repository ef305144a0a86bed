"""Operators on small made-up tables, including null keys and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from tradelens.operators.lookups import first_per_key, lookup
from tradelens.operators.ordering import global_rank, top_k
from tradelens.operators.outline import carry_levels
from tradelens.plans.marketplace import select_files
from tradelens.plans.sellout import branch_sell_out_frame, complete_cuts, merged_window_rows, replace_partitions
from tradelens.streaming.ingest import diff_builds


def test_null_safe_lookup_multiplies_duplicates(spark):
    facts = spark.createDataFrame([("GT", None, 1), ("MT", "X", 2), (None, None, 3)], "st string, sub string, q int")
    dim = spark.createDataFrame([("GT", None, "A"), ("GT", None, "B"), (None, None, "N")], "st string, sub string, ch string")
    out = lookup(facts, dim, [("st", "st"), ("sub", "sub")], ["ch"])
    got = sorted((r["q"], r["ch"]) for r in out.collect())
    assert got == [(1, "A"), (1, "B"), (2, None), (3, "N")]


def test_first_per_key_null_group(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("k", 5, "x"), ("k", 3, "y")], "k string, o int, v string")
    got = sorted((r["k"] or "", r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [("", "a"), ("k", "y")]


def test_global_rank_matches_sort(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.desc("v"), F.asc("id")]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    assert [r["v"] for r in ranked] == sorted((r["v"] for r in ranked), reverse=True)
    top = top_k(df, [F.desc("v"), F.asc("id")], 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_outline_leaf_under_shallow_label(spark):
    rows = spark.createDataFrame(
        [("f", 0, 0, "d1"), ("f", 1, 1, "mt"), ("f", 2, 2, "sub"), ("f", 3, 10, "[8 a"),
         ("f", 4, 1, "gt"), ("f", 5, 10, "[8 b")],
        "file string, row_no long, level int, text string")
    for chunk in (2, 50_000):
        out = carry_levels(rows, ["file"], "row_no", "level", "text", 10, chunk_rows=chunk)
        got = {r["text"]: [r[f"lvl_{k}"] for k in range(3)] for r in out.where("level = 10").collect()}
        assert got == {"[8 a": ["d1", "mt", "sub"], "[8 b": ["d1", "gt", None]}


def test_branch_sell_out_pairs_measures(spark):
    rows = spark.createDataFrame(
        [("v.csv", "B1", "N", "01-Jan-25", "P1", "ITEM", "100"), ("q.csv", "B1", "N", "01-Jan-25", "P1", "ITEM", "2"),
         ("v.csv", "B1", "N", "02-Jan-25", "P2", "ITEM2", "5"), ("q.csv", "B1", "N", "02-Jan-25", "P2", "ITEM2", "5"),
         ("q.csv", "B1", "N", "03-Jan-25", "P3", "ITEM3", "3"), ("q.csv", "B1", "N", "03-Jan-25", "P4", "PLU K X", "3")],
        "src_file string, kode_branch string, branch_name string, tgl string, plu string, descp string, measure string")
    files = spark.createDataFrame([("v.csv", "C", "Value"), ("q.csv", "C", "Qty")], "src_file string, chain string, measure string")
    got = sorted((r["plu"], r["value"], r["qty"]) for r in branch_sell_out_frame(rows, files).collect())
    assert got == [("P1", 100, 2), ("P3", 0, 3)]


def test_complete_cut_ignores_newer_half_pair(spark):
    m = spark.createDataFrame(
        [("a", "C", "D", "Value", dt.date(2025, 1, 18)), ("b", "C", "D", "Qty", dt.date(2025, 1, 18)),
         ("c", "C", "D", "Value", dt.date(2025, 1, 23))],
        "src_file string, chain string, dc string, measure string, end date").withColumn(
        "month", F.lit(dt.date(2025, 1, 1)))
    r = complete_cuts(m).collect()[0]
    assert (r["cut_end"], r["value_file"], r["qty_file"], r["newer_partial"]) == (dt.date(2025, 1, 18), "a", "b", True)


def test_newest_file_takes_whole_day(spark):
    rows = spark.createDataFrame(
        [("old", 1, "09-Jan-25", "A", "50"), ("old", 2, "09-Jan-25", "B", "7"), ("new", 1, "09-Jan-25", "A", "51"),
         ("old", 3, "08-Jan-25", "A", "1")],
        "src_file string, row_no long, tgl string, plu string, measure string")
    manifest = spark.createDataFrame(
        [("old", "C", "D", "Qty", dt.date(2025, 1, 1), dt.date(2025, 1, 14), dt.date(2025, 1, 1)),
         ("new", "C", "D", "Qty", dt.date(2025, 1, 9), dt.date(2025, 1, 22), dt.date(2025, 1, 1))],
        "src_file string, chain string, dc string, measure string, start date, end date, month date")
    got = sorted((r["src_file"], r["plu"], r["measure"]) for r in merged_window_rows(rows, manifest).collect())
    assert got == [("new", "A", "51"), ("old", "A", "1")]


def test_replace_partitions_idempotent(spark):
    hist = spark.createDataFrame([("A", 1, 10), ("A", 2, 20), ("B", 1, 30)], "account string, month int, v int")
    fresh = spark.createDataFrame([("A", 2, 21)], "account string, month int, v int")
    once = replace_partitions(hist, fresh, ["account", "month"])
    twice = replace_partitions(once, fresh, ["account", "month"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [("A", 1, 10), ("A", 2, 21), ("B", 1, 30)]


def test_select_files_drops_conflict_copies(spark):
    files = spark.createDataFrame([("d/a.csv",), ("d/a-Laptop.csv",), ("d/b-1.csv",), ("d/~$c.csv",)], "src_file string")
    assert sorted(r[0] for r in select_files(files).collect()) == ["d/a.csv", "d/b-1.csv"]


def test_diff_builds_counts_multisets(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v int")
    b = spark.createDataFrame([("x", None), ("y", 1)], "k string, v int")
    got = [tuple(r) for r in diff_builds(a, b).collect()]
    assert got == [("x", None, 2, 1)]
