"""Publishing several tables at once, whole or not at all. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tradelens.operators import releases
from tradelens.operators.releases import promote, read_released, stage
from tradelens.plans import erp, publishing
from tradelens.session import scratch_dir


@pytest.fixture
def store(spark):
    return scratch_dir(spark, "store")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, *values):
    return spark.createDataFrame(list(values), "k string, v long")


def test_tables_change_together_or_not_at_all(spark, store, monkeypatch):
    a, b = table(spark, ("a", 1)), table(spark, ("b", 1))
    assert publishing.promote_sales_tables(spark, store, {"a": a, "b": b}, {})[0]
    done, checks = publishing.promote_sales_tables(spark, store, {"a": a.withColumn("v", F.lit(2)), "b": b.drop("v").withColumn("w", F.lit(1))}, {})
    assert not done and [(c.table, c.added, c.dropped, c.blocked) for c in checks] == [("a", [], [], False), ("b", ["w"], ["v"], True)]
    written = []

    def stops_half_way(rows, where, *more):
        if written:
            raise OSError("stopped")
        written.append(1)
        return stage(rows, where, *more)

    monkeypatch.setattr(publishing, "stage", stops_half_way)
    with pytest.raises(OSError):
        publishing.promote_sales_tables(spark, store, {"a": table(spark, ("new", 1)), "b": table(spark, ("new", 1))}, {})
    assert rows(read_released(spark, store, "a")) == [("a", 1)] and rows(read_released(spark, store, "b")) == [("b", 1)]


def test_staged_tables_are_published_without_another_copy(spark, store, monkeypatch):
    a = table(spark, ("a", 1), ("a", 1))
    staged = {"a": stage(a, store)}
    monkeypatch.setattr(publishing, "stage", lambda *_: pytest.fail("written again"))
    for columns in (["k"], ["k", "v"]):
        assert publishing.promote_sales_tables(spark, store, {"a": a.select(columns)}, {"a": {"v"}}, staged)[0]
        assert rows(read_released(spark, store, "a")) == rows(a.select(columns))


def test_second_publisher_of_a_release_fails(spark, store, monkeypatch):
    data = table(spark, ("a", 1))
    promote(spark, store, {"t": (data, stage(data, store))})
    monkeypatch.setattr(releases, "current", lambda *_: releases.Release())  # it looked before the first one was done
    with pytest.raises(RuntimeError):
        promote(spark, store, {"t": (data, stage(data, store))})


def test_parts_are_replaced_and_may_be_empty(spark, store):
    first = table(spark, ("x/1", 1), ("y", 2), (None, 3))
    promote(spark, store, {"t": (first, stage(first, store, ["k"]))})
    again = table(spark, ("y", 5))
    promote(spark, store, {"t": (again, stage(again, store, ["k"], table(spark, ("x/1", 0))))}, whole=False)
    assert rows(read_released(spark, store, "t")) == [("y", 5), (None, 3)] and rows(read_released(spark, store, "t", ["y"])) == [("y", 5)]
    assert read_released(spark, store, "other") is None


def test_sell_in_months_have_three_files_each(spark, store):
    made = [("2025-01-01", "offline", "2025-01-20", "a"), ("2025-01-01", "online", "2025-01-15", "b"), ("2025-01-01", "online", "2025-01-16", "c"), ("2025-02-01", "offline", "2025-02-01", "d")]
    data = spark.createDataFrame(made, "month string, part string, sent_on string, id string").withColumns({c: F.col(c).cast("date") for c in ("month", "sent_on")})
    publishing.publish_sell_in_months(spark, store, data, ["2025-01", "2025-02"])
    publishing.publish_sell_in_months(spark, store, data.where("id <> 'c'"), ["2025-01"])
    assert rows(read_released(spark, store, "sell_in").select("file", "id")) == [("2025 01 Jan Offline", "a"), ("2025 01 Jan Online (1)", "b"), ("2025 02 Feb Offline", "d")]
    assert len(releases.current(spark, store).parts["sell_in"]) == 6


def test_content_is_published_once(spark, store):
    def deliver(*files):
        data = [(name, f"t{i}", v) for name, values in files for i, v in enumerate(values)]
        return rows(publishing.publish_new_payloads(spark, store, spark.createDataFrame(data, "src_file string, file_modified string, v string")))

    assert deliver(("b", ["1", "2", "2"]), ("c", ["2", "1", "2"]), ("d", ["1", "2"]), ("e", [None, "1"])) == [("b", 3, "published"), ("c", 3, "skipped"), ("d", 2, "published"), ("e", 2, "published")]
    assert deliver(("new name", ["2", "2", "1"]), ("b", ["1", "2", "3"])) == [("b", 3, "published"), ("new name", 3, "skipped")]
    assert read_released(spark, store, "rows").count() == 3 + 2 + 2 + 3


def test_nightly_run_remembers_its_last_clean_counts(spark, store):
    built = []

    def run(now, written, n):
        def build():
            built.append(now)
            return spark.range(n).select(F.lit("ERP").alias("report_source"), "id")
        return publishing.nightly_sell_in(spark, store, build, now, {"erp": written}, {"erp": 3})

    assert run(5, 1, 9).result == "waiting" and built == []
    assert run(5, 4, 0).result == "refused"
    assert (run(6, 4, 100).result, run(7, 5, 100).result) == ("published", "current")
    refused = run(30, 29, 97)
    assert (refused.result, refused.baseline, read_released(spark, store, "primary_sales").count()) == ("refused", {"ERP": 100}, 100)
    assert run(31, 29, 98).result == "published" and run(50, 49, 97).baseline == {"ERP": 98}


def test_order_records(spark, store):
    record = ('{"order_reference":"S1","creation_date":"2026-03-31 17:00:00","customer":[3,"false"],"delivery_address":false,"total":0,"invoice_status":"no",'
              '"effective_date":false,"payment_terms":[1,"CBD"],"salesperson":false,"status":"done"}')
    texts = [record, record, record.replace('"done"', '"draft"'), record.replace('"done"', '"odd"').replace('"total":0', '"total":false').replace("17:00", "16:59")]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = erp.export_orders(spark.createDataFrame([(t,) for t in texts], "value string"), store).select(
        "quarter", "customer", "delivery_address", "total", "invoice_status", "effective_date", "payment_terms", "status")
    done = ("2026 Q2", "false", None, 0.0, "Nothing to Invoice", None, "CBD", "Sales Done")
    assert rows(got) == [("2026 Q1", "false", None, None, "Nothing to Invoice", None, "CBD", "odd"), done, done]
