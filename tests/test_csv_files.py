"""CSV exports with differing layouts, on files that the tests write. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from tradelens.sources.csv_files import by_position, csv_records, line_records, named_columns


@pytest.fixture
def land(tmp_path):
    def write(**files):
        for name, content in files.items():
            os.makedirs(tmp_path / f"src_file={name}.csv")
            (tmp_path / f"src_file={name}.csv" / "part.csv").write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(tmp_path)
    return write


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_columns_are_found_by_name_and_fields_span_lines(spark, land):
    folder = land(a='﻿id,name,note\r\n007,"two\r\nlines"," a ""b"" "\r\n8,"",-\r\n', b='note,name,id\nx\\,"1,5",009\nx\\,"1,5",009\n', c="id,name\n1,2\n", d="")
    found, rejected = named_columns(csv_records(spark, folder), ["id", "name", "note"])
    assert sorted(map(str, rows(found))) == sorted(map(str, [("a.csv", 1, "007", "two\nlines", ' a "b" '), ("a.csv", 2, "8", None, "-"), ("b.csv", 1, "009", "1,5", "x\\"), ("b.csv", 2, "009", "1,5", "x\\")]))
    assert rows(rejected) == [("c.csv", "header lacks note")]


def test_optional_columns_and_encodings(spark, land):
    folder = land(a='id;name\n1;é€\n2;"x;""y"""\n'.encode("cp1252"), b="﻿name,city,id\né€,Ü,2\n", c="other")
    found, rejected = named_columns(line_records(spark, folder, ",;", files="[ab]*"), ["id", "name", "city"], optional=["city"])
    assert sorted(map(str, rows(found))) == ["('a.csv', 1, '1', 'é€', None)", "('a.csv', 2, '2', 'x;\"y\"', None)", "('b.csv', 1, '2', 'é€', 'Ü')"] and rows(rejected) == []


def test_header_below_other_lines(spark, land):
    folder = land(a="Portal|of 2025\n\nid|Qty  \n01|5\n|6\n", b="Portal\n1|2\n")
    records = line_records(spark, folder, "|", columns=2)
    found, rejected = named_columns(records, ["id"], F.trim(F.col("cells")[0]) == "id")
    assert sorted(map(str, rows(found))) == ["('a.csv', 1, '01')", "('a.csv', 2, None)"]
    assert rows(rejected) == [("b.csv", "no header")]


def test_places_hold_over_blocks_of_a_large_file(spark, land):
    folder = land(a="id|x\n" + "".join(f"{i}|{'y' * 50}\n" for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        records = line_records(spark, folder, "|", columns=2)
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        found, _ = named_columns(records, ["id"])
        assert found.where("row_no <> id + 1").count() == 0 and found.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_without_header_need_all_columns(spark, land):
    folder = land(a="1,2,\n3,4,5\n", b="1,2\n3,4,5\n", c="1,2,3,4\n")
    found, rejected = by_position(line_records(spark, folder, columns=3), ["x", "y", "z"])
    assert sorted(map(str, rows(found))) == ["('a.csv', 1, '1', '2', None)", "('a.csv', 2, '3', '4', '5')"]
    assert rows(rejected) == [("b.csv", "1 records without 3 columns"), ("c.csv", "1 records without 3 columns")]
