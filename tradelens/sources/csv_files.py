"""Exports in CSV files whose layouts differ from file to file.

A landing folder holds one sub-folder ``src_file=<name>`` per export. Its records are read as
lists of cells, so that files with other column orders go through the same scan; the header of
each file then says which cell is which column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.session import written

MOST_COLUMNS = 64
BYTE_ORDER_MARK = "﻿"


def _placed(rows: DataFrame) -> DataFrame:
    """Rows as read from files, with the block they come from and an order inside it."""
    return rows.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))


def _records(rows: DataFrame, cells: Column, fits: Column) -> DataFrame:
    """src_file, row_no, cells and fits of rows from ``_placed``, with empty fields as null.

    A file is read in blocks: a record's place is the rows of the blocks before its own and its
    place in that, so a large file is numbered by several tasks.
    """
    placed = rows.select("src_file", "_path", "_start", "_id", fits.alias("fits"), cells.alias("cells"))
    block = ["src_file", "_path", "_start"]
    before = Window.partitionBy("src_file").orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*block).agg(F.count("*").alias("_rows")).select(*block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("_id")) - 1
    filled = F.transform("cells", lambda c: F.nullif(c, F.lit("")))
    return placed.withColumn("_inside", inside).join(starts, block).select("src_file", (F.col("_before") + F.col("_inside")).alias("row_no"), filled.alias("cells"), "fits")


def _cell_names(columns: int) -> list[str]:
    return [f"c{i}" for i in range(columns)]


def csv_records(spark: SparkSession, folder: str, sep: str = ",", columns: int = MOST_COLUMNS) -> DataFrame:
    """Records of UTF-8 files whose fields may hold line breaks.

    Returns src_file, row_no (from 0 in each file), cells (list of ``columns`` texts; null where a
    field is empty, quoted or not, or missing) and fits, whether the record had exactly
    ``columns`` fields. Such a file can only be read by one task.
    """
    names = _cell_names(columns)
    schema = ", ".join(f"{c} string" for c in [*names, "misfit", "src_file"])
    rows = spark.read.schema(schema).options(sep=sep, multiLine=True, escape='"', columnNameOfCorruptRecord="misfit",
                                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    return _records(_placed(rows), F.array(*names), F.col("misfit").isNull())


def _latin_text(line: Column) -> Column:
    """Bytes in Windows-1252: Latin-1 except for the 27 signs from 0x80 to 0x9F."""
    signs = [(chr(b), bytes([b]).decode("cp1252", "ignore")) for b in range(0x80, 0xA0)]
    given = [(a, b) for a, b in signs if b]
    return F.translate(F.decode(line.cast("binary"), "ISO-8859-1"), "".join(a for a, _ in given), "".join(b for _, b in given))


def line_records(spark: SparkSession, folder: str, separators: str = ",", columns: int = MOST_COLUMNS, files: str = "*") -> DataFrame:
    """Records of files with one record per line, as ``csv_records`` gives them.

    Each file may have its own encoding, UTF-8 or else Windows-1252, and its own separator: the
    one of ``separators`` that its first line holds most often. ``files`` is a pattern for the
    names of the exports to read.
    """
    lines = _placed(spark.read.schema("value string, src_file string").option("basePath", folder).text(f"{folder}/src_file={files}"))
    often = lambda sep: F.length("value") - F.length(F.replace("value", F.lit(sep)))
    best = F.array_max(F.array(*[F.struct(often(sep).alias("n"), F.lit(-i).alias("i")) for i, sep in enumerate(separators)]))["i"]
    kinds = written(lines.groupBy("src_file").agg(F.bool_and(F.is_valid_utf8("value")).alias("_utf8"), F.min_by(-best, F.struct("_path", "_start", "_id")).alias("_sep")), "file-kinds")
    names = _cell_names(columns)
    schema = ", ".join(f"{c} string" for c in [*names, "misfit"])
    text = F.regexp_replace(F.when(F.col("_utf8"), F.col("value")).otherwise(_latin_text(F.col("value"))), f"^{BYTE_ORDER_MARK}", "")
    parsed = lambda sep: F.from_csv(text, schema, {"sep": sep, "escape": '"', "columnNameOfCorruptRecord": "misfit", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    record = F.coalesce(*[F.when(F.col("_sep") == i, parsed(sep)) for i, sep in enumerate(separators)])
    rows = lines.join(F.broadcast(kinds), "src_file").withColumn("_record", record)  # a row per file
    return _records(rows, F.array(*[F.col("_record")[c] for c in names]), F.col("_record.misfit").isNull())


def _positions(header: Column, names: Sequence[str], last: str | None) -> Column:
    """The cell that holds each name, from 1; null where the header lacks it."""
    places = [F.nullif(F.array_position(header, name), F.lit(0)).cast("int").alias(name) for name in names]
    if last is not None:
        places.append(F.array_max(F.transform(header, lambda c, i: F.when(c.isNotNull(), i + 1))).cast("int").alias(last))
    return F.struct(*places)


def named_columns(records: DataFrame, names: Sequence[str], is_header: Column | None = None, optional: Sequence[str] = (),
                  last: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The records below each file's header with their columns by name, and the files rejected.

    The header is the first row, or the first for which ``is_header`` holds; names are compared
    without outer spaces. A file without a header, or whose header lacks a name that is not
    ``optional``, gives no rows. ``last`` names the header's last column, whatever it is called
    there. Returns (src_file, row_no from 1 below the header, names) and
    (src_file, reason).
    """
    records = written(records, "records")
    header = F.transform("cells", lambda c: F.trim(F.replace(c, F.lit(BYTE_ORDER_MARK), F.lit(""))))
    found = F.col("row_no") == 0 if is_header is None else is_header
    heads = records.groupBy("src_file").agg(F.min_by(F.when(found, F.struct(F.col("row_no").alias("at"), _positions(header, names, last).alias("where"))), F.when(found, F.col("row_no"))).alias("head"))
    lacking = F.array_join(F.array_compact(F.array(*[F.when(F.col("head.where")[n].isNull(), F.lit(n)) for n in names if n not in optional], F.lit(None).cast("string"))), ", ")
    reason = F.when(F.col("head").isNull(), F.lit("no header")).when(lacking != "", F.concat(F.lit("header lacks "), lacking))
    heads = written(heads.withColumn("reason", reason), "headers")
    rows = records.join(heads.where("reason is null"), "src_file").where(F.col("row_no") > F.col("head.at"))
    picked = [F.try_element_at("cells", F.col("head.where")[n]).alias(n) for n in (*names, *([last] if last else []))]
    return rows.select("src_file", (F.col("row_no") - F.col("head.at")).alias("row_no"), *picked), heads.where("reason is not null").select("src_file", "reason")


def by_position(records: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Records of files without a header, named in order, and the files rejected for a record that doesn't fit.

    ``records`` must have been read with as many columns as there are ``names``.
    """
    records = written(records, "records")
    misfits = records.groupBy("src_file").agg(F.count_if(~F.col("fits")).alias("_misfits")).where("_misfits > 0")
    rows = records.join(misfits, "src_file", "left_anti").select("src_file", (F.col("row_no") + 1).alias("row_no"), *[F.col("cells")[i].alias(n) for i, n in enumerate(names)])
    return rows, misfits.select("src_file", F.format_string("%d records without " + str(len(names)) + " columns", "_misfits").alias("reason"))
