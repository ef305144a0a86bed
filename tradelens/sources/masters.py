"""Master (dimension) tables parsed from the master workbooks' cell grid.

The masters arrive as one ``master_cells`` table holding every workbook row as a list of
cell texts. Each function here selects one sheet, skips its banner rows and names the
cells by position. Results keep ``row_no`` so that first-row-wins rules can order by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sources.grids import cell
from tradelens.sources.tables import read_table

MASTER_DATA = "masters/Master Data.xlsx"
POSTCODE_BOOK = "masters/Kode Pos.xlsx"
CUSTOMER_BOOK = "masters/Customer Master.xlsx"
CITY_CSV = "masters/city_standard.csv"


def master_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_cells")


def _sheet(cells: DataFrame, file: str, sheet: str | None, first_row: int) -> DataFrame:
    cond = F.col("file") == file
    cond = cond & (F.col("sheet").isNull() if sheet is None else F.col("sheet") == sheet)
    return cells.where(cond & (F.col("row_no") >= first_row))


def product_rows(cells: DataFrame) -> DataFrame:
    """Product sheet from row 3: ItemName, Brand, Category, Sub Category, Variant, Product Name, Type of Item."""
    rows = _sheet(cells, MASTER_DATA, "Product", 3)
    return rows.select(
        "row_no",
        cell(1).alias("item_name"),
        cell(2).alias("brand"),
        cell(3).alias("category"),
        cell(4).alias("sub_category"),
        cell(5).alias("variant"),
        cell(6).alias("product_name"),
        cell(7).alias("type_of_item"),
    )


def area_rows(cells: DataFrame) -> DataFrame:
    """Area sheet from row 5: City, Region, Province."""
    rows = _sheet(cells, MASTER_DATA, "Area", 5)
    return rows.select("row_no", cell(1).alias("city"), cell(2).alias("region"), cell(3).alias("province"))


def channel_rows(cells: DataFrame) -> DataFrame:
    """Channel sheet from row 1: Channel Group, SalesType, SubSalesType, Channel, Sub Channel."""
    rows = _sheet(cells, MASTER_DATA, "Channel", 1)
    return rows.select(
        "row_no",
        cell(0).alias("channel_group"),
        cell(1).alias("sales_type"),
        cell(2).alias("sub_sales_type"),
        cell(3).alias("channel"),
        cell(4).alias("sub_channel"),
    )


def postcode_rows(cells: DataFrame) -> DataFrame:
    """Kode Pos sheet from row 1: code, province (Area Level 1), city (Area Level 2)."""
    rows = _sheet(cells, POSTCODE_BOOK, "Kode Pos", 1)
    return rows.select("row_no", cell(0).alias("postcode"), cell(1).alias("province"), cell(2).alias("city"))


def customer_rows(cells: DataFrame) -> DataFrame:
    """Customer sheet from row 1: CustomerName, CustomerState, CustomerCity, Address."""
    rows = _sheet(cells, CUSTOMER_BOOK, "Customer", 1)
    return rows.select(
        "row_no",
        cell(0).alias("customer_name"),
        cell(1).alias("customer_state"),
        cell(2).alias("customer_city"),
        cell(3).alias("address"),
    )


def city_rows(cells: DataFrame) -> DataFrame:
    """City standard CSV from row 1: raw City, ADM2_NAME (standardized city), ADM1 (province)."""
    rows = _sheet(cells, CITY_CSV, None, 1)
    return rows.select("row_no", cell(0).alias("city"), cell(1).alias("std_city"), cell(2).alias("province"))
