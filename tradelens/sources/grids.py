"""Worksheets held as cell grids.

A workbook sheet is stored as rows of ``(file, sheet, row_no, cells)`` where ``cells`` is the
row's ordered list of cell texts. These helpers pick positions out of the list and promote
a header row to column names without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell(i: int, cells: str = "cells") -> Column:
    """The cell at 0-based position ``i``; null when the row is shorter."""
    return F.get(F.col(cells), i)


def is_blank_row(cells: str = "cells") -> Column:
    """True when every cell is null or empty text (an empty list included)."""
    return F.forall(F.col(cells), lambda x: x.isNull() | (x == ""))


def file_name(path: Column | str) -> Column:
    """Last path component."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def folder_after(path: Column | str, root: str) -> Column:
    """The folder right below ``root`` in a path such as 'root/<folder>/file'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, rf"^{root}/([^/]+)/", 1)
