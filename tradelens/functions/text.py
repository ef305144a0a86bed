"""Text cleaning expressions for exported report cells.

Every function returns a native Spark ``Column``: nothing here runs Python per row.
Exports arrive with mixed case, stray spaces, tabs, no-break spaces and embedded line
breaks; these helpers give each rule one name so products apply them consistently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace including the no-break space (U+00A0), which plain \s misses.
_WS_RUN = r"[\s ]+"
_LINE_BREAK = r"\r\n|\r|\n"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_ws(col: Column | str) -> Column:
    """Whitespace runs (tab, line break, U+00A0 included) to one space, then trim."""
    return F.trim(F.regexp_replace(_c(col), _WS_RUN, " "))


def norm_key(col: Column | str) -> Column:
    """Collapsed, trimmed and upper-cased text: the usual key for free-text masters."""
    return F.upper(collapse_ws(col))


def line_breaks_to_space(col: Column | str) -> Column:
    """Each line break (CRLF, CR or LF) becomes one space; other text is untouched."""
    return F.regexp_replace(_c(col), _LINE_BREAK, " ")


def delete_literals(col: Column | str, literals: list[str]) -> Column:
    """Delete each literal substring, in order (plain text, not patterns)."""
    c = _c(col)
    for lit in literals:
        c = F.replace(c, F.lit(lit), F.lit(""))
    return c


def after_first(col: Column | str, sep: str = "_") -> Column:
    """Text after the first separator; '' when there is none; null stays null."""
    c = _c(col)
    pos = F.instr(c, sep)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(pos == 0, F.lit("")).otherwise(
        F.substring(c, pos + len(sep), 1 << 30)
    )


def first_keyword(col: Column | str, rules: list[tuple[str, str]], default: str | None = None) -> Column:
    """Ordered substring rules (case-sensitive); the first rule whose needle occurs wins."""
    c = _c(col)
    out = None
    for needle, label in rules:
        cond = c.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    default_col = F.lit(default).cast("string")
    return default_col if out is None else out.otherwise(default_col)


def excel_key(*cols: Column | str) -> Column:
    """Join parts with '-', upper-case, delete control characters, collapse space runs.

    A null part counts as empty text, so the key itself is never null.
    """
    joined = F.concat_ws("-", *[F.coalesce(_c(c), F.lit("")) for c in cols])
    no_ctrl = F.regexp_replace(F.upper(joined), r"[\x00-\x1f\x7f]", "")
    return F.regexp_replace(no_ctrl, " +", " ")


def alnum_key(col: Column | str) -> Column:
    """Only A-Z and 0-9 of the upper-cased text."""
    return F.regexp_replace(F.upper(_c(col)), "[^A-Z0-9]", "")


def safe_name(name: str) -> str:
    """Warehouse-safe column name: trimmed, each run of non-word characters to '_'."""
    import re

    return re.sub(r"\W+", "_", name.strip())


def safe_name_col(col: Column | str) -> Column:
    return F.regexp_replace(F.trim(_c(col)), r"[^\w]+", "_")
