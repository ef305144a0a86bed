"""Number parsing for text cells and doubles.

Quantities arrive as doubles or as text with thousands separators; money as whole
rupiah. Rounding is half to even (``bround``), never half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(col: Column | str) -> Column:
    """Text or number to double; unparsable text is null; NaN is null."""
    d = _c(col).cast("string").try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def round_half_even(col: Column | str) -> Column:
    """Double to bigint with half-to-even rounding (2.5 -> 2, 3.5 -> 4); null stays null."""
    return F.bround(_c(col).cast("double"), 0).cast("long")


def to_int_round(col: Column | str) -> Column:
    """Text to bigint: commas stripped, half to even, unparsable is null."""
    return round_half_even(as_double(F.regexp_replace(_c(col).cast("string"), ",", "")))


def to_int_truncate(col: Column | str, default: int = 0) -> Column:
    """Text to bigint toward zero; unparsable or empty is ``default`` ('1,000' is not a number)."""
    d = as_double(F.trim(_c(col).cast("string")))
    return F.coalesce(F.when(F.abs(d) < 9.2e18, d.cast("long")), F.lit(default).cast("long"))


def whole_number(col: Column | str) -> Column:
    """Text holding a whole number to bigint; '-', blanks and any other text are null."""
    s = F.trim(_c(col).cast("string"))
    return F.when(s.rlike(r"^[+-]?[0-9]{1,18}$"), s.cast("long"))


def thousands_amount(col: Column | str) -> Column:
    """Amount with dots as thousands separators: delete every '.', then a whole number; bad is 0."""
    s = F.trim(F.replace(_c(col).cast("string"), F.lit("."), F.lit("")))
    return F.coalesce(whole_number(s), F.lit(0).cast("long"))


def decimal_amount(col: Column | str) -> Column:
    """Amount where one dot or comma is the decimal mark; junk is stripped; bad is 0.

    '12,5' and '12.5' are 12.5; '1.234.567' (two marks) is 0.
    """
    s = F.regexp_replace(_c(col).cast("string"), r"[^0-9.,\-]", "")
    s = F.regexp_replace(s, ",", ".")
    ok = s.rlike(r"^-?[0-9]*\.?[0-9]+$|^-?[0-9]+\.$")
    return F.coalesce(F.when(ok, s.try_cast("double")), F.lit(0.0))


def excel_number(col: Column | str, default: float | None = 0.0) -> Column:
    """Cell text as a number: '12.0' is 12, '1,200' is not a number; bad is ``default``."""
    d = as_double(F.trim(_c(col).cast("string")))
    return d if default is None else F.coalesce(d, F.lit(default).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)
