"""Date parsing and calendar periods.

Report dates come as ISO text, day-first text, ``d-MMM-yy`` with Indonesian month
abbreviations, or Excel serial day numbers. Parsing tries an ordered list of formats and
the first that parses wins; anything else is null. Periods (dekads, quarters) are plain
column arithmetic so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations to month numbers: English, plus the Indonesian spellings
# Mei (May), Agu (Aug), Okt (Oct) and Des (Dec). Keys are lower case.
MONTHS_EN = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}
MONTHS_ID_EXTRA = {"mei": 5, "agu": 8, "okt": 10, "des": 12}
# The Indonesian abbreviations exactly as the chain extracts write them.
MONTHS_ID = ["Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des"]
# Excel counts serial days from this date.
EXCEL_EPOCH = "1899-12-30"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Indonesian month abbreviations that differ from the English ones, with their English spelling.
ID_TO_EN = [("Mei", "May"), ("Agu", "Aug"), ("Okt", "Oct"), ("Des", "Dec")]


def parse_dmy_abbrev(col: Column | str, case_blind: bool = True, sep: str = "-", two_digit_year: bool = True,
                     months: list[str] | None = None) -> Column:
    """'dd-Mon-yy' (or 'd Mon yyyy' with sep=' ' and two_digit_year=False) to a date.

    The month may be an English or an Indonesian abbreviation; with ``months`` only those
    spellings are accepted, matched exactly unless ``case_blind``. The Indonesian names are
    rewritten to English and the text is parsed once by ``try_to_date``; invalid dates
    (such as 31 February) are null.
    """
    names = months or sorted({m.capitalize() for m in MONTHS_EN} | {m.capitalize() for m in MONTHS_ID_EXTRA})
    year_re = r"\d{2}" if two_digit_year else r"\d{4}"
    sep_re = r"\s+" if sep == " " else sep
    flags = "(?i)" if case_blind else ""
    pattern = rf"{flags}^\s*\d{{1,2}}{sep_re}({'|'.join(names)}){sep_re}{year_re}\s*$"
    s = F.trim(_c(col).cast("string"))
    text = s
    for ind, eng in ID_TO_EN:
        text = F.regexp_replace(text, rf"(?i)(?<=^|[\s-]){ind}(?=$|[\s-])", eng)
    if sep == " ":
        text = F.regexp_replace(text, r"\s+", " ")
    fmt = f"d{sep}MMM{sep}{'yy' if two_digit_year else 'yyyy'}"
    return F.when(s.rlike(pattern), F.try_to_date(text, fmt))


def parse_indonesian_short(col: Column | str) -> Column:
    """Chain extract date 'dd-Mon-yy' with the Indonesian abbreviations (exact case), year 20yy."""
    return parse_dmy_abbrev(col, case_blind=False, months=MONTHS_ID)


def parse_day_first(col: Column | str) -> Column:
    """Day-first 'd/m/yyyy' with an optional ' HH:MM' to a timestamp; invalid is null."""
    s = F.trim(_c(col).cast("string"))
    # a format that can't fit isn't tried, as a failed attempt takes far longer than a parsed value
    return F.when(s.contains(":"), F.try_to_timestamp(s, F.lit("d/M/yyyy H:mm"))).otherwise(F.try_to_timestamp(s, F.lit("d/M/yyyy")))


def excel_serial_to_date(col: Column | str) -> Column:
    """Whole number of days since 1899-12-30 to a date; other text is null."""
    s = F.trim(_c(col).cast("string"))
    n = F.when(s.rlike(r"^[0-9]{1,6}$"), s.cast("int"))
    return F.when(n.isNotNull(), F.date_add(F.lit(EXCEL_EPOCH).cast("date"), n))


def parse_iso_date(col: Column | str) -> Column:
    s = F.trim(_c(col).cast("string"))
    return F.when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(s, "yyyy-M-d"))


def parse_dmy_slash(col: Column | str) -> Column:
    s = F.trim(_c(col).cast("string"))
    return F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, "d/M/yyyy"))


# Ordered format list of distributor sheets: (name, parser).
SHEET_DATE_FORMATS = [
    ("yyyy-MM-dd", parse_iso_date),
    ("d/M/yyyy", parse_dmy_slash),
    ("d MMM yyyy", lambda c: parse_dmy_abbrev(c, sep=" ", two_digit_year=False)),
    ("d-MMM-yy", lambda c: parse_dmy_abbrev(c, sep="-", two_digit_year=True)),
    ("excel serial", excel_serial_to_date),
]


def parse_sheet_date(col: Column | str, formats=None) -> tuple[Column, Column]:
    """(parsed date, name of the winning format) trying ``formats`` in order."""
    formats = formats or SHEET_DATE_FORMATS
    parsed = [(name, fn(col)) for name, fn in formats]
    value = F.coalesce(*[p for _, p in parsed])
    fmt = None
    for name, p in parsed:
        fmt = F.when(p.isNotNull(), F.lit(name)) if fmt is None else fmt.when(p.isNotNull(), F.lit(name))
    return value, fmt


def month_start(col: Column | str) -> Column:
    return F.trunc(_c(col).cast("date"), "month")


def dekad_index(col: Column | str) -> Column:
    """1 for days 1-10, 2 for 11-20, 3 for 21 to month end."""
    return F.least(F.floor((F.dayofmonth(_c(col)) - 1) / 10) + 1, F.lit(3)).cast("int")


def dekad_start(col: Column | str) -> Column:
    d = _c(col).cast("date")
    return F.date_add(F.trunc(d, "month"), (dekad_index(d) - 1) * 10)


def dekad_end(col: Column | str) -> Column:
    d = _c(col).cast("date")
    k = dekad_index(d)
    return F.when(k == 3, F.last_day(d)).otherwise(F.date_add(F.trunc(d, "month"), k * 10 - 1))


def quarter_label(col: Column | str) -> Column:
    """'yyyy Qn' of a date or timestamp."""
    d = _c(col)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def quarter_bounds(quarter: str) -> tuple[str, str]:
    """('yyyy-MM-01', first day of the next quarter) of a 'yyyy Qn' or 'yyyy-Qn' label."""
    import re

    m = re.match(r"^\s*(\d{4})\s*-?\s*Q([1-4])\s*$", quarter, re.IGNORECASE)
    if not m:
        raise ValueError(f"quarter must look like '2026 Q1', got {quarter!r}")
    year, q = int(m.group(1)), int(m.group(2))
    start_month = (q - 1) * 3 + 1
    end_year, end_month = (year + 1, 1) if q == 4 else (year, start_month + 3)
    return f"{year:04d}-{start_month:02d}-01", f"{end_year:04d}-{end_month:02d}-01"


def previous_quarter(quarter: str) -> str:
    start, _ = quarter_bounds(quarter)
    year, month = int(start[:4]), int(start[5:7])
    q = (month - 1) // 3 + 1
    return f"{year - 1} Q4" if q == 1 else f"{year} Q{q - 1}"


def next_quarter(quarter: str) -> str:
    end = quarter_bounds(quarter)[1]
    return f"{end[:4]} Q{(int(end[5:7]) - 1) // 3 + 1}"


def month_bounds(month: str) -> tuple[str, str]:
    """('yyyy-MM-01', first day of the next month) of a 'yyyy-MM' label."""
    year, mon = int(month[:4]), int(month[5:7])
    nyear, nmon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nyear:04d}-{nmon:02d}-01"


def in_half_open(col: Column | str, start: str, end: str) -> Column:
    """start <= col < end on dates given as ISO text; works on the raw column so it can be pushed down."""
    c = _c(col)
    return (c >= F.lit(start).cast("date")) & (c < F.lit(end).cast("date"))
