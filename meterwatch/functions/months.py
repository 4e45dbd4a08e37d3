"""Month keys.

A month key is the text 'YYYYMM'; string order equals time order, so history
filters are plain string comparisons on a partition column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.text import as_col

# A readings file name carries its ten-day period: ..._ANEV_YYYYMMDD-YYYYMMDD_...
PERIOD_NAME_PATTERN = r"(?i)AN{1,2}EV_(\d{8})-(\d{8})"


def normalize_month(c: Column | str) -> Column:
    """Any month-like text -> 'YYYYMM', else NULL.

    Digits only, the first six kept, valid when the month part is 01-12:
    '202606', '2026-06', '2026/06' and '202606.0' all give '202606'.
    """
    digits = F.regexp_replace(as_col(c).cast("string"), r"[^0-9]", "")
    six = F.substring(digits, 1, 6)
    mm = F.substring(six, 5, 2)
    return F.when((F.length(six) == 6) & (mm >= "01") & (mm <= "12"), six)


def month_of(ts: Column | str) -> Column:
    """'YYYYMM' of a date or timestamp; NULL stays NULL."""
    return F.date_format(as_col(ts), "yyyyMM")


def has_period_name(file_name: Column | str) -> Column:
    """True when the file name carries a readings period (cheaper than extracting it)."""
    return F.coalesce(as_col(file_name).rlike(PERIOD_NAME_PATTERN), F.lit(False))


def month_from_period_name(file_name: Column | str) -> Column:
    """Month of a readings file from the start date of its period, else NULL."""
    start = F.regexp_extract(as_col(file_name), PERIOD_NAME_PATTERN, 1)
    return F.when(start != "", F.substring(start, 1, 6))


def months_back(month: str, n: int) -> str:
    """The month key n calendar months before `month` (crossing years)."""
    y, m = int(month[:4]), int(month[4:6])
    index = y * 12 + (m - 1) - n
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def month_window(month: str, size: int = 6) -> tuple[str, str]:
    """First and last month key of the `size` calendar months ending at `month`."""
    return months_back(month, size - 1), month


def month_label(month: Column | str) -> Column:
    """Display label of a month key: '202507' -> 'Juli 2025'; other text unchanged."""
    from meterwatch.vocab import MONTH_NAMES

    m = as_col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    mm = F.substring(m, 5, 2).try_cast("int")
    label = F.concat(F.element_at(names, mm), F.lit(" "), F.substring(m, 1, 4))
    return F.when((F.length(m) == 6) & mm.between(1, 12), label).otherwise(m)


EXCEL_EPOCH = "1899-12-30"
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy", "dd-MM-yyyy", "yyyyMMdd")


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Mixed date text -> timestamp_ntz, NULL when unparsable: the first format
    that parses wins; a bare number 1..100000 is an Excel serial day count
    (days since 1899-12-30, fraction = time of day)."""
    t = F.trim(as_col(c).cast("string"))
    parsed = [F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in formats]
    serial = t.try_cast("double")
    excel = F.when(
        t.rlike(r"^\d+(\.\d+)?$") & serial.between(1, 100000),
        F.timestamp_add("SECOND", F.round(serial * 86400).cast("long"), F.lit(EXCEL_EPOCH).cast("timestamp_ntz")),
    )
    return F.coalesce(excel, *parsed)


def month_scope(read_date: Column | str, billing_month: Column | str) -> Column:
    """Deduplication scope of a billing row: month of its read date, else its
    normalised billing month, else ''."""
    return F.coalesce(month_of(read_date), normalize_month(billing_month), F.lit(""))


def resolve_row_month(
    read_date: Column | None, thbl: Column | None, thblrek: Column | None, month: Column | None = None
) -> Column:
    """Month of a billing row from whichever period columns a file has.

    When the read date lies within [first of the earlier, end of the later]
    month of THBL..THBLREK (or of the one bound present), its own month;
    otherwise MONTH, then THBLREK, then THBL (normalised); else ''. Columns a
    file lacks are passed as None, so the fallback is chosen by column
    presence, not per row.
    """
    bounds = [normalize_month(c) for c in (thbl, thblrek) if c is not None]
    tail = [normalize_month(c) for c in (month, thblrek, thbl) if c is not None]
    fallback = F.coalesce(*tail, F.lit("")) if tail else F.lit("")
    if read_date is None or not bounds:
        return fallback
    lo = F.least(*bounds) if len(bounds) > 1 else bounds[0]
    hi = F.greatest(*bounds) if len(bounds) > 1 else bounds[0]
    start = F.to_date(F.concat(lo, F.lit("01")), "yyyyMMdd")
    end = F.last_day(F.to_date(F.concat(hi, F.lit("01")), "yyyyMMdd"))
    d = F.to_date(read_date)
    inside = d.between(start, end)
    return F.when(F.coalesce(inside, F.lit(False)), month_of(read_date)).otherwise(fallback)


def latest_month(df, month_col: str = "MONTH") -> str | None:
    """The greatest month key of a frame (one aggregated value), for reports
    that default to the latest available month."""
    row = df.agg(F.max(month_col).alias("m")).collect()[0]
    return row["m"]
