"""Inspection outcome of a customer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.text import as_col
from meterwatch.vocab import NON_FINDING_DLPD, STATUS_FINDING, STATUS_NORMAL, STATUS_NOT_INSPECTED


def outcome_of(status_kwh: Column | str, update_status: Column | str) -> Column:
    """'NORMAL' when upper(coalesce(STATUS_KWH, UPDATE_STATUS, '')) contains
    NORMAL (a substring test, so 'TIDAK NORMAL' counts as normal), else 'TEMUAN'."""
    text = F.upper(F.coalesce(as_col(status_kwh), as_col(update_status), F.lit("")))
    return F.when(text.contains("NORMAL"), F.lit(STATUS_NORMAL)).otherwise(F.lit(STATUS_FINDING))


def inspection_status(
    inspected: Column, status_kwh: Column | str, update_status: Column | str
) -> Column:
    """'BELUM' when not inspected, else the outcome of the latest inspection."""
    return F.when(~inspected, F.lit(STATUS_NOT_INSPECTED)).otherwise(
        outcome_of(status_kwh, update_status)
    )


def is_finding(dlpd: Column | str) -> Column:
    """Whether an inspection's violation class names a violation."""
    return ~F.upper(F.trim(F.coalesce(as_col(dlpd), F.lit("")))).isin(*NON_FINDING_DLPD)
