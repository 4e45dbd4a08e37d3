"""Customer / location id normalisation.

Ids are 12-digit numbers kept as text, but spreadsheets deliver them as
'510000012345.0', ' 510000012345 ' or '5.10000012345E+11'. All sources share one
key space, so every join on ids goes through :func:`normalize_id` on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.text import as_col

_TRAILING_ZERO_FRACTION = r"^(\d+)\.0+$"
_SCIENTIFIC = r"^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+$"


def normalize_id(c: Column | str) -> Column:
    """Normalised id text.

    Rules: trim; NULL becomes ''; digits followed by '.' and zeros lose the
    fraction; an integral number in scientific notation becomes its plain digits;
    anything else (non-integral numbers, other text) stays as trimmed. The rule is
    idempotent, and the result is '' exactly when the trimmed input is blank
    (`is_blank_id`), which lets filters test the cheap form.

    The scientific-notation branch (a decimal parse) only runs for text holding
    an 'E'; the common shapes cost one trim and one anchored regex.
    """
    t = F.trim(F.coalesce(as_col(c).cast("string"), F.lit("")))
    plain = F.regexp_replace(t, _TRAILING_ZERO_FRACTION, "$1")
    maybe_sci = (F.instr(t, "E") > 0) | (F.instr(t, "e") > 0)
    exact = t.try_cast("decimal(38,10)")
    integral = F.floor(exact)
    return F.when(
        maybe_sci & t.rlike(_SCIENTIFIC) & (exact == integral), integral.cast("string")
    ).otherwise(plain)


def is_blank_id(c: Column | str) -> Column:
    """True when the id normalises to '' (NULL or blank text), without normalising."""
    return F.trim(F.coalesce(as_col(c).cast("string"), F.lit(""))) == ""
