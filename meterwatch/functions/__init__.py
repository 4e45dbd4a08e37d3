"""Column -> Column cleaning rules.

Every rule is a pure function over Spark Columns, so it runs inside whole-stage
code generation on the executors; no Python UDF is involved.
"""

from meterwatch.functions.categories import canonical_category, is_standard_category
from meterwatch.functions.coordinates import checked_pair, fix_pair, in_box, parse_coordinate, parse_coordinates
from meterwatch.functions.ids import normalize_id
from meterwatch.functions.months import (
    month_from_period_name,
    month_of,
    months_back,
    normalize_month,
)
from meterwatch.functions.status import inspection_status, outcome_of
from meterwatch.functions.text import blank_to_null, clean_text, is_blank, number_or_null

__all__ = [
    "blank_to_null",
    "canonical_category",
    "checked_pair",
    "clean_text",
    "fix_pair",
    "in_box",
    "inspection_status",
    "is_blank",
    "is_standard_category",
    "month_from_period_name",
    "month_of",
    "months_back",
    "normalize_id",
    "normalize_month",
    "number_or_null",
    "outcome_of",
    "parse_coordinate",
    "parse_coordinates",
]
