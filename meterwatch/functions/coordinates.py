"""Coordinate text parsing.

Coordinates arrive as text in many shapes: '-5.4243', '-5,4243', dot-grouped
digits '-5.424.332.222', digits only '-54243322220', a stray quote
'105.26'105.11111', swapped pairs and null words.

The parser is a ladder of Column expressions applied in stages
(`parse_coordinates`): each stage takes the result of the one before as a value,
instead of copying the whole expression tree into every branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.text import as_col
from meterwatch.vocab import NULL_COORDINATE_WORDS, WIDE_BOX


def _normalized_text(c: Column) -> Column:
    """Stage 1: trimmed text, null words -> NULL, decimal comma -> point,
    A'B -> A followed by the digits of B."""
    t = F.trim(c.cast("string"))
    s = F.when(~t.contains(".") & t.contains(","), F.regexp_replace(t, ",", ".")).otherwise(t)
    s = F.when(
        s.contains("'"),
        F.concat(
            F.substring_index(s, "'", 1),
            F.regexp_replace(F.regexp_extract(s, r"^[^']*'(.*)$", 1), r"[^0-9]", ""),
        ),
    ).otherwise(s)
    return F.when(~F.upper(t).isin(*NULL_COORDINATE_WORDS), s)


def _value(s: Column, digits: Column) -> Column:
    """Stage 2: number from the normalised text `s` and its digits."""
    n = F.length(digits)
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    points = F.length(s) - F.length(F.regexp_replace(s, r"\.", ""))

    def with_point(int_digits: int) -> Column:
        return F.concat(sign, F.substring(digits, 1, int_digits), F.lit("."), F.substr(digits, F.lit(int_digits + 1))).try_cast("double")

    return (
        F.when(points >= 2, F.when(n <= 10, with_point(1)).otherwise(with_point(3)))
        .when(s.rlike(r"^[+-]?\d+$"), F.when(n == 11, with_point(1)).when(n >= 12, with_point(3)))
        .otherwise(s.try_cast("double"))
    )


def parse_coordinate(c: Column | str) -> Column:
    """Coordinate text -> double, NULL when unusable (single-expression form;
    for whole columns of a DataFrame prefer `parse_coordinates`).

    - null words ('', NULL, NONE, NAN, '-', N/A in any case) give NULL;
    - a comma without a point is a decimal comma;
    - A'B (stray quote) is A followed by the digits of B;
    - two or more points: sign and all digits, with one integer digit when there
      are at most 10 digits, else three;
    - digits only: 11 digits -> one integer digit, 12 or more -> three, fewer NULL;
    - otherwise a plain decimal;
    - an absolute value below 1 gives NULL.
    """
    s = _normalized_text(as_col(c))
    v = _value(s, F.regexp_replace(s, r"[^0-9]", ""))
    return F.when(F.abs(v) >= 1, v)


def parse_coordinates(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds parsed coordinates: {output column: text column}.

    The texts go through the stages together, as one array: written out for every column,
    the expressions make code too long for the JVM to compile, and it runs many times slower."""
    texts = F.array(*[F.col(src).cast("string") for src in columns.values()])
    parts = F.transform(F.transform(texts, _normalized_text), lambda s: F.struct(s.alias("s"), F.regexp_replace(s, r"[^0-9]", "").alias("d")))
    values = F.transform(F.transform(parts, lambda p: _value(p["s"], p["d"])), lambda v: F.when(F.abs(v) >= 1, v))
    df = df.withColumn("_coordinates", values)
    return df.withColumns({out: F.col("_coordinates")[i] for i, out in enumerate(columns)}).drop("_coordinates")


def in_box(lat: Column, lon: Column, box: dict = WIDE_BOX) -> Column:
    """True when (lat, lon) lies inside the box (bounds inclusive)."""
    (la0, la1), (lo0, lo1) = box["lat"], box["lon"]
    return F.coalesce(lat.between(la0, la1) & lon.between(lo0, lo1), F.lit(False))


def fix_pair(x: Column, y: Column, box: dict = WIDE_BOX) -> tuple[Column, Column]:
    """(lat, lon) from a parsed pair: as is when inside the box, swapped when the
    reversed pair is inside, else both NULL. The pair is kept or dropped as a
    whole. `x` and `y` should be plain columns (see `checked_pair`)."""
    as_is = in_box(x, y, box)
    swapped = in_box(y, x, box)
    lat = F.when(as_is, x).when(swapped, y)
    lon = F.when(as_is, y).when(swapped, x)
    return lat, lon


def checked_pair(
    df: DataFrame, x_text: str, y_text: str, lat_out: str = "LAT", lon_out: str = "LON", box: dict = WIDE_BOX
) -> DataFrame:
    """Parses two coordinate text columns and keeps the pair only when it (or
    its swap) lies in `box`; adds `lat_out`, `lon_out`."""
    df = parse_coordinates(df, {"_px": x_text, "_py": y_text})
    lat, lon = fix_pair(F.col("_px"), F.col("_py"), box)
    return df.withColumns({lat_out: lat, lon_out: lon}).drop("_px", "_py")
