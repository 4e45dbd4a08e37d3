"""Schema-level operations on landed frames: header names, column aliases,
unions by name and a source-file tag.

These touch only the schema (or add one metadata column); no rows move.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def standard_name(name: str) -> str:
    """Header rule: trim, upper, white space to '_', characters outside
    A-Z 0-9 '_' dropped, '_' runs collapsed, outer '_' removed."""
    s = re.sub(r"\s+", "_", name.strip().upper())
    s = re.sub(r"[^A-Z0-9_]", "", s)
    return re.sub(r"_+", "_", s).strip("_")


def standard_names(names: Sequence[str]) -> list[str]:
    """Standard names made unique: blanks become UNNAMED_i (1-based position),
    repeats get the first free of _1, _2, ... in order of appearance."""
    out: list[str] = []
    for i, name in enumerate(names, start=1):
        s = standard_name(name) or f"UNNAMED_{i}"
        free = (s if k == 0 else f"{s}_{k}" for k in range(len(out) + 1))
        out.append(next(n for n in free if n not in out))
    return out


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by `standard_names` (schema only)."""
    return df.toDF(*standard_names(df.columns))


PERIOD_ALIASES = ("THBL", "THBLREK", "DLPD_TGLBACA", "MONTH")


def alias_period_columns(df: DataFrame) -> DataFrame:
    """Rename columns whose A-Z0-9 form equals a period column name (THBL,
    THBLREK, DLPD_TGLBACA, MONTH), never replacing a column that already has the
    canonical name."""
    def key(name: str) -> str:
        return re.sub(r"[^A-Z0-9]", "", name.upper())

    wanted = {key(p): p for p in PERIOD_ALIASES}
    present = set(df.columns)
    renames = {}
    for c in df.columns:
        target = wanted.get(key(c))
        if target and c != target and target not in present and target not in renames.values():
            renames[c] = target
    return df.withColumnsRenamed(renames) if renames else df


HIERARCHY_ALIASES = {"UNIT_UID": "UNITUPI", "UNIT_UP3": "UNITAP", "UNIT_ULP": "UNITUP"}


def map_hierarchy_columns(df: DataFrame) -> DataFrame:
    """Inspection files name the hierarchy UNIT_UID / UNIT_UP3 / UNIT_ULP; the
    facts use UNITUPI / UNITAP / UNITUP."""
    renames = {a: b for a, b in HIERARCHY_ALIASES.items() if a in df.columns and b not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def map_coordinate_columns(df: DataFrame) -> DataFrame:
    """KOORDINAT_X / KOORDINAT_Y from LATITUDE / LONGITUDE when present (they
    win), else from LAT / LON / LNG when the canonical column is missing, else
    NULL text."""
    cols = set(df.columns)

    def source(canonical: str, first: str, others: Iterable[str]):
        if first in cols:
            return F.col(first)
        if canonical in cols:
            return F.col(canonical)
        for o in others:
            if o in cols:
                return F.col(o)
        return F.lit(None).cast("string")

    return df.withColumns(
        {
            "KOORDINAT_X": source("KOORDINAT_X", "LATITUDE", ("LAT",)),
            "KOORDINAT_Y": source("KOORDINAT_Y", "LONGITUDE", ("LON", "LNG")),
        }
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name in first-seen column order; columns a frame
    lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def with_source_file(df: DataFrame, name: str = "SOURCE_FILE") -> DataFrame:
    """Tag each row with the name of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_name"))


def scan_fact(spark: SparkSession, path: str, tag_source: bool = False) -> DataFrame:
    """All monthly files of a fact, columns merged by name (missing -> NULL),
    partition keys kept as text."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if tag_source:
        df = with_source_file(df, "_FILE")
    if "MONTH" in df.columns:
        df = df.withColumn("MONTH", F.col("MONTH").cast("string"))
    return df


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Create or replace a temporary view `name` over the Parquet data at `path`."""
    df = scan_fact(spark, path)
    df.createOrReplaceTempView(name)
    return df


ID_LIKE = re.compile(r"^(ID_.*|.*_ID|IDPEL|LOCATION_CODE|MONTH|MONTH_KEY|YEAR|TAHUN|BULAN|THBL|THBLREK|LATITUDE|LONGITUDE|KOORDINAT_X|KOORDINAT_Y|ROW_NO)$")


def numeric_features(df: DataFrame) -> list[str]:
    """Numeric columns usable as statistical features: ids, months, years and
    coordinates excluded; in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and not ID_LIKE.match(f.name.upper())]


def pick_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """The first existing column among candidate names (case-insensitive)."""
    lower = {c.lower(): c for c in df.columns}
    for c in candidates:
        if c.lower() in lower:
            return lower[c.lower()]
    return None


def dedup_composite(df: DataFrame, order_by: Sequence[str] = ("SOURCE_FILE", "ROW_NO")) -> DataFrame:
    """First row per (IDPEL, LOCATION_CODE, READ_DATE, SUSPECT_NAME), using the
    key columns the frame has (NULL counts as ''); all columns when it has none."""
    from meterwatch.operators.dedup import first_per_key

    keys = [c for c in ("IDPEL", "LOCATION_CODE", "READ_DATE", "SUSPECT_NAME") if c in df.columns]
    if not keys:
        return df.dropDuplicates()
    key_cols = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    order = [c for c in order_by if c in df.columns] or keys
    return first_per_key(df, key_cols, order)
