"""Suspect (meter-anomaly) analytics over the readings fact.

All location counts are exact distinct counts of LOCATION_CODE. Spark plans a
distinct count per group as two aggregations (by group and id, then by group),
both with map-side partial aggregation, so a hot location or category never
concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions import in_box
from meterwatch.functions.categories import category_member
from meterwatch.operators.paging import after_key
from meterwatch.operators.scalar import attach
from meterwatch.vocab import CATEGORIES, INSPECTED, NOT_INSPECTED, OPERATING_AREA, category_column_name

FILTER_COLUMNS = ("UNITUPI", "UNITAP", "UNITUP", "TARIFF")


def equality_filters(filters: Mapping[str, str | None] | None, allowed=FILTER_COLUMNS) -> Column:
    """AND of trimmed equalities for the given non-blank filter values."""
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        if name not in allowed:
            raise ValueError(f"unknown filter column {name!r}")
        if value is None or str(value).strip() == "":
            continue
        cond = cond & (F.trim(F.col(name).cast("string")) == str(value).strip())
    return cond


def month_slice(readings: DataFrame, month: str, filters: Mapping[str, str | None] | None = None) -> DataFrame:
    """Readings of one month; on a written fact this is a partition filter."""
    return readings.where((F.col("MONTH") == month) & equality_filters(filters))


def history_slice(readings: DataFrame, month: str) -> DataFrame:
    """Readings of all months up to and including `month`."""
    return readings.where(F.col("MONTH") <= month)


def total_locations(readings: DataFrame, month: str, filters=None) -> DataFrame:
    """MONTH, TOTAL_LOCATIONS: distinct locations of the month (0 when none)."""
    return month_slice(readings, month, filters).agg(
        F.countDistinct("LOCATION_CODE").alias("TOTAL_LOCATIONS")
    ).select(F.lit(month).alias("MONTH"), "TOTAL_LOCATIONS")


def locations_by(readings: DataFrame, month: str, dimension: str, filters=None) -> DataFrame:
    """dimension, LOCATIONS: distinct locations per non-empty value in the month."""
    return (
        month_slice(readings, month, filters)
        .where(F.col(dimension) != "")
        .groupBy(dimension)
        .agg(F.countDistinct("LOCATION_CODE").alias("LOCATIONS"))
    )


def by_classification(readings: DataFrame, month: str, filters=None) -> DataFrame:
    return locations_by(readings, month, "CATEGORY", filters)


def by_unitap(readings: DataFrame, month: str, filters=None) -> DataFrame:
    return locations_by(readings, month, "UNITAP", filters)


def by_tariff(readings: DataFrame, month: str, filters=None) -> DataFrame:
    return locations_by(readings, month, "TARIFF", filters)


def top_units(readings: DataFrame, month: str, k: int = 10) -> DataFrame:
    """RANK, UNITUP, LOCATIONS of the k units with most locations (ties by name).

    The limit becomes a TakeOrderedAndProject: each task keeps its own top k, so
    no global sort of the per-unit counts is needed."""
    counts = locations_by(readings, month, "UNITUP")
    top = counts.orderBy(F.col("LOCATIONS").desc(), F.col("UNITUP").asc()).limit(k)
    return rank_rows(top, [F.col("LOCATIONS").desc(), F.col("UNITUP").asc()]).select(
        "RANK", "UNITUP", "LOCATIONS"
    )


def rank_rows(small: DataFrame, order: list[Column], name: str = "RANK") -> DataFrame:
    """RANK 1..n over an already small (limited or aggregated-to-a-few-rows) frame."""
    return small.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def monthly_trend(readings: DataFrame, month: str) -> DataFrame:
    """MONTH, LOCATIONS for every month with readings up to `month`."""
    return (
        history_slice(readings, month)
        .groupBy("MONTH")
        .agg(F.countDistinct("LOCATION_CODE").alias("LOCATIONS"))
    )


def approx_monthly_locations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """MONTH, APPROX_LOCATIONS: HyperLogLog++ estimate of distinct locations.

    The sketch per month is a fixed-size buffer merged map-side, so the cost is
    one pass with no shuffle of ids; rsd=0.01 keeps the error within 5% with
    high probability."""
    return readings.groupBy("MONTH").agg(
        F.approx_count_distinct("LOCATION_CODE", rsd=rsd).alias("APPROX_LOCATIONS")
    )


def heatmap(readings: DataFrame, month: str) -> DataFrame:
    """UNITAP, CATEGORY, LOCATIONS for pairs that occur in the month."""
    return (
        month_slice(readings, month)
        .where((F.col("UNITAP") != "") & (F.col("CATEGORY") != ""))
        .groupBy("UNITAP", "CATEGORY")
        .agg(F.countDistinct("LOCATION_CODE").alias("LOCATIONS"))
    )


def row_count_charts(readings: DataFrame, month: str) -> DataFrame:
    """DIMENSION, VALUE, N_ROWS: readings (not locations) per tariff and category,
    from one scan of the month."""
    m = month_slice(readings, month)
    pairs = m.select(
        F.explode(
            F.array(
                F.struct(F.lit("TARIFF").alias("DIMENSION"), F.col("TARIFF").alias("VALUE")),
                F.struct(F.lit("CATEGORY").alias("DIMENSION"), F.col("CATEGORY").alias("VALUE")),
            )
        ).alias("p")
    ).select("p.*")
    return pairs.where(F.col("VALUE") != "").groupBy("DIMENSION", "VALUE").agg(
        F.count(F.lit(1)).alias("N_ROWS")
    )


def suspect_main(detail: DataFrame) -> DataFrame:
    """MONTH_KEY, CATEGORY, PELANGGAN (distinct locations), FREKUENSI (rows)."""
    return (
        detail.where(F.col("CATEGORY").isNotNull())
        .groupBy("MONTH_KEY", "CATEGORY")
        .agg(
            F.countDistinct("LOCATION_CODE").alias("PELANGGAN"),
            F.count(F.lit(1)).alias("FREKUENSI"),
        )
    )


SUMMARY_DIMENSIONS = ("MONTH_KEY", "LOCATION_CODE", "LOCATION_NAME", "UNITUPI", "UNITAP", "UNITUP", "TARIFF", "POWER")


def suspect_summary(detail: DataFrame) -> DataFrame:
    """Per location and month: readings (with a READ_DATE) in each of the nine
    categories and GRAND_TOTAL. Rows with NULL in a dimension are left out
    explicitly; other categories still yield their combination's row.

    Conditional counts in one aggregation instead of a pivot: the nine values are
    known, so no extra pass to discover them is needed."""
    kept = detail.where(F.greatest(*[F.col(c).isNull() for c in SUMMARY_DIMENSIONS]) == F.lit(False))
    counts = [
        F.count(F.when((F.col("CATEGORY") == c) & F.col("READ_DATE").isNotNull(), 1)).alias(category_column_name(c))
        for c in CATEGORIES
    ]
    agg = kept.groupBy(*SUMMARY_DIMENSIONS).agg(*counts)
    total = sum((F.col(category_column_name(c)) for c in CATEGORIES), F.lit(0)).cast("bigint")
    return agg.withColumn("GRAND_TOTAL", total)


SUMMARY_BY_LOCATION_KEYS = ("LOCATION_CODE", "LOCATION_NAME", "UNITUPI", "UNITAP", "UNITUP", "TARIFF", "POWER")


def summary_by_location(readings: DataFrame) -> DataFrame:
    """Readings per location and its six attributes, all months."""
    return readings.groupBy(*SUMMARY_BY_LOCATION_KEYS).agg(F.count(F.lit(1)).alias("N_READINGS"))


def category_list(category: Column | str = "CATEGORY") -> Column:
    """Sorted distinct non-empty categories joined with ', ' ('' when none).

    The set per location is bounded by the category vocabulary."""
    c = F.col(category) if isinstance(category, str) else category
    return F.array_join(F.array_sort(F.collect_set(F.when(c != "", c))), ", ")


def suspect_locations(readings: DataFrame, month: str) -> DataFrame:
    """One row per location of the month: smallest attribute values, sorted
    category list and number of readings."""
    return (
        month_slice(readings, month)
        .groupBy("LOCATION_CODE")
        .agg(
            *[F.min(c).alias(c) for c in ("LOCATION_NAME", "UNITUPI", "UNITAP", "UNITUP", "TARIFF", "POWER")],
            category_list().alias("CATEGORIES"),
            F.count(F.lit(1)).alias("N_READINGS"),
        )
        .select("LOCATION_CODE", "LOCATION_NAME", "UNITUPI", "UNITAP", "UNITUP", "TARIFF", "POWER", "CATEGORIES", "N_READINGS")
    )


# --------------------------------------------------------------------------- legacy dashboard


def dash_totals(readings: DataFrame) -> DataFrame:
    """N_ROWS, N_LOCATIONS, N_UNITS, N_CATEGORIES over all readings."""
    return readings.agg(
        F.count(F.lit(1)).alias("N_ROWS"),
        F.countDistinct("LOCATION_CODE").alias("N_LOCATIONS"),
        F.countDistinct(F.when(F.col("UNITUP") != "", F.col("UNITUP"))).alias("N_UNITS"),
        F.countDistinct(F.when(F.col("CATEGORY") != "", F.col("CATEGORY"))).alias("N_CATEGORIES"),
    )


def dash_top_unit(readings: DataFrame, k: int = 10) -> DataFrame:
    """RANK, UNITUP, N_ROWS, N_CATEGORIES of the k units with most readings."""
    counts = (
        readings.where(F.col("UNITUP") != "")
        .groupBy("UNITUP")
        .agg(
            F.count(F.lit(1)).alias("N_ROWS"),
            F.countDistinct(F.when(F.col("CATEGORY") != "", F.col("CATEGORY"))).alias("N_CATEGORIES"),
        )
    )
    order = [F.col("N_ROWS").desc(), F.col("UNITUP").asc()]
    return rank_rows(counts.orderBy(*order).limit(k), order).select("RANK", "UNITUP", "N_ROWS", "N_CATEGORIES")


def dash_location_distribution(readings: DataFrame) -> DataFrame:
    """LOCATION_NAME, N_ROWS: readings per location name as stored."""
    return readings.groupBy("LOCATION_NAME").agg(F.count(F.lit(1)).alias("N_ROWS"))


# --------------------------------------------------------------------------- one location

TREND_SERIES = ("VOLTAGE_L1", "VOLTAGE_L2", "VOLTAGE_L3", "CURRENT_L1", "CURRENT_L2", "CURRENT_L3")


def location_trend(readings: DataFrame, month: str, location: str) -> DataFrame:
    """SOURCE_FILE, ROW_NO, READ_DATE, SERIES, VALUE: the six phase series of one
    location in a month, long form, NULL points omitted."""
    one = month_slice(readings, month).where(
        (F.col("LOCATION_CODE") == location) & F.col("READ_DATE").isNotNull()
    )
    points = F.explode(
        F.array(*[F.struct(F.lit(s).alias("SERIES"), F.col(s).alias("VALUE")) for s in TREND_SERIES])
    )
    return (
        one.select("SOURCE_FILE", "ROW_NO", "READ_DATE", points.alias("p"))
        .select("SOURCE_FILE", "ROW_NO", "READ_DATE", "p.SERIES", "p.VALUE")
        .where(F.col("VALUE").isNotNull())
    )


def location_reading_stats(readings: DataFrame, month: str, location: str) -> DataFrame:
    """N_READINGS, AVG_POWER_FACTOR, AVG_VOLTAGE_L1 of one location in a month."""
    return (
        month_slice(readings, month)
        .where(F.col("LOCATION_CODE") == location)
        .agg(
            F.count(F.lit(1)).alias("N_READINGS"),
            F.avg("POWER_FACTOR_TOTAL").alias("AVG_POWER_FACTOR"),
            F.avg("VOLTAGE_L1").alias("AVG_VOLTAGE_L1"),
        )
    )


def contains_text(columns: Sequence[str], text: str) -> Column:
    """Whether one of the columns contains the text, whatever the case; no character is special."""
    wanted = F.lower(F.lit(text.strip()))
    return reduce(or_, [F.contains(F.lower(F.coalesce(name, F.lit(""))), wanted) for name in columns])


UNIT_LEVELS = ("UNITUPI", "UNITAP", "UNITUP")


def suspect_cube(readings: DataFrame) -> DataFrame:
    """MONTH, LEVEL, UNIT, TARIFF, CATEGORY, LOCATIONS, READINGS for every drill-down.

    Each row answers one choice of filters within a month: LEVEL 'ALL' or a unit column
    with its value in UNIT, and a tariff and a category or NULL for no filter. Missing
    values have no row of their own, but count wherever their column isn't filtered.

    Readings are first reduced to one row per location and combination of values; only
    those are repeated for the choices they meet.
    """
    values = ("MONTH", *UNIT_LEVELS, "TARIFF", "CATEGORY")
    combined = readings.groupBy("LOCATION_CODE", *values).agg(F.count(F.lit(1)).alias("N"))
    unit = lambda level, value: F.struct(F.lit(level).alias("LEVEL"), value.cast("string").alias("UNIT"))
    levels = F.filter(F.array(*[unit(c, F.col(c)) for c in UNIT_LEVELS]), lambda u: u["UNIT"] != "")
    any_unit = F.array(unit("ALL", F.lit(None)))
    either = lambda c: F.when(F.col(c) != "", F.array(F.lit(None), F.col(c))).otherwise(F.array(F.lit(None).cast("string")))
    choices = (
        combined.withColumn("AT", F.explode(F.concat(any_unit, levels)))
        .select("LOCATION_CODE", "N", "MONTH", "AT.*", F.explode(either("TARIFF")).alias("TARIFF"), "CATEGORY")
        .withColumn("CATEGORY", F.explode(either("CATEGORY")))
    )
    choice = ("MONTH", "LEVEL", "UNIT", "TARIFF", "CATEGORY")
    # Hardly any two rows have both location and choice in common. Moved first, they are not
    # gathered in memory where they arise, but only in partitions of bounded size.
    return choices.repartition(*choice, "LOCATION_CODE").groupBy(*choice).agg(
        F.countDistinct("LOCATION_CODE").alias("LOCATIONS"), F.sum("N").alias("READINGS")
    )


# --------------------------------------------------------------------------- with inspections


def month_inspection(inspections: DataFrame, month: str) -> DataFrame:
    """Latest inspection per id with WAKTU_PERIKSA inside the month (half-open
    range [first day, first day of next month))."""
    start = F.to_timestamp_ntz(F.lit(f"{month[:4]}-{month[4:6]}-01 00:00:00"))
    end = F.to_timestamp_ntz(F.add_months(F.to_date(F.lit(f"{month[:4]}-{month[4:6]}-01")), 1).cast("string"))
    inside = inspections.where(
        (F.col("IDPEL") != "") & (F.col("WAKTU_PERIKSA") >= start) & (F.col("WAKTU_PERIKSA") < end)
    )
    latest = F.max(F.struct("WAKTU_PERIKSA", "SOURCE_FILE", "ROW_NO", "STATUS_KWH"))
    return inside.groupBy("IDPEL").agg(latest.alias("_l")).select(
        "IDPEL", F.col("_l.STATUS_KWH").alias("STATUS_KWH"), F.col("_l.WAKTU_PERIKSA").alias("WAKTU_PERIKSA")
    )


READING_ORDER = (("READ_DATE", True), ("LOCATION_CODE", False), ("SOURCE_FILE", False), ("ROW_NO", False))


def suspect_detail_page(
    readings: DataFrame, inspections: DataFrame, month: str, page: int = 1, size: int = 100,
    after: Mapping[str, object] | None = None,
) -> DataFrame:
    """One page of a month's readings, newest first, with the location's
    inspection status inside that month and TOTAL readings of the month.

    The page is cut first (top-k per task, no global sort), then only its rows
    meet the month's inspections. `after`, the last row of the page before,
    replaces the page number and makes deep pages as cheap as the first; POS then
    counts within the page."""
    page = 1 if after else max(int(page), 1)
    size = max(int(size), 1)
    m = month_slice(readings, month)
    order = [F.col("READ_DATE").desc_nulls_last(), F.col("LOCATION_CODE"), F.col("SOURCE_FILE"), F.col("ROW_NO")]
    rest = m.where(after_key(READING_ORDER, after)) if after else m
    cut = rest.orderBy(*order).offset((page - 1) * size).limit(size)
    cut = cut.withColumn("POS", (F.row_number().over(Window.orderBy(*order)) + (page - 1) * size).cast("int"))
    # Only the page's locations (at most `size` ids) meet the
    # month's inspections, before their latest row is chosen.
    page_ids = cut.select(F.col("LOCATION_CODE").alias("IDPEL")).distinct()
    page_ids = F.broadcast(page_ids) if size <= 10_000 else page_ids
    insp = month_inspection(inspections.join(page_ids, "IDPEL", "left_semi"), month)
    joined = cut.join(insp.withColumnRenamed("IDPEL", "LOCATION_CODE"), "LOCATION_CODE", "left")
    total = m.agg(F.count(F.lit(1)).alias("TOTAL"))
    out = attach(joined, total).select(
        "POS", "LOCATION_CODE", "READ_DATE", "CATEGORY", "UNITUP",
        F.when(F.col("WAKTU_PERIKSA").isNotNull() | F.col("STATUS_KWH").isNotNull(), F.lit(INSPECTED))
        .otherwise(F.lit(NOT_INSPECTED)).alias("INSPECTION"),
        "STATUS_KWH", "WAKTU_PERIKSA", "SOURCE_FILE", "ROW_NO", "TOTAL",
    )
    return out


def suspect_detail_filtered(
    readings: DataFrame,
    inspections: DataFrame,
    month: str,
    filters: Mapping[str, str | None] | None = None,
    category: str | None = None,
    search: str | None = None,
    inspection: str | None = None,
) -> DataFrame:
    """The month's readings that pass all filters; a blank parameter filters nothing.

    `filters` are equalities on unit columns and tariff. `category` matches any label of
    a comma list, in any spelling. `search` is plain text in code, name or label, in any
    case. `inspection` keeps locations with (INSPECTED) or without (NOT_INSPECTED) an
    inspection inside the month."""
    rows = month_slice(readings, month, filters)
    if category and category.strip():
        rows = rows.where(category_member("SUSPECT_NAME", category))
    if search and search.strip():
        rows = rows.where(contains_text(("LOCATION_CODE", "LOCATION_NAME", "SUSPECT_NAME"), search))
    if inspection and inspection.strip():
        how = {INSPECTED: "left_semi", NOT_INSPECTED: "left_anti"}.get(inspection.strip().upper())
        if how is None:
            raise ValueError(f"inspection status must be {INSPECTED} or {NOT_INSPECTED}, not {inspection!r}")
        inspected = month_inspection(inspections, month).select(F.col("IDPEL").alias("LOCATION_CODE"))
        rows = rows.join(inspected, "LOCATION_CODE", how)
    return rows.select(
        "SOURCE_FILE", "ROW_NO", "LOCATION_CODE", "LOCATION_NAME", "READ_DATE", "SUSPECT_NAME",
        "UNITUPI", "UNITAP", "UNITUP", "TARIFF",
    )


def best_master_pair(master: DataFrame) -> DataFrame:
    """IDPEL, M_LAT, M_LON: the valid pair of the id's latest snapshot having one."""
    best = F.max(F.struct("MONTH", "LATITUDE", "LONGITUDE"))
    return (
        master.where(F.col("VALID"))
        .groupBy("IDPEL")
        .agg(best.alias("_b"))
        .select("IDPEL", F.col("_b.LATITUDE").alias("M_LAT"), F.col("_b.LONGITUDE").alias("M_LON"))
    )


def suspect_map(readings: DataFrame, latest: DataFrame, master: DataFrame, month: str) -> DataFrame:
    """One row per location of the month with its categories, a coordinate pair
    and its source, and inspection status. Master pair wins as a whole, else the
    latest inspection's pair; a pair outside the operating area is not used;
    locations without a usable pair are kept with NULL coordinates."""
    locs = month_slice(readings, month).groupBy("LOCATION_CODE").agg(category_list().alias("CATEGORIES"))
    return with_position(locs, latest, master, "LOCATION_CODE").select(
        "LOCATION_CODE", "CATEGORIES", "LATITUDE", "LONGITUDE", "COORDINATE_SOURCE",
        F.when(F.col("HAS_INSPECTION"), F.lit(INSPECTED)).otherwise(F.lit(NOT_INSPECTED)).alias("STATUS"),
    )


def with_position(rows: DataFrame, latest: DataFrame, master: DataFrame, id_column: str = "IDPEL") -> DataFrame:
    """Adds LATITUDE, LONGITUDE, COORDINATE_SOURCE and HAS_INSPECTION to customers.

    The master's pair counts as a whole, else the latest inspection's; a pair outside the
    operating area counts as missing. Customers without a pair stay, with NULLs."""
    mp = best_master_pair(master)
    mp = mp.where(in_box(F.col("M_LAT"), F.col("M_LON"), OPERATING_AREA)).withColumnRenamed("IDPEL", "_MID")
    ip = latest.select(F.col("IDPEL").alias("_IID"), F.col("LATITUDE").alias("I_LAT"), F.col("LONGITUDE").alias("I_LON"))
    joined = rows.join(mp, rows[id_column] == F.col("_MID"), "left").join(ip, rows[id_column] == F.col("_IID"), "left")
    use_master = F.col("M_LAT").isNotNull() & F.col("M_LON").isNotNull()
    use_insp = in_box(F.col("I_LAT"), F.col("I_LON"), OPERATING_AREA)
    return joined.select(
        *rows.columns,
        F.when(use_master, F.col("M_LAT")).when(use_insp, F.col("I_LAT")).alias("LATITUDE"),
        F.when(use_master, F.col("M_LON")).when(use_insp, F.col("I_LON")).alias("LONGITUDE"),
        F.when(use_master, F.lit("MASTER")).when(use_insp, F.lit("INSPECTION")).alias("COORDINATE_SOURCE"),
        F.col("_IID").isNotNull().alias("HAS_INSPECTION"),
    )


def match_coverage_suspect(map_rows: DataFrame) -> DataFrame:
    """TOTAL, MAPPED, UNMAPPED, FROM_MASTER, FROM_INSPECTION over map rows."""
    mapped = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    return map_rows.agg(
        F.count(F.lit(1)).alias("TOTAL"),
        F.count(F.when(mapped, 1)).alias("MAPPED"),
        F.count(F.when(~mapped, 1)).alias("UNMAPPED"),
        F.count(F.when(F.col("COORDINATE_SOURCE") == "MASTER", 1)).alias("FROM_MASTER"),
        F.count(F.when(F.col("COORDINATE_SOURCE") == "INSPECTION", 1)).alias("FROM_INSPECTION"),
    )


def suspect_inspection_split(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """HAS_INSPECTION, LOCATIONS: distinct locations (all months) that occur as
    an inspected id, and the others. Both sides are reduced to distinct ids before
    the join, so the join is one-to-one."""
    locs = readings.select("LOCATION_CODE").distinct()
    ids = inspections.where(F.col("IDPEL") != "").select(F.col("IDPEL").alias("LOCATION_CODE")).distinct()
    flagged = locs.join(ids.withColumn("_hit", F.lit(True)), "LOCATION_CODE", "left")
    counts = flagged.groupBy(F.coalesce(F.col("_hit"), F.lit(False)).alias("HAS_INSPECTION")).agg(
        F.count(F.lit(1)).alias("LOCATIONS")
    )
    both = flagged.sparkSession.createDataFrame([(True,), (False,)], "HAS_INSPECTION boolean")
    return both.join(counts, "HAS_INSPECTION", "left").select(
        "HAS_INSPECTION", F.coalesce("LOCATIONS", F.lit(0)).cast("bigint").alias("LOCATIONS")
    )
