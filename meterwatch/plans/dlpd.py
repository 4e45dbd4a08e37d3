"""Billing-anomaly (DLPD) monitoring over the postpaid fact.

A month's customers are the fact's rows of that month (one row per customer and
month), so per-status counts are conditional counts in one pass. The status of a
customer comes from the column-wise latest inspection values, joined on the
normalised id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions import in_box, number_or_null
from meterwatch.plans.inspections import ORDER_FIELDS, with_billing_status
from meterwatch.plans.recurrence import postpaid_repeat
from meterwatch.operators.dedup import last_per_key
from meterwatch.operators.paging import after_key
from meterwatch.operators.scalar import attach
from meterwatch.plans.suspect import best_master_pair, contains_text, equality_filters, with_position
from meterwatch.vocab import INSPECTED, NOT_INSPECTED, OPERATING_AREA, STATUS_FINDING, STATUS_NORMAL, STATUS_NOT_INSPECTED

ALL_MONTH_SENTINELS = ("", "ALL", "ALL_MONTHS", "__ALL_MONTHS__", "SEMUA", "SEMUA BULAN")


def month_parameter(value: str | None) -> str | None:
    """A month parameter as a key, or None for "all months" (blank or a sentinel)."""
    if value is None or value.strip().upper() in ALL_MONTH_SENTINELS:
        return None
    digits = "".join(ch for ch in value if ch.isdigit())[:6]
    if len(digits) == 6 and "01" <= digits[4:] <= "12":
        return digits
    raise ValueError(f"not a month: {value!r}")


def customers_of(postpaid: DataFrame, month: str | None) -> DataFrame:
    """One row per customer: the month's, or over all months (None) the latest."""
    if month is None:
        return last_per_key(postpaid, ["IDPEL"], ["MONTH"])
    return postpaid.where(F.col("MONTH") == month)


def _page_ids(page: DataFrame, size: int) -> DataFrame:
    """The ids of a page; broadcast while the page size bounds them."""
    ids = page.select("IDPEL")
    return F.broadcast(ids) if size <= 10_000 else ids


def _status_counts():
    return (
        F.countDistinct("IDPEL").alias("TOTAL"),
        F.count(F.when(F.col("STATUS") == STATUS_NORMAL, 1)).alias("NORMAL"),
        F.count(F.when(F.col("STATUS") == STATUS_FINDING, 1)).alias("TEMUAN"),
        F.count(F.when(F.col("STATUS") == STATUS_NOT_INSPECTED, 1)).alias("BELUM"),
    )


def _pct(num, den):
    return F.when(den > 0, num / den * 100.0).otherwise(F.lit(0.0))


def dlpd_dashboard(postpaid: DataFrame, values: DataFrame, month: str | None) -> DataFrame:
    """TOTAL, NORMAL, TEMUAN, BELUM, INSPECTED, PROGRESS_PCT of a month's customers."""
    customers = customers_of(postpaid, month).select("IDPEL").distinct()
    c = with_billing_status(customers, values, keep=()).agg(*_status_counts())
    inspected = F.col("TOTAL") - F.col("BELUM")
    return c.select(
        "TOTAL", "NORMAL", "TEMUAN", "BELUM", inspected.alias("INSPECTED"),
        _pct(inspected, F.col("TOTAL")).alias("PROGRESS_PCT"),
    )


def dlpd_by_unit(postpaid: DataFrame, values: DataFrame, month: str | None) -> DataFrame:
    """Per UNITUP: status counts, DLPD_LT40 / DLPD_ZERO (DLPD read as a number)
    and INSPECTED_PCT."""
    rows = customers_of(postpaid, month).select("IDPEL", "UNITUP", number_or_null("DLPD").alias("_dlpd"))
    c = (
        with_billing_status(rows, values, keep=())
        .groupBy("UNITUP")
        .agg(
            *_status_counts(),
            F.countDistinct(F.when(F.col("_dlpd") < 40, F.col("IDPEL"))).alias("DLPD_LT40"),
            F.countDistinct(F.when(F.col("_dlpd") == 0, F.col("IDPEL"))).alias("DLPD_ZERO"),
        )
    )
    inspected = F.col("TOTAL") - F.col("BELUM")
    return c.select(
        "UNITUP", "TOTAL", "NORMAL", "TEMUAN", "BELUM", inspected.alias("INSPECTED"),
        "DLPD_LT40", "DLPD_ZERO", _pct(inspected, F.col("TOTAL")).alias("INSPECTED_PCT"),
    )


CUSTOMER_ORDER = (("UNITUP", False), ("NAMA", False), ("IDPEL", False))


def dlpd_customers(
    postpaid: DataFrame, values: DataFrame, month: str | None, page: int = 1, size: int = 50,
    after: Mapping[str, object] | None = None,
) -> DataFrame:
    """One page of a month's customers ordered by UNITUP, NAMA, IDPEL with
    status, six-month REPEAT, latest inspection fields and TOTAL customers.
    `after`, the last row of the page before, replaces the page number and makes
    deep pages as cheap as the first.

    The page is cut before any join; repeat counts and inspection values are
    then computed for the page's ids only (a semi-join against at most
    `size` ids)."""
    page = max(int(page), 1)
    size = max(int(size), 1)
    rows = customers_of(postpaid, month).select("IDPEL", "NAMA", "UNITUP", "DLPD")
    order = [F.col(name) for name, _ in CUSTOMER_ORDER]
    rest = rows.where(after_key(CUSTOMER_ORDER, after)).orderBy(*order) if after else rows.orderBy(*order).offset((page - 1) * size)
    cut = rest.limit(size)
    ids = _page_ids(cut, size)
    repeat = postpaid_repeat(postpaid.join(ids, "IDPEL", "left_semi"), month)
    page_values = values.join(ids, "IDPEL", "left_semi")
    out = with_billing_status(cut, page_values).join(repeat, "IDPEL", "left")
    total = rows.agg(F.count(F.lit(1)).alias("TOTAL"))
    return attach(out, total).select(
        "IDPEL", "NAMA", "UNITUP", "DLPD", "STATUS",
        F.coalesce("REPEAT", F.lit(1)).cast("bigint").alias("REPEAT"),
        "STATUS_KWH", "NAMA_PETUGAS", F.col("LAST_TIME"), "TOTAL",
    )


def with_outcome_filter(customers: DataFrame, outcome: str | None) -> DataFrame:
    """Customers with the given inspection outcome: 'normal' or 'temuan' (a finding), 'belum'
    (not inspected) or 'sudah' (inspected, whatever the outcome). Blank filters nothing."""
    wanted = (outcome or "").strip().upper()
    if not wanted:
        return customers
    if wanted in ("SUDAH", INSPECTED):
        return customers.where(F.col("STATUS") != STATUS_NOT_INSPECTED)
    wanted = STATUS_NOT_INSPECTED if wanted == NOT_INSPECTED else wanted
    if wanted not in (STATUS_NORMAL, STATUS_FINDING, STATUS_NOT_INSPECTED):
        raise ValueError(f"unknown inspection outcome {outcome!r}")
    return customers.where(F.col("STATUS") == wanted)


def dlpd_customers_filtered(
    postpaid: DataFrame,
    values: DataFrame,
    month: str | None,
    search: str | None = None,
    outcome: str | None = None,
    units: Mapping[str, str | None] | None = None,
    problem: str | None = None,
) -> DataFrame:
    """IDPEL, NAMA, UNITAP, DLPD, STATUS of a month's customers narrowed by
    free-text search (IDPEL, NAMA, ALAMAT, case-insensitive), inspection outcome
    (see `with_outcome_filter`), trimmed equality on unit
    columns and on the problem code (DLPD). Blank parameters mean no filter."""
    rows = customers_of(postpaid, month)
    cond = F.lit(True)
    for name, value in (units or {}).items():
        if name not in ("UNITUPI", "UNITAP", "UNITUP", "TARIF"):
            raise ValueError(f"unknown filter column {name!r}")
        if value is not None and value.strip():
            cond = cond & (F.trim(F.col(name)) == value.strip())
    if problem is not None and problem.strip():
        cond = cond & (F.trim(F.coalesce("DLPD", F.lit(""))) == problem.strip())
    if search is not None and search.strip():
        cond = cond & contains_text(("IDPEL", "NAMA", "ALAMAT"), search)
    filtered = with_billing_status(rows.where(cond).select("IDPEL", "NAMA", "UNITAP", "DLPD"), values, keep=())
    filtered = with_outcome_filter(filtered, outcome)
    return filtered.select("IDPEL", "NAMA", "UNITAP", "DLPD", "STATUS")


def dlpd_customer_detail(postpaid: DataFrame, inspections: DataFrame, idpel: str) -> DataFrame:
    """One customer's latest billing month with every inspection, newest first
    (SEQ 1 = latest); one row with NULL inspection columns when never inspected."""
    latest_month = F.max(F.struct("MONTH", "NAMA", "UNITUP", "DLPD"))
    customer = (
        postpaid.where(F.col("IDPEL") == idpel)
        .groupBy("IDPEL")
        .agg(latest_month.alias("_c"))
        .select("IDPEL", "_c.MONTH", "_c.NAMA", "_c.UNITUP", "_c.DLPD")
    )
    order = [F.col(c).desc_nulls_last() for c in ORDER_FIELDS]
    order[0] = F.col("WAKTU_PERIKSA").desc_nulls_last()
    history = (
        inspections.where(F.col("IDPEL") == idpel)
        .select("IDPEL", "ID_P2TL", "WAKTU_PERIKSA", "STATUS_KWH", "UPDATE_STATUS", "NAMA_PETUGAS", "CATATAN",
                "SOURCE_FILE", "ROW_NO")
        .withColumn("SEQ", F.row_number().over(Window.partitionBy("IDPEL").orderBy(*order)).cast("int"))
    )
    return customer.join(history, "IDPEL", "left").select(
        "SEQ", "IDPEL", "MONTH", "NAMA", "UNITUP", "DLPD", "ID_P2TL", "WAKTU_PERIKSA", "STATUS_KWH",
        "UPDATE_STATUS", "NAMA_PETUGAS", "CATATAN",
    )


def dlpd_map(postpaid: DataFrame, values: DataFrame, latest: DataFrame, master: DataFrame, month: str | None) -> DataFrame:
    """Customers of the month whose chosen pair (master pair as a whole, else the
    latest inspection's) lies in the operating area. No row cap."""
    customers = customers_of(postpaid, month).select("IDPEL", "NAMA", "UNITUP")
    with_status = with_billing_status(customers, values, keep=())
    mp = best_master_pair(master)
    ip = latest.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()).select(
        "IDPEL", F.col("LATITUDE").alias("I_LAT"), F.col("LONGITUDE").alias("I_LON")
    )
    j = with_status.join(mp, "IDPEL", "left").join(ip, "IDPEL", "left")
    use_master = F.col("M_LAT").isNotNull() & F.col("M_LON").isNotNull()
    use_insp = F.col("I_LAT").isNotNull() & F.col("I_LON").isNotNull()
    out = j.select(
        "IDPEL", "NAMA", "UNITUP", "STATUS",
        F.when(use_master, F.col("M_LAT")).when(use_insp, F.col("I_LAT")).alias("LATITUDE"),
        F.when(use_master, F.col("M_LON")).when(use_insp, F.col("I_LON")).alias("LONGITUDE"),
        F.when(use_master, F.lit("MASTER")).when(use_insp, F.lit("INSPECTION")).alias("COORDINATE_SOURCE"),
    )
    return out.where(in_box(F.col("LATITUDE"), F.col("LONGITUDE"), OPERATING_AREA))


def match_coverage_dlpd(postpaid: DataFrame, master: DataFrame, month: str | None) -> DataFrame:
    """TOTAL, IN_MASTER, WITH_VALID, UNMAPPED for a month's customers. The master
    is reduced to one row per id before the join."""
    customers = customers_of(postpaid, month).select("IDPEL").distinct()
    per_id = master.groupBy("IDPEL").agg(F.max(F.col("VALID").cast("int")).alias("_valid"))
    j = customers.join(per_id, "IDPEL", "left")
    c = j.agg(
        F.count(F.lit(1)).alias("TOTAL"),
        F.count("_valid").alias("IN_MASTER"),
        F.count(F.when(F.col("_valid") == 1, 1)).alias("WITH_VALID"),
    )
    return c.select("TOTAL", "IN_MASTER", "WITH_VALID", (F.col("TOTAL") - F.col("WITH_VALID")).alias("UNMAPPED"))


FILTER_FIELDS = ("MONTH", "UNITUPI", "UNITAP", "UNITUP", "KETERANGAN")


def filter_options(prepaid: DataFrame, fields=FILTER_FIELDS) -> DataFrame:
    """FIELD, VALUE: distinct non-blank values of each filter column, from one
    scan (the columns are unpivoted, then de-duplicated together)."""
    pairs = prepaid.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("FIELD"), F.col(f).cast("string").alias("VALUE")) for f in fields])).alias("p")
    ).select("p.FIELD", "p.VALUE")
    return pairs.where(F.col("VALUE").isNotNull() & (F.trim("VALUE") != "")).distinct()


def dlpd_unit_trend(postpaid: DataFrame, values: DataFrame, month: str | None, months: int = 12) -> DataFrame:
    """MONTH, UNITUP, TOTAL, INSPECTED, INSPECTED_PCT for the `months` calendar
    months ending at `month`, or for all months (None): postpaid anomaly customers per service unit and
    how many of them have an inspection (of any date)."""
    from meterwatch.functions.months import month_window

    first, last = month_window(month, months) if month else ("000000", "999999")
    rows = postpaid.where((F.col("MONTH") >= first) & (F.col("MONTH") <= last)).select("MONTH", "UNITUP", "IDPEL")
    c = with_billing_status(rows, values, keep=()).groupBy("MONTH", "UNITUP").agg(
        F.countDistinct("IDPEL").alias("TOTAL"),
        F.countDistinct(F.when(F.col("STATUS") != STATUS_NOT_INSPECTED, F.col("IDPEL"))).alias("INSPECTED"),
    )
    return c.withColumn("INSPECTED_PCT", _pct(F.col("INSPECTED"), F.col("TOTAL")))


def dlpd_customers_page(
    postpaid: DataFrame,
    values: DataFrame,
    month: str | None,
    page: int = 1,
    size: int = 50,
    search: str | None = None,
    outcome: str | None = None,
    units: Mapping[str, str | None] | None = None,
    problem: str | None = None,
    repeat: int | None = None,
) -> DataFrame:
    """The paged customer list of a month with all list filters at once: free
    text, inspection outcome, unit columns, problem code and exact six-month
    repeat count. Columns as in `dlpd_customers`; TOTAL counts the customers
    left after the filters.

    The filters run on the month's customers (one row each); the repeat count is
    one aggregation over the six-month window for that cohort; only the cut page
    is joined with the latest inspection fields."""
    n = max(int(size), 1)
    offset = (max(int(page), 1) - 1) * n
    filtered = dlpd_customers_filtered(postpaid, values, month, search, outcome, units, problem)
    rows = customers_of(postpaid, month).select("IDPEL", "NAMA", "UNITUP", "DLPD").join(
        filtered.select("IDPEL", "STATUS"), "IDPEL", "left_semi"
    )
    rep = postpaid_repeat(postpaid, month)
    rows = rows.join(rep, "IDPEL", "left").withColumn("REPEAT", F.coalesce("REPEAT", F.lit(1)).cast("bigint"))
    if repeat is not None:
        rows = rows.where(F.col("REPEAT") == int(repeat))
    order = [F.col("UNITUP"), F.col("NAMA"), F.col("IDPEL")]
    cut = rows.orderBy(*order).offset(offset).limit(n)
    ids = _page_ids(cut, n)
    out = with_billing_status(cut, values.join(ids, "IDPEL", "left_semi"))
    total = rows.agg(F.count(F.lit(1)).alias("TOTAL"))
    return attach(out, total).select(
        "IDPEL", "NAMA", "UNITUP", "DLPD", "STATUS", "REPEAT", "STATUS_KWH", "NAMA_PETUGAS", "LAST_TIME", "TOTAL"
    )


def prepaid_customers(
    prepaid: DataFrame,
    values: DataFrame,
    latest: DataFrame,
    master: DataFrame,
    month: str | None,
    problem: str | None = None,
    units: Mapping[str, str | None] | None = None,
    outcome: str | None = None,
) -> DataFrame:
    """A month's prepaid anomaly customers with inspection status, recurrence, latest inspection
    and map position, narrowed by problem text (KETERANGAN), units and inspection outcome.

    REPEAT counts the customer's months on the list within half a year, whatever the problem.
    Customers without a usable coordinate pair stay."""
    cond = equality_filters(units, ("UNITUPI", "UNITAP", "UNITUP", "TARIF"))
    if problem and problem.strip():
        cond = cond & (F.col("KETERANGAN") == problem.strip().upper())
    kept = ("IDPEL", "NAMA", "ALAMAT", "UNITUPI", "UNITAP", "UNITUP", "KETERANGAN")
    rows = with_outcome_filter(with_billing_status(customers_of(prepaid, month).where(cond).select(*kept), values), outcome)
    rows = rows.join(postpaid_repeat(prepaid, month), "IDPEL", "left")
    return with_position(rows, latest, master).select(
        *kept, "STATUS", "REPEAT", "STATUS_KWH", "NAMA_PETUGAS", "LAST_TIME", "LATITUDE", "LONGITUDE", "COORDINATE_SOURCE"
    )


def prepaid_by_unit(prepaid: DataFrame, values: DataFrame, month: str | None) -> DataFrame:
    """Per service unit a month's prepaid anomaly customers by inspection status, and the inspected share."""
    rows = customers_of(prepaid, month).select("IDPEL", "UNITUP")
    c = with_billing_status(rows, values, keep=()).groupBy("UNITUP").agg(*_status_counts())
    inspected = F.col("TOTAL") - F.col("BELUM")
    return c.select("*", inspected.alias("INSPECTED"), _pct(inspected, F.col("TOTAL")).alias("INSPECTED_PCT"))


BILLING_COLUMNS = (
    "JENIS_LAYANAN", "MONTH", "IDPEL", "NAMA", "ALAMAT", "UNITUPI", "UNITAP", "UNITUP", "TARIF", "DAYA",
    "DLPD", "KETERANGAN", "RPTAG", "PEMKWH",
)


def combined_billing(postpaid: DataFrame, prepaid: DataFrame) -> DataFrame:
    """Both billing lists as one, each row marked with its customer type; columns a list lacks are NULL."""
    marked = lambda df, name: df.withColumn("JENIS_LAYANAN", F.lit(name))
    both = marked(postpaid, "PASCABAYAR").unionByName(marked(prepaid, "PRABAYAR"), allowMissingColumns=True)
    return both.select(*BILLING_COLUMNS)
