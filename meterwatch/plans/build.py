"""The full load: every fact and derived table of a landing folder, written and accounted for.

Each dataset is loaded on its own. A table, or each of its months, is replaced when all its
rows are written. If a dataset fails or has no rows, what is stored stays as it is and the
others are finished. Tables that depend on a dataset are read from its
written files, so a lost executor recomputes only one table's stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterwatch.functions import normalize_month
from meterwatch.functions.ids import is_blank_id
from meterwatch.functions.months import has_period_name
from meterwatch.plans import executive, geography, history, suspect
from meterwatch.plans import facts as builders
from meterwatch.plans.inspections import latest_inspection_values
from meterwatch.plans.warehouse import REGISTRY, WrittenFacts
from meterwatch.sources import catalog
from meterwatch.sources.landing import Landing
from meterwatch.sources.sinks import EmptyRunError, publish_months, publish_whole
from meterwatch.vocab import DS_INSPECTIONS, DS_LOCATIONS, DS_POSTPAID, DS_PREPAID, DS_READINGS

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"


@dataclass
class Dataset:
    """One fact: where its rows come from, where they go, and which rows it can't take."""

    name: str
    source: str
    table: str
    rejected: Column
    build: Callable[[Observation], DataFrame]
    month: str | None = "MONTH"


def datasets(land: Landing, stored: WrittenFacts) -> list[Dataset]:
    """The five facts in the order they are loaded: billing reads the coordinate master."""
    no_month = lambda column: normalize_month(column).isNull()

    def master() -> DataFrame:
        return stored.master if stored.has("location_master") else builders.build_location_master(land.location_sources)

    return [
        Dataset(DS_LOCATIONS, "location_sources", "location_master", is_blank_id("IDPEL") | ~F.col("SOURCE_FILE").rlike(r"\d{6}"),
                lambda seen: builders.build_location_master(land.location_sources, seen)),
        Dataset(DS_READINGS, "meter_readings", "readings", is_blank_id("LOCATION_CODE") | ~has_period_name("SOURCE_FILE"),
                lambda seen: builders.ingest_meter_readings(land.meter_readings, seen)),
        Dataset(DS_POSTPAID, "billing_postpaid", "billing_postpaid", is_blank_id("IDPEL") | no_month("THBLREK"),
                lambda seen: builders.ingest_billing_postpaid(land.billing_postpaid, master(), seen)),
        Dataset(DS_PREPAID, "billing_prepaid", "billing_prepaid", is_blank_id("IDPEL") | no_month("THBL"),
                lambda seen: builders.ingest_billing_prepaid(land.billing_prepaid, master(), seen)),
        Dataset(DS_INSPECTIONS, "field_inspections", "inspections", F.lit(False),
                lambda seen: builders.ingest_field_inspections(land.field_inspections, seen), month=None),
    ]


def derived_tables(land: Landing, stored: WrittenFacts) -> dict[str, tuple[str | None, Callable[[], DataFrame]]]:
    """Tables made from the facts: their month column and rows."""
    return {
        "inspection_values": (None, lambda: latest_inspection_values(land.field_inspections)),
        "suspect_detail": ("MONTH_KEY", lambda: builders.build_suspect_detail(land.meter_readings)),
        "suspect_main": ("MONTH_KEY", lambda: suspect.suspect_main(stored.suspect_detail)),
        "suspect_summary": ("MONTH_KEY", lambda: suspect.suspect_summary(stored.suspect_detail)),
        "suspect_cube": ("MONTH", lambda: suspect.suspect_cube(stored.readings)),
        "suspect_map_tiles": ("MONTH", lambda: geography.suspect_map_tiles(stored.readings, stored.latest_inspection, stored.master)),
        "dlpd_customer": ("MONTH_KEY", lambda: builders.build_dlpd_customer(land.billing_postpaid, land.billing_prepaid)),
        "kpi_snapshot": ("MONTH_KEY", lambda: executive.kpi_snapshot(stored.dlpd_customer, stored.suspect_detail, stored.inspections)),
        "customer_months": ("MONTH", lambda: history.customer_months(
            stored.postpaid_core, stored.prepaid_core, stored.readings, stored.inspections)),
    }


def account(landed: DataFrame, fact: DataFrame, dataset: Dataset) -> DataFrame:
    """What became of each source file's rows: ROWS_READ = REJECTED + DUPLICATES + WRITTEN."""
    read = landed.groupBy("SOURCE_FILE").agg(
        F.count(F.lit(1)).alias("ROWS_READ"), F.count_if(F.coalesce(dataset.rejected, F.lit(False))).alias("REJECTED")
    )
    kept = fact.groupBy("SOURCE_FILE").agg(F.count(F.lit(1)).alias("KEPT"))
    written = F.coalesce("KEPT", F.lit(0))
    return read.join(kept, "SOURCE_FILE", "left").select(
        F.lit(dataset.name).alias("DATASET"), "SOURCE_FILE", "ROWS_READ", "REJECTED",
        (F.col("ROWS_READ") - F.col("REJECTED") - written).alias("DUPLICATES"), written.alias("WRITTEN"),
    )


def build_facts(spark: SparkSession, landing_dir: str, warehouse_dir: str) -> DataFrame:
    """Write all facts and derived tables below `warehouse_dir` and account for every landed row.

    Returns one row per dataset and source file: ROWS_READ, REJECTED (no id or no month),
    DUPLICATES (lost to another row of the same key) and WRITTEN. Datasets that failed are
    not in it. The table `load_report` tells for every table whether it was written, with
    the counts made on the way: values that didn't fit their type, rows dropped, customers
    with a usable coordinate pair. A second run on the same rows changes no fact.
    """
    land, stored = Landing(spark, landing_dir), WrittenFacts(spark, warehouse_dir)
    at = lambda name: f"{warehouse_dir.rstrip('/')}/{name}"
    report: list[tuple[str, str, dict[str, int], str | None]] = []

    def load(name: str, write: Callable[[], dict[str, int]]) -> bool:
        try:
            report.append((name, "WRITTEN", write(), None))
        except EmptyRunError:
            report.append((name, "EMPTY", {}, None))
        except (PySparkException, Py4JJavaError) as error:  # set aside, so that the others are finished
            log.exception("%s was not loaded", name)
            report.append((name, "FAILED", {}, str(error)[:1000]))
        return report[-1][1] == "WRITTEN"

    def write(df: DataFrame, name: str, month: str | None) -> dict[str, int]:
        return publish_months(df, at(name), month) if month else publish_whole(df, at(name))

    def write_fact(dataset: Dataset) -> dict[str, int]:
        seen = Observation(dataset.table)
        rows = write(dataset.build(seen), dataset.table, dataset.month)
        counts = {k: int(v or 0) for k, v in {**rows, **seen.get}.items()}
        log.info("%s written: %s", dataset.name, counts)
        return counts

    loaded = [d for d in datasets(land, stored) if load(d.table, lambda: write_fact(d))]
    for name, (month, rows) in derived_tables(land, stored).items():
        load(name, lambda: write(rows(), name, month))

    facts = {d.name: stored.table(d.table) for d in loaded}
    if facts:
        rows = [catalog.registry_rows(name, df) for name, df in facts.items()]
        catalog.upsert_registry(spark, at(REGISTRY), reduce(DataFrame.unionByName, rows))
    schema = "TABLE_NAME string, STATUS string, COUNTS map<string, bigint>, ERROR string"
    spark.createDataFrame(report, schema).coalesce(1).write.mode("overwrite").parquet(at(LOAD_REPORT))
    accounts = [account(land.table(d.source), facts[d.name], d) for d in loaded]
    empty = "DATASET string, SOURCE_FILE string, ROWS_READ bigint, REJECTED bigint, DUPLICATES bigint, WRITTEN bigint"
    return reduce(DataFrame.unionByName, accounts, spark.createDataFrame([], empty))
