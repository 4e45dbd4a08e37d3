"""The set of facts of one landing folder, built lazily and shared by reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterwatch.plans import facts as F_
from meterwatch.plans.inspections import latest_inspection, latest_inspection_values
from meterwatch.sources.landing import Landing, path_exists
from meterwatch.sources.sinks import read_table

#: The table every full load writes last.
REGISTRY = "registry"


class Facts:
    """Facts derived from a landing folder.

    Every property is a lazy DataFrame; nothing runs until a report asks for
    rows. A report that reads several facts lets Catalyst plan them together.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.landing = Landing(spark, data_dir)

    @cached_property
    def readings(self) -> DataFrame:
        return F_.ingest_meter_readings(self.landing.meter_readings)

    @cached_property
    def master(self) -> DataFrame:
        return F_.build_location_master(self.landing.location_sources)

    @cached_property
    def postpaid(self) -> DataFrame:
        return F_.ingest_billing_postpaid(self.landing.billing_postpaid, self.master)

    @cached_property
    def prepaid(self) -> DataFrame:
        return F_.ingest_billing_prepaid(self.landing.billing_prepaid, self.master)

    @cached_property
    def postpaid_core(self) -> DataFrame:
        """Postpaid fact rows without coordinates (no master join)."""
        return F_.postpaid_core(self.landing.billing_postpaid)

    @cached_property
    def prepaid_core(self) -> DataFrame:
        """Prepaid fact rows without coordinates (no master join)."""
        return F_.prepaid_core(self.landing.billing_prepaid)

    @cached_property
    def inspections(self) -> DataFrame:
        return F_.ingest_field_inspections(self.landing.field_inspections)

    @cached_property
    def suspect_detail(self) -> DataFrame:
        return F_.build_suspect_detail(self.landing.meter_readings)

    @cached_property
    def dlpd_customer(self) -> DataFrame:
        return F_.build_dlpd_customer(self.landing.billing_postpaid, self.landing.billing_prepaid)

    @cached_property
    def latest_inspection(self) -> DataFrame:
        return latest_inspection(self.inspections)

    @cached_property
    def latest_values(self) -> DataFrame:
        return latest_inspection_values(self.landing.field_inspections)


def open_facts(spark: SparkSession, data_dir: str) -> Facts:
    """The facts of a folder: read as written if `plans.build.build_facts` made it, else derived
    from the landed tables there."""
    return WrittenFacts(spark, data_dir) if path_exists(spark, f"{data_dir.rstrip('/')}/{REGISTRY}") else Facts(spark, data_dir)


class WrittenFacts(Facts):
    """Facts read from a warehouse folder written by `plans.build.build_facts`.

    Reports take the same properties, but each fact is a scan of month
    partitions, so a month filter prunes partitions and no dedup shuffle runs
    at query time. Reports on landed rows need the landing folder as well."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, landing_dir: str | None = None):
        self.spark = spark
        self.warehouse_dir = warehouse_dir
        self.landing_dir = landing_dir

    @cached_property
    def landing(self) -> Landing:
        if self.landing_dir is None:
            raise ValueError("this report reads landed rows: name the landing folder")
        return Landing(self.spark, self.landing_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name))

    def has(self, name: str) -> bool:
        """Whether the table was written and had rows."""
        try:
            return bool(self.table(name).columns)
        except AnalysisException:
            return False

    def _path(self, name: str) -> str:
        return f"{self.warehouse_dir.rstrip('/')}/{name}"

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings").select(*F_.READINGS_COLUMNS)

    @cached_property
    def master(self) -> DataFrame:
        return self.table("location_master").select(*F_.MASTER_COLUMNS)

    @cached_property
    def postpaid(self) -> DataFrame:
        return self.table("billing_postpaid").select(*F_.POSTPAID_COLUMNS)

    @cached_property
    def prepaid(self) -> DataFrame:
        return self.table("billing_prepaid").select(*F_.PREPAID_COLUMNS)

    @cached_property
    def postpaid_core(self) -> DataFrame:
        return self.postpaid.drop("LATITUDE", "LONGITUDE")

    @cached_property
    def prepaid_core(self) -> DataFrame:
        return self.prepaid.drop("LATITUDE", "LONGITUDE")

    @cached_property
    def inspections(self) -> DataFrame:
        return self.table("inspections").select(*F_.INSPECTION_COLUMNS)

    @cached_property
    def suspect_detail(self) -> DataFrame:
        return self.table("suspect_detail")

    @cached_property
    def dlpd_customer(self) -> DataFrame:
        return self.table("dlpd_customer")

    @cached_property
    def latest_values(self) -> DataFrame:
        return self.table("inspection_values").drop("LOAD")
