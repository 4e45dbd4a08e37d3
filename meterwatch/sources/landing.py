"""The landing zone: parsed source rows, one Parquet table per source family.

Every landed row carries its file (SOURCE_FILE) and 1-based row number (ROW_NO);
together they give the row order that "first" and "last" rules need, because a
distributed table has no order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.sources import schemas

TABLES = tuple(schemas.LANDED)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any storage Spark reads."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a landed table below a landing folder, on any storage Spark reads:
    a folder of the table's name, or NAME.parquet (file or folder)."""
    plain = f"{data_dir.rstrip('/')}/{name}"
    return plain if path_exists(spark, plain) else plain + ".parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    Columns the declared schema names but the files lack come back as NULL; the
    declared types make a drift in the source visible as a read error instead of
    a silent change of meaning.
    """
    schema = schemas.LANDED[name]
    df = spark.read.schema(schema).parquet(table_path(spark, data_dir, name))
    return df.select([F.col(f.name) for f in schema.fields])


class Landing:
    """Lazily read landed tables of one landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    @property
    def meter_readings(self) -> DataFrame:
        return self.table("meter_readings")

    @property
    def billing_postpaid(self) -> DataFrame:
        return self.table("billing_postpaid")

    @property
    def billing_prepaid(self) -> DataFrame:
        return self.table("billing_prepaid")

    @property
    def field_inspections(self) -> DataFrame:
        return self.table("field_inspections")

    @property
    def location_sources(self) -> DataFrame:
        return self.table("location_sources")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")
