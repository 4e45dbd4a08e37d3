"""Writing facts: month-partitioned publish, compaction copy, CSV export.

Publishing uses Spark's dynamic partition overwrite: a run replaces exactly the
month partitions it produced; every other month keeps its files untouched. Each
month directory is swapped at job commit, so readers never see half a month.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class EmptyRunError(RuntimeError):
    """A run produced no rows (and so no month); nothing was published."""


def publish_months(df: DataFrame, path: str, partition_col: str = "MONTH", compression: str = "zstd") -> dict:
    """Write `df` into the table at `path`, replacing only the partitions present
    in `df`. Returns the rows written per run.

    The row count is observed while the write runs (no second pass). With no
    rows, dynamic overwrite touches no partition, so the table is unchanged;
    the run then fails with `EmptyRunError`.
    """
    obs = Observation("publish")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(partition_col)
        .parquet(path)
    )
    metrics = obs.get
    if not metrics or metrics.get("rows", 0) == 0:
        raise EmptyRunError(f"no rows to publish into {path}; no partition was replaced")
    return metrics


def publish_whole(df: DataFrame, path: str) -> dict:
    """Replace a table without months by `df` at job commit; a failed or empty run changes nothing.

    All rows lie in one partition folder, LOAD=all, because Spark swaps partitions only
    when their files are complete, but clears a plain table before it writes."""
    return publish_months(df.withColumn("LOAD", F.lit("all")), path, "LOAD")


def write_table(df: DataFrame, path: str, partition_col: str | None = None, compression: str = "zstd") -> dict:
    """Overwrite a whole (non-incremental) table, refusing an empty result.

    Emptiness is checked first with a cheap `isEmpty` (it stops at the first
    row), so an empty run never replaces an existing table."""
    if df.isEmpty():
        raise EmptyRunError(f"no rows to write into {path}")
    obs = Observation("write")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", compression)
    # The session may replace only the partitions it writes; here months that are gone must go.
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    return obs.get


def partition_file_counts(spark: SparkSession, path: str, partition_col: str = "MONTH") -> DataFrame:
    """partition value, N_FILES: data files per partition, from file metadata."""
    df = spark.read.parquet(path).select(partition_col, F.col("_metadata.file_path").alias("_f"))
    return df.groupBy(partition_col).agg(F.countDistinct("_f").cast("int").alias("N_FILES"))


def files_for_size(spark: SparkSession, path: str, partition_col: str = "MONTH", target_bytes: int = 1 << 30) -> dict[str, int]:
    """Files per partition so that each compacted file holds about
    `target_bytes` of the current data (at least one). Sizes come from file
    metadata; the result has one entry per partition (a calendar-bounded map)."""
    meta = spark.read.parquet(path).select(
        F.col(partition_col).cast("string").alias("p"), F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
    ).distinct()
    sizes = meta.groupBy("p").agg(F.sum("s").alias("bytes")).collect()
    return {r.p: max(1, -(-int(r.bytes) // target_bytes)) for r in sizes}


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Within this block a partitioned write keeps up to `open_files` files open in a task,
    instead of first sorting all its rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, open_files)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def compact_months(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_col: str = "MONTH",
    files_per_partition: int | Mapping[str, int] | str = 1,
    compression: str = "zstd",
) -> dict:
    """Rewrite a month-partitioned table into `target_path` with few files per
    month (default one), columns merged by name (missing -> NULL).

    The copy is a new table; the source stays as it is until the caller swaps
    the two. For large months pass `files_per_partition` as an int, a
    per-month mapping, or "auto" (about 1 GiB per file, see `files_for_size`):
    rows are spread over that many files per month with a salt, so a large
    month is written by several tasks instead of one.
    """
    if files_per_partition == "auto":
        files_per_partition = files_for_size(spark, source_path, partition_col)
    df = spark.read.option("mergeSchema", "true").parquet(source_path)
    key = F.col(partition_col).cast("string")
    months = [r[0] for r in df.select(key).distinct().collect()]  # no longer than the calendar
    files = {m: files_per_partition if isinstance(files_per_partition, int) else int(files_per_partition.get(m, 1)) for m in months}
    # Every file has a task of its own, so that none holds several months, and none sorts its rows.
    first = dict(zip(files, accumulate(files.values(), initial=0)))
    place = lambda numbers: F.element_at(F.create_map(*[F.lit(x) for m, n in numbers.items() for x in (m or "", n)]), F.coalesce(key, F.lit("")))
    spread = F.pmod(F.xxhash64(*[c for c in df.columns if c != partition_col]), place(files)).cast("int")
    out = df.repartitionById(sum(files.values()), place(first) + spread) if months else df
    obs = Observation("compact")
    with unsorted_writes(spark, 1):
        (
            out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
            .option("compression", compression)
            .partitionBy(partition_col)
            .parquet(target_path)
        )
    return obs.get


def export_frame(
    df: DataFrame, columns: Sequence[str], filters: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Rows matching trimmed-equality filters with the requested columns in the
    table's own column order. Unknown columns are an error."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns requested: {unknown}")
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        if name not in df.columns:
            raise ValueError(f"unknown filter column {name!r}")
        if value is not None and str(value).strip() != "":
            cond = cond & (F.trim(F.col(name).cast("string")) == str(value).strip())
    wanted = set(columns)
    return df.where(cond).select(*[c for c in df.columns if c in wanted])


def export_csv(
    df: DataFrame, columns: Sequence[str], path: str, filters: Mapping[str, str | None] | None = None
) -> None:
    """Write `export_frame` as CSV with a header line (validation happens before
    anything is written)."""
    frame = export_frame(df, columns, filters)
    frame.write.mode("overwrite").option("header", True).csv(path)


def read_table(spark: SparkSession, path: str, text_partitions: Sequence[str] = ("MONTH", "MONTH_KEY")) -> DataFrame:
    """Read a written table; partition keys such as MONTH stay text ('202603'),
    whatever type partition discovery would infer from the folder names."""
    df = spark.read.parquet(path)
    return df.withColumns({c: F.col(c).cast("string") for c in text_partitions if c in df.columns})
