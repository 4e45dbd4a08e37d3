"""From raw documents to training shards.

Quality rules, near-duplicate removal, benchmark decontamination, mixing and sharding,
in this order. Each stage takes all documents that the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm.decontamination import remove_leaks
from meterwatch.llm.jobs import MIXTURE, SHARDS
from meterwatch.llm.mixing import mix
from meterwatch.llm.near_duplicates import near_duplicates
from meterwatch.llm.quality import ledger, passes
from meterwatch.llm.sharding import interleave
from meterwatch.llm.storage import read_table, stored

QUALITY_POLICY = "corpus-1"
#: Working column of the last stage: source and number of repeats.
READ_GROUP = "_read_group"


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of any length that have words and break no other quality rule."""
    return ledger(docs).where(passes(QUALITY_POLICY) & (F.col("measured.n_words") > 0)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Documents without an id all stay."""
    copies = near_duplicates(docs).where(~F.col("kept"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def keep_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with words, and in `repeats` how often each is to be read to meet the target
    shares of sources, languages and topics. A column of that name is replaced, others stay."""
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source", "lang")
    mixed = mix(whole, MIXTURE, repeat=True).where("sampled")
    return mixed.select(*[F.col("document").getField(c).alias(c) for c in docs.columns if c != "repeats"], "repeats")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All remaining documents with their shard and place in it. Documents to be read equally often
    are spread evenly, so that shards are about equally long to read."""
    group = F.to_json(F.struct("source", "repeats"))
    return interleave(docs.withColumn(READ_GROUP, group), SHARDS, stratum=READ_GROUP).drop(READ_GROUP)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("mixture", keep_mixture),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus made from a data folder's `documents`; every stage is written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
