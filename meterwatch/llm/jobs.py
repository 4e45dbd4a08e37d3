"""The corpus jobs as functions of (spark, data_dir), with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm import chat
from meterwatch.llm.decontamination import find_leaks
from meterwatch.llm.licences import scan_licences
from meterwatch.llm.line_dedup import remove_repeated_lines
from meterwatch.llm.mixing import mix
from meterwatch.llm.near_duplicates import near_duplicates
from meterwatch.llm.personal_data import PATTERNS, find_personal_data
from meterwatch.llm.phrases import collocations, frequent_phrases
from meterwatch.llm.quality import BASE_RULES, ledger, mask, passes
from meterwatch.llm.sharding import interleave
from meterwatch.llm.storage import read_table, shared_folder, stored
from meterwatch.llm.token_counts import count_tokens, default_tokenizer
from meterwatch.llm.web_archive import read_archive, resolve, write_archive
from meterwatch.llm.whitening import whiten

SHARDS = 40
TOKEN_LIMIT = 2048
QUALITY_POLICY = "prose-1"
#: Exponents that flatten the present token shares of each dimension.
MIXTURE = {"source": 0.8, "lang": 0.8, "topic": 0.9}
#: Share of the corpus' tokens that the drawn sample has.
SAMPLE = 0.5


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, each with the sources' mixture.

    `law` names what the cut keeps even; `grown_shard` stays null, since one more shard
    moves rows between all shards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word runs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, the bits of the rules that it fails, and the verdict."""
    entries = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "measured.*", "failed_rules",
        (F.col("failed_rules").bitwiseAND(F.lit(mask(BASE_RULES))) != 0).alias("base_failed"),
        passes(QUALITY_POLICY).alias("kept"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that stands in a document, exactly or with few edits."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their calibrated rates, and which of them a sample of half the corpus' tokens takes.

    The sample has flatter shares of sources, languages and topics than the corpus."""
    return mix(read_table(spark, data_dir, "documents"), MIXTURE, sample=SAMPLE).select(
        "doc_id", "source", "lang", "topic", "tokens", "rate", "probability", "repeats", "sampled"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to a new web archive and reports what reading it gives back."""
    path = shared_folder(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return resolve(stored(read_archive(spark, path).drop("payload"), "records")).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training sequence. Starts a new cache."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), default_tokenizer("word_bpe_49k.json"), shared_folder(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """All conversations as training texts, and what reading the turns and the loss mask back gives."""
    messages = stored(chat.chains(conversations), "messages")
    paths = chat.format_paths(chat.branches(messages), messages)
    turns = chat.read_turns(chat.formatted(F.col("pieces")))
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: chat.unescape(p["text"])), "")
    return paths.select("tree", chat.formatted(F.col("pieces")).alias("text"), turns.alias("turns"), loss.alias("loss")).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data or secrets, with counts by kind."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of several lines or sentences that stand somewhere before."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, of those found 30 times or more."""
    return collocations(stored(frequent_phrases(read_table(spark, data_dir, "documents"), least=30), "phrases"), top=2000)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their eight leading components, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"), components=8)


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and how far they bind a reuser."""
    return scan_licences(read_table(spark, data_dir, "documents"))
