"""Token counts with a cache of digests, so that no text is ever encoded twice.

The cache is a Parquet table keyed by the digest of a text and the digest of the
tokenizer's file. Texts are first looked up there; of the rest, each distinct text is
encoded once and its count appended. Copies, reruns and later crawls cost a hash.

Many tokenizers never join what a space parts. With those, a task also encodes each word
only once and adds up the counts of a text's words.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.dedup import first_per_key

#: Characters that the tokenizer encodes in one call; its results take about ten times their size.
BATCH_CHARS = 500_000

#: Characters of all words whose counts a task remembers at a time.
WORD_CHARS = 4_000_000

#: What CLIP's tokenizers take as pieces of a text. No piece holds white space.
CLIP_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

Counter = Callable[[list[str]], list[int]]


def counts_by_word(spec: dict) -> bool:
    """Whether a text has as many tokens as its words, parted by spaces and line breaks, have together.

    `spec` is the content of a tokenizer file. Only steps known to treat every word on its own are accepted.
    """
    steps = lambda part, name: part[name] if part and part["type"] == "Sequence" else [part] if part else []
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    pieces = {"type": "Split", "pattern": {"Regex": CLIP_PIECES}, "behavior": "Removed", "invert": True}
    first, *others = steps(spec["pre_tokenizer"], "pretokenizers") or [None]
    return (
        first == pieces
        and all(s["type"] == "ByteLevel" for s in others)
        and all(s == spaces or s["type"] in ("NFC", "Lowercase") for s in steps(spec["normalizer"], "normalizers"))
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & {" ", "\n"} for t in spec["added_tokens"])
    )


def word_by_word(count: Counter) -> Counter:
    """`count` for texts whose words can be counted one by one; a word met again is not encoded again."""
    known: dict[str, int] = {}
    chars = 0

    def run(texts: list[str]) -> list[int]:
        nonlocal chars
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list({w for row in words for w in row if w not in known})
        known.update(zip(new, count(new)))
        counts = [sum(map(known.__getitem__, row)) for row in words]
        chars += sum(map(len, new))
        if chars > WORD_CHARS:
            known.clear()
            chars = 0
        return counts

    return run


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Counter:
    """A function from texts to token counts, loaded once per Python worker."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own already
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    count = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as f:
        return word_by_word(count) if counts_by_word(json.load(f)) else count


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _tokenizer(path)
        for batch in batches:
            counts: list[int] = []
            part: list[str] = []
            chars = 0
            for text in batch.column(1):
                part.append(text.as_py())
                chars += len(part[-1])
                if chars >= BATCH_CHARS:
                    counts += count(part)
                    part, chars = [], 0
            counts += count(part) if part else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def version(path: str) -> str:
    """Digest of a tokenizer file; counts of other versions are never reused."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def normalised(text: Column) -> Column:
    """The text as it is cached: null is the empty text.

    Nothing else is changed. Case and white space can change what a tokenizer sees,
    for example whether a text holds one of its special strings.
    """
    return F.coalesce(text, F.lit(""))


def count_tokens(
    df: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of `df`: id, `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    `tokenizer` is a file that every executor has at the same path; `cache` a folder in
    shared storage, created when missing. No special tokens are added. Null counts as the
    empty text. Rows with repeated, missing or equal ids keep their own rows.
    """
    spark = df.sparkSession
    wanted = version(tokenizer)
    docs = df.select(
        F.col(f"`{id_column}`").alias("id"), normalised(F.col(f"`{text_column}`")).alias("text")
    ).withColumn("digest", F.sha2("text", 256))
    schema = "digest string, n_tokens long, tokenizer string"

    def known() -> DataFrame:
        try:
            stored = spark.read.schema(schema).parquet(cache)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = spark.createDataFrame([], schema)
        return stored.where(F.col("tokenizer") == wanted).select("digest", "n_tokens")

    # The window keeps one row per digest in every task before anything is sent.
    misses = first_per_key(docs.select("digest", "text"), ["digest"], ["digest"]).join(known(), "digest", "left_anti")
    (
        misses.select("digest", "text").mapInArrow(_encode(tokenizer), "digest string, n_tokens long")
        .withColumn("tokenizer", F.lit(wanted)).write.mode("append").parquet(cache)
    )
    # Two runs at once may both have added a text; their counts are equal.
    counts = known().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return docs.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "digest").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens"
    )


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
