"""Passages that many documents share, found by overlapping windows of lines and sentences.

Every three consecutive lines are hashed, and so are runs of up to three sentences, since
a paragraph is often one line. A window that occurs again later, in the same document or
another, is a repetition; the text that such windows cover is removed, and overlapping
windows merge into one passage. What a window's first occurrence covers always stays, so
every passage is left in one place.

Most windows occur once. A first pass only counts their hashes; the second passes on the
places of those that may be repeated.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.membership import filter_of, may_hold
from meterwatch.llm.storage import stored

WINDOW_LINES = 3
#: UTF-8 bytes from which three sentences count, so that initials and short replies don't; and one or two.
THREE_SENTENCES, FEWER_SENTENCES = 100, 250
SENTENCE_END = re.compile(r"[.!?]+[\"'”’)\]]*\s+|[。！？]+[”’」』）]*\s*")


def _sentences(text: str) -> tuple[list[str], list[int]]:
    """The text's sentences with the white space after them, none longer than a line, and
    the place of each line's first one; at the end the number of all."""
    sentences, starts = [], []
    for line in text.split("\n"):
        starts.append(len(sentences))
        begin = 0
        for end in SENTENCE_END.finditer(line):
            if end.end() < len(line):
                sentences.append(line[begin : end.end()])
                begin = end.end()
        sentences.append(line[begin:])
    return sentences, [*starts, len(sentences)]


def _passages(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Every window's first sentence, the one after its last, and what is compared."""
    sentences, starts = _sentences(text)
    bare = [sentence.strip().encode("utf-8", "surrogatepass") for sentence in sentences]
    filled = [k for k, sentence in enumerate(bare) if sentence]
    runs = [bare[k] for k in filled]
    sizes = [len(run) for run in runs]
    short = [0]  # how many of the three-sentence runs before each place are too short to count
    for i, size in enumerate(sizes):
        if size >= FEWER_SENTENCES:
            yield filled[i], filled[i] + 1, runs[i]
        if i + 1 < len(runs) and size + sizes[i + 1] >= FEWER_SENTENCES:
            yield filled[i], filled[i + 1] + 1, b" ".join(runs[i : i + 2])
        counts = i + 2 < len(runs) and size + sizes[i + 1] + sizes[i + 2] >= THREE_SENTENCES
        if counts:
            yield filled[i], filled[i + 2] + 1, b" ".join(runs[i : i + 3])
        short.append(short[-1] + (not counts))
    before = [bisect_left(filled, start) for start in starts]
    for k in range(len(starts) - WINDOW_LINES):
        i, j = before[k], before[k + WINDOW_LINES]
        # Lines whose sentences all stand in runs that count are found by those.
        if i < j and (j - i < 3 or short[j - 2] > short[i]):
            lines = [b"".join(s.encode("utf-8", "surrogatepass") for s in sentences[starts[n] : starts[n + 1]]).strip() for n in range(k, k + WINDOW_LINES)]
            yield starts[k], starts[k + WINDOW_LINES], b"\n".join(lines)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first 64 bits of every window's hash."""
    for batch in batches:
        digests = [xxhash.xxh3_128_digest(passage) for text in batch.column(0) for _, _, passage in _passages(text.as_py() or "")]
        keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)[:, 0]
        yield pa.RecordBatch.from_arrays([pa.array(keys.copy())], names=["high"])


def _windows(repeated) -> Callable:
    """Per document the places and 128-bit hashes, as two integers, of the windows that may be repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, ends, digests = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                for place, end, passage in _passages(text.as_py() or ""):
                    rows.append(i)
                    places.append(place)
                    ends.append(end)
                    digests.append(xxhash.xxh3_128_digest(passage))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            kept = np.flatnonzero(may_hold(repeated.value, halves[:, 0].copy().view(np.uint64)))
            at = pa.array(np.array(rows, np.int64)[kept])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(np.array(c, np.int32)[kept]) for c in (places, ends)),
                 pa.array(halves[kept, 0]), pa.array(halves[kept, 1])],
                names=["id", "print", "place", "end", "high", "low"],
            )

    return run


def _cut(text: str, windows: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the sentences that only later windows cover, and how many lines lost any."""
    covered, kept = ({k for w in windows if w["later"] == later for k in range(w["place"], w["end"])} for later in (True, False))
    covered -= kept
    sentences, starts = _sentences(text)
    lines, changed = [], 0
    for begin, end in zip(starts, starts[1:]):
        left = [sentences[k] for k in range(begin, end) if k not in covered]
        changed += len(left) < end - begin
        if left:
            lines.append("".join(left))
    return "\n".join(lines), changed


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        texts, windows = batch.column(names.index("text")), batch.column(names.index("windows"))
        cut = [_cut(t.as_py(), w.as_py()) if w.is_valid else (t.as_py(), 0) for t, w in zip(texts, windows, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(names.index("id")), pa.array([c[0] for c in cut], pa.string()), pa.array([c[1] for c in cut], pa.int64())],
            names=["id", "text", "removed_lines"],
        )


def remove_repeated_lines(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `df`: id, the text without repeated passages, and `removed_lines`.

    Passages are three lines or more, three sentences of 100 bytes or more together, or one
    or two of 250 or more. A line goes when all its sentences do; `removed_lines` counts
    the lines that lost any. Lines and sentences are compared without white space at their
    ends; windows of blank lines don't count. The first occurrence is the one with the
    smallest id, then the highest place in the text. Null and empty texts stay as they are.
    Rows that repeat id and text are one document and are cut alike; rows without an id
    are compared like any others, the null id being the smallest.
    """
    docs = df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).withColumn(
        "print", F.xxhash64("text")
    )
    kind = docs.schema["id"].dataType.simpleString()
    counts = docs.select("text").mapInArrow(_keys, "high long").groupBy("high").count().where("count > 1")
    repeated = df.sparkSession.sparkContext.broadcast(filter_of(counts, "high"))
    windows = stored(
        docs.select("id", "print", "text").mapInArrow(_windows(repeated), f"id {kind}, print long, place int, end int, high long, low long"),
        "repeated-windows",
    )
    place = F.struct("id", "print", "place", "end")
    first = windows.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = (
        windows.join(first, ["high", "low"]).withColumn("later", ~place.eqNullSafe(F.col("first")))
        .groupBy("id", "print").agg(F.collect_set(F.struct("place", "end", "later")).alias("windows"))
        .where(F.exists("windows", lambda w: w["later"]))
        .withColumnsRenamed({"id": "cut_id", "print": "cut_print"})
    )
    same = docs["id"].eqNullSafe(later["cut_id"]) & (docs["print"] == later["cut_print"])
    return docs.join(later, same, "left").select("id", "text", "windows").mapInArrow(
        _remove, f"id {kind}, text string, removed_lines long"
    ).withColumnRenamed("id", id_column)
