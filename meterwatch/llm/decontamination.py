"""Benchmark passages in training documents, found despite small edits.

Pigeonhole edit matching: an item that may have k edits is cut into k + 1 pieces, one of
which must survive unchanged. An Aho-Corasick automaton finds all pieces in one pass over
a document; around each hit, Myers' bit-parallel algorithm measures the edit distance of
the whole item. The blanks around an item belong to it, so it isn't found inside words. An
item of few words stands in many innocent texts; it counts only where it is the whole text.

The documents are not shuffled. Benchmark items travel to the tasks in blocks of bounded
size; a larger benchmark means more passes over the documents, never a larger block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Edits allowed per character of an item.
EDIT_RATE = 0.08
#: Items with fewer words match only texts that consist of nothing else.
FEW_WORDS = 5
#: Characters of benchmark text that one pass looks for.
BLOCK_CHARS = 4_000_000

_WORD = re.compile(r"[^\W_]+")


def normalised(text: str | None) -> str:
    """The text's letters and digits in lower case, words one blank apart."""
    return " ".join(_WORD.findall((text or "").lower()))


class Pattern:
    """A text to search for with Myers' algorithm; bit i stands for its character i."""

    def __init__(self, text: str):
        self.text, self.bits = text, {}
        for i, c in enumerate(text):
            self.bits[c] = self.bits.get(c, 0) | 1 << i

    def best_end(self, window: str) -> tuple[int, int]:
        """The least edit distance to any part of the window, and where the first such part ends."""
        size = len(self.text)
        full, top = (1 << size) - 1, size - 1
        up, down, score = full, 0, size
        best = (size, 0)
        for i, c in enumerate(window):
            equal = self.bits.get(c, 0)
            across = (((equal & up) + up) ^ up) | equal
            plus, minus = down | ~(across | up) & full, up & across
            score += (plus >> top & 1) - (minus >> top & 1)
            if score < best[0]:
                best = (score, i + 1)
            plus, minus = plus << 1 & full, minus << 1 & full
            blocked = equal | down
            up, down = minus | ~(blocked | plus) & full, plus & blocked
        return best


class Matcher:
    """Finds the items of one benchmark block in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items = []
        self.short: dict[str, list[int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, raw in items:
            text = normalised(raw)
            if not text:
                continue
            if text.count(" ") + 1 < FEW_WORDS:
                self.short.setdefault(text, []).append(item)
                continue
            edits = int(len(text) * edit_rate)
            text = f" {text} "
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item, Pattern(text), edits))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, start, end, distance) of each occurrence within the items' edit budgets."""
        yield from ((item, 0, len(text), 0) for item in self.short.get(text, ()))
        if not self.items:
            return
        text = f" {text} "
        tried: set[tuple[int, int]] = set()
        told: set[tuple[int, int]] = set()
        for last, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item, pattern, edits = self.items[number]
                start = last + 1 - length - offset
                size = len(pattern.text)
                # Hits of one occurrence lie within `edits` of each other; one look covers two steps of that width.
                step = start // (edits + 1)
                if (number, step) in tried:
                    continue
                if text.startswith(pattern.text, max(start, 0)):
                    distance, begin, end = 0, max(start, 0), max(start, 0) + size
                else:
                    begin = max(step * (edits + 1) - edits, 0)
                    window = text[begin : (step + 1) * (edits + 1) + size + edits]
                    distance, end = pattern.best_end(window)
                    end += begin
                    begin = max(end - size, 0)
                tried.add((number, step))
                if distance <= edits and (number, end) not in told:
                    told.add((number, end))
                    yield item, begin, end - 2, distance  # without the blanks


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of about BLOCK_CHARS characters, one at a time."""
    items = benchmark.select(F.col(f"`{id_column}`").alias("item"), F.col(f"`{text_column}`").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // BLOCK_CHARS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield [(r["item"], r["text"]) for r in rows.distinct().collect()]


def find_leaks(
    df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """One row per benchmark passage in a document: document id, item id, place and edit distance.

    `start_char` and `end_char` count characters of the normalised text (see `normalised`);
    the start is exact where the distance is 0. Documents without a match give no row.
    Null and empty texts match nothing, nor do items without letters or digits. Items of fewer
    than FEW_WORDS words match texts that consist of them alone. Repeated
    documents give repeated rows, documents without an id rows without one.
    """
    docs = df.select(F.col(f"`{id_column}`").alias("doc"), F.col(f"`{text_column}`").alias("text"))
    kind = {name: dict(table.dtypes)[name] for table, name in ((df, id_column), (benchmark, item_column))}
    schema = f"`{id_column}` {kind[id_column]}, `{item_column}` {kind[item_column]}, start_char int, end_char int, distance int"

    def search(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block.value, edit_rate)
            for batch in batches:
                rows, found = [], []
                for i, text in enumerate(batch.column(1)):
                    for match in matcher.find(normalised(text.as_py())):
                        rows.append(i)
                        found.append(match)
                item, start, end, distance = zip(*found, strict=True) if found else ((), (), (), ())
                whole = [pa.array(c, pa.int32()) for c in (start, end, distance)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, item_type), *whole],
                    names=[id_column, item_column, "start_char", "end_char", "distance"],
                )

        return run

    item_type = to_arrow_type(benchmark.schema[item_column].dataType)
    context = df.sparkSession.sparkContext
    found = [docs.mapInArrow(search(context.broadcast(b)), schema) for b in _blocks(benchmark, item_column, item_text_column)]
    return reduce(DataFrame.union, found)


def remove_leaks(
    df: DataFrame, benchmark: DataFrame, text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """The rows of `df` whose text holds no benchmark passage, all columns unchanged."""
    column = df.columns.index(text_column)

    def clean(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block.value, edit_rate)
            for batch in batches:
                free = [next(matcher.find(normalised(t.as_py())), None) is None for t in batch.column(column)]
                yield batch.filter(pa.array(free, pa.bool_()))

        return run

    for block in _blocks(benchmark, item_column, item_text_column):
        df = df.mapInArrow(clean(df.sparkSession.sparkContext.broadcast(block)), df.schema)
    return df
