"""Phrases that occur more often than their parts suggest.

Texts are reduced to lower-case words with one blank between them. A prefix polynomial
over those bytes gives the fingerprint of any run of words from two of its values, so
numpy hashes all runs of one length in a few array operations.

Only runs that may be frequent travel. One pass for each length counts the runs whose
shorter parts are frequent, and notes one document that holds each. A fixed-size bit filter
carries what was frequent from pass to pass; it lets some rare runs through but stops no
frequent one. The text of a phrase is read in the noted document, and only for frequent
phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.llm.membership import filter_of, may_hold
from meterwatch.llm.storage import stored

LONGEST = 4
#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Text bytes hashed at once, and runs held before they are summed up and passed on.
BLOCK_BYTES, BLOCK_RUNS = 1_000_000, 4_000_000
#: Bits that tell which documents hold a wanted phrase; a table of 16,384 rows.
DOC_BITS = 20

_BLANKS, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_TO_WORDS = bytes.maketrans(_BLANKS + _BREAKS + _LOWER[0], b" " * len(_BLANKS + _BREAKS) + _LOWER[1])
_TABLE = np.frombuffer(_TO_WORDS, np.uint8)
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANKS)], _KIND[list(_BREAKS)] = 1, 2

_BASE, _PRIME, _PRIME_BASE = 0x9E3779B97F4A7C15, 2**31 - 1, 1_234_567_891
_BYTE_VALUES = np.random.default_rng(20240311).integers(1, 2**64, 256, dtype=np.uint64)


def _powers(base: int, n: int, prime: int | None = None) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64 or a prime below 2 ** 31."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, prime or 2**64))
        more = out[: min(done, n - done)] * step
        out[done : done + len(more)] = more % np.uint64(prime) if prime else more
        done += len(more)
    return out


class Fingerprints:
    """Fingerprints of byte ranges of one text: 64 bits modulo 2 ** 64, and 31 modulo a prime."""

    _tables: dict[str, np.ndarray] = {}

    @classmethod
    def _table(cls, name: str, base: int, n: int, prime: int | None = None) -> np.ndarray:
        if name not in cls._tables or len(cls._tables[name]) < n:
            cls._tables[name] = _powers(base, n, prime)
        return cls._tables[name][:n]

    def __init__(self, data: np.ndarray):
        self.data = data
        self.sums = self._prefix(_BYTE_VALUES[data] * self._table("up", _BASE, len(data)))

    @staticmethod
    def _prefix(terms: np.ndarray) -> np.ndarray:
        out = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        down = self._table("down", pow(_BASE, -1, 2**64), len(self.data) + 1)
        return (self.sums[end] - self.sums[start]) * down[start]

    def checks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        prime, n = np.uint64(_PRIME), len(self.data)
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * self._table("prime up", _PRIME_BASE, n, _PRIME) % prime
        sums = self._prefix(terms)
        down = self._table("prime down", pow(_PRIME_BASE, -1, _PRIME), n + 1, _PRIME)
        return (sums[end] - sums[start]) % prime * down[start] % prime


class Words:
    """The words of some texts: where they stand in the common normal form, and their text and piece."""

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        kind = _KIND[raw]
        word = kind == 0
        closing = ~word
        closing[1:] &= word[:-1]
        closing[:1] = False
        kept = word | closing  # every word and one separator after it
        self.data = _TABLE[raw[kept]]
        self.end = np.flatnonzero(closing[kept])
        self.start = np.concatenate([[0], self.end[:-1] + 1])[: len(self.end)]
        place = np.flatnonzero(closing)
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), place, "right")
        self.piece = np.cumsum(kind == 2)[place] - (kind[place] == 2)


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Document keys, language seeds and texts, in blocks of bounded size unless one text is longer."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        seeds = np.fromiter((xxhash.xxh3_64_intdigest(v.as_py()) for v in batch.column(1)), np.uint64, batch.num_rows)
        texts, first, size = [], 0, 0
        for i, text in enumerate(batch.column(2)):
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i == batch.num_rows - 1:
                yield keys[first : i + 1], seeds[first : i + 1], texts
                texts, first, size = [], i + 1, 0


def _runs(words: Words, prints: Fingerprints, seeds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the runs of `n` words that start at each word, and whether they lie within a piece."""
    m = max(len(words.end) - n + 1, 0)
    values = prints.of(words.start[:m], words.end[n - 1 : n - 1 + m]) + seeds[words.text[:m]]
    return _scramble(values), words.piece[:m] == words.piece[n - 1 : n - 1 + m]


def _counts(n: int, known=None) -> Callable:
    """How often each run of `n` words occurs whose two runs of n - 1 words may be frequent, and a document with it.

    The first pass also counts the run of no words, which stands for the language itself:
    it occurs as often as there are words.
    """

    def summed(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        run, check, doc, times = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        order = np.argsort(run)
        run, check = run[order], check[order]
        first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (check[1:] != check[:-1])]))
        doc, times = np.minimum.reduceat(doc[order], first), np.add.reduceat(times[order], first, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (run[first].view(np.int64), check[first], doc, times)], names=["run", "sum", "doc", "times"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for docs, seeds, texts in _blocks(batches):
            words = Words(texts)
            if not len(words.end):
                continue
            prints = Fingerprints(words.data)
            if n == 1:
                per_text = np.bincount(words.text, minlength=len(texts)).astype(np.int32)
                full = per_text > 0
                found.append([_scramble(seeds[full]), np.zeros(full.sum(), np.int32), docs[full], per_text[full]])
            values, inside = _runs(words, prints, seeds, n)
            if known is not None:
                frequent = may_hold(known.value, _runs(words, prints, seeds, n - 1)[0])
                inside &= frequent[: len(inside)] & frequent[1 : len(inside) + 1]
            i = np.flatnonzero(inside)
            if len(i):
                checks = prints.checks(words.start[i], words.end[i + n - 1]).astype(np.int32)
                found.append([values[i], checks, docs[words.text[i]], np.ones(len(i), np.int32)])
                held += len(i)
            if held >= BLOCK_RUNS:
                yield summed(found)
                held = 0
        if found:
            yield summed(found)

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of the wanted runs of each text, once for each text that has them."""
    within = lambda runs, rows: _scramble(runs + rows.astype(np.uint64) * np.uint64(_BASE))
    for batch in batches:
        lang, text, runs = batch.columns
        rows = np.arange(batch.num_rows)
        wanted = np.sort(within(runs.flatten().to_numpy().view(np.uint64), np.repeat(rows, runs.value_lengths().to_numpy())))
        numbered = pa.RecordBatch.from_arrays([pa.array(rows), lang, text], names=["row", "lang", "text"])
        found = []
        for docs, seeds, texts in _blocks([numbered]):
            words = Words(texts)
            prints = Fingerprints(words.data)
            for n in range(LONGEST + 1):
                if n:
                    values, inside = _runs(words, prints, seeds, n)
                    of = docs[words.text[: len(values)]]
                else:
                    values, inside, of = _scramble(seeds), np.ones(len(docs), bool), docs
                keys = within(values, of)
                inside &= wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
                i = np.flatnonzero(inside)
                i = i[np.unique(keys[i], return_index=True)[1]]
                start, end = (words.start[i], words.end[i + n - 1]) if n else (np.zeros(len(i), int), np.zeros(len(i), int))
                phrases = [words.data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                found.append(pa.RecordBatch.from_arrays(
                    [pa.array(values[i].view(np.int64)), pa.array(prints.checks(start, end).astype(np.int32)),
                     lang.take(pa.array(of[i])), pa.array(phrases, pa.string())],
                    names=["run", "sum", "lang", "phrase"],
                ))
        yield from found


def frequent_phrases(df: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """`lang`, `phrase`, `words` and `times` of all runs of up to four words that occur `least` times in a language.

    The empty phrase of each language tells how many words that language has. Words are
    what blanks and tabs separate, A-Z in lower case; runs don't cross `.,;:!?` or line
    ends. Null texts are empty, a null language is `und`. Rows may repeat and ids may be
    null or shared: every row counts.
    """
    spark = df.sparkSession
    text, lang = F.coalesce(F.col(f"`{text_column}`"), F.lit("")), F.coalesce(F.col(f"`{lang_column}`"), F.lit(NO_LANGUAGE))
    # Documents that share a key are all read.
    key = F.shiftright(F.xxhash64(f"`{id_column}`", text), 32).cast("int")
    docs = df.select(key.alias("doc"), lang.alias("lang"), text.alias("text"))

    shared, found = None, []
    for n in range(1, LONGEST + 1):
        counts = docs.mapInArrow(_counts(n, shared), "run long, sum int, doc int, times long")
        counts = counts.groupBy("run", "sum").agg(F.sum("times").alias("times"), F.min("doc").alias("doc"))
        found.append(stored(counts.where(F.col("times") >= least), "frequent-runs"))
        if n < LONGEST:
            shared = spark.sparkContext.broadcast(filter_of(found[-1], "run"))
    frequent = reduce(DataFrame.unionByName, found)
    wanted = frequent.groupBy("doc").agg(F.collect_list("run").alias("runs"))
    # Most documents hold no wanted phrase; they drop out before any text moves.
    bit = F.pmod("doc", F.lit(1 << DOC_BITS))
    flag = F.expr(f"shiftleft(1L, cast(pmod(doc, {1 << DOC_BITS}) & 63 as int))")
    held = frequent.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(flag).alias("bits"))
    near = docs.withColumn("word", F.shiftright(bit, 6)).join(F.broadcast(held), "word").where(F.col("bits").bitwiseAND(flag) != 0)
    read = near.join(wanted, "doc").select("lang", "text", "runs").mapInArrow(_read, "run long, sum int, lang string, phrase string")
    return read.distinct().join(frequent.drop("doc"), ["run", "sum"]).select(
        "lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words"), "times"
    )


def collocations(phrases: DataFrame, top: int, cover: int = 80) -> DataFrame:
    """The `top` phrases per language whose words belong together most.

    `phrases` is what `frequent_phrases` returns. A phrase is cut into two parts where
    that speaks most against it; its score is 2,000,000 times its count over the counts
    of both parts, rounded down. Phrases that stand inside a longer one in at least
    `cover` per cent of their occurrences are left out.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r` (counts of the phrase and its parts),
    `n` (words of the language) and `score`.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    part = lambda first, n: F.array_join(F.slice(F.split("phrase", " "), first, n), " ")
    long = phrases.where("words > 1").withColumnRenamed("times", "a")
    counts = lambda name, times: phrases.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    cuts = (
        long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("words") - F.col("k")))
        .join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as long)"))
    )
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "filter(flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> "
        "array_join(slice(split(phrase, ' '), i, n), ' ')))), p -> p != phrase)"
    )
    around = long.where("words > 2").select("lang", F.col("a").alias("outer"), F.explode(inner).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (exact("outer") * 100 < exact("a") * cover)
    )

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = lambda rows, *by: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    # The best of each part of a language first, so that no task sorts a whole language.
    best = ranked(alone.select("lang", "phrase", "a", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part")), "lang", "part")
    sizes = phrases.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked(best, "lang").join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
