"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit per failed rule, so that a policy (a named set of rules) is a bit operation: trying
another policy, or asking what each rule removes, reads the small ledger and no text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\f\r"

#: Insults that ordinary prose rarely repeats; one may be a quotation, more are abuse.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: A rule's name and the condition, over the measurements, under which a document fails it.
#: A rule's bit is its place here: append new rules, never reorder them.
RULES: Sequence[tuple[str, str]] = (
    ("too_short", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("shouting", "100 * n_capitals > 40 * word_chars"),
    ("insults", "n_insults >= 2"),
)
BASE_RULES = ("too_short", "repeated_words")

#: Versioned policies: the rules that remove a document. A published version never changes.
POLICIES: Mapping[str, Sequence[str]] = {
    "base-1": BASE_RULES,
    "prose-1": tuple(name for name, _ in RULES),
    # A short text can be a good one: training reads it beside others.
    "corpus-1": tuple(name for name, _ in RULES if name != "too_short"),
}


def words(text: Column) -> Column:
    """What ASCII white space separates, in order; null and blank texts have no words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))


_PLACE = "cast({} & (shiftleft(1L, place_bits) - 1) as int)"
_SAME_RUN = " and ".join(
    ["shiftright(r ^ get(runs, {0}), place_bits) = 0"]
    + [f"get(words, {_PLACE.format('r')} + {k}) = get(words, {_PLACE.format('get(runs, {0})')} + {k})" for k in range(3)]
)


def _measure(rows: DataFrame) -> DataFrame:
    """The counts that the rules use, over whole texts; `rows` has the columns row and text.

    n_repeat_words counts the words inside three-word runs that the text has twice or
    more. The runs' hashes are sorted with their places in the low bits; neighbours with
    equal hashes are then compared by their words.
    """
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE_CHARS)) != ""
    return (
        rows.withColumn("words", words(F.col("text")))
        .withColumn("place_bits", F.length(F.bin(F.size("words"))))
        .withColumn("runs", F.expr(
            "sort_array(slice(transform(words, (w, i) -> shiftleft(shiftright("
            "xxhash64(w, get(words, i + 1), get(words, i + 2)), place_bits), place_bits) + i),"
            " 1, greatest(size(words) - 2, 0)))"
        ))
        .withColumn("repeated", F.expr(
            f"sort_array(transform(filter(runs, (r, j) -> coalesce({_SAME_RUN.format('j - 1')}, false)"
            f" or coalesce({_SAME_RUN.format('j + 1')}, false)), r -> {_PLACE.format('r')}))"
        ))
        .withColumn("lines", F.filter(F.split("text", "\n"), has_word))
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            # A repeated run adds three words, or as many as lie between it and the one before.
            F.expr(
                "aggregate(repeated, struct(0L as n, -3 as last),"
                " (a, p) -> struct(a.n + least(3, p - a.last) as n, p as last), a -> a.n)"
            ).alias("n_repeat_words"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.regexp_count("text", F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})\b")).cast("long").alias("n_insults"),
        )
    )


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    places = {name: k for k, (name, _) in enumerate(RULES)}
    return reduce(lambda bits, name: bits | 1 << places[name], rules, 0)


def ledger(df: DataFrame, text_column: str = "text") -> DataFrame:
    """`df` with the measurements (`measured`) and `failed_rules`, one bit per failed rule.

    Null and empty texts count as texts without words and fail too_short. Every row is
    judged on its own, so repeated rows get equal entries and an empty table an empty
    ledger. Columns named measured or failed_rules are replaced.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("measured", "failed_rules")]
    counts = _measure(df.select(F.struct(*kept).alias("row"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")))
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(0) for k, (_, fails) in enumerate(RULES)]
    entry = F.struct(
        F.struct(*[c for c in counts.columns if c != "row"]).alias("measured"),
        reduce(Column.__add__, bits, F.lit(0).cast("long")).alias("failed_rules"),
    )
    # A generator, because Spark would repeat all measuring inside a filter on the bits of a plain column.
    return counts.select("row.*", F.inline(F.array(entry)))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that break it, and those that break no other (`only_here`),
    which the policy would keep without it. Ledger rows are first counted by their bits."""
    counts = (
        entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit")) for name in POLICIES[policy]])
    return (
        counts.select("bits", "n", F.inline(rules)).groupBy("rule")
        .agg(
            F.sum(F.when(F.expr("bits & bit != 0"), F.col("n")).otherwise(0)).alias("broken"),
            F.sum(F.when(F.expr("bits = bit"), F.col("n")).otherwise(0)).alias("only_here"),
        )
    )
