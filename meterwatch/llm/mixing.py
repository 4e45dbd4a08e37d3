"""Sampling a corpus to target shares of sources, languages and topics at once.

Iterative proportional fitting: documents are counted by source, language and topic, and
the tokens of these cells are scaled to each set of targets in turn until all hold. A
cell's documents are then taken at a rate in proportion to its scale: below 1 a part of
them, above 1 all of them, some or all repeatedly.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.llm.quality import words
from meterwatch.llm.storage import stored

#: Terms by which a text's topic is told; a text with none of them has the topic "other".
TOPICS: Mapping[str, Sequence[str]] = {
    "business": ("bank", "budget", "company", "customer", "invoice", "market", "price", "sales"),
    "health": ("disease", "doctor", "health", "hospital", "medicine", "patient", "therapy"),
    "law": ("clause", "copyright", "court", "law", "licence", "license", "licensed", "rights", "warranty"),
    "sport": ("coach", "football", "goal", "league", "match", "player", "season", "team"),
    "technology": ("algorithm", "computer", "data", "password", "server", "software", "token", "user"),
}
#: Rounds between two looks at the remaining error, and the relative error that is good enough.
ROUNDS, TOLERANCE = 4, 1e-6
#: Where documents may repeat: the share of all tokens, in the cells that need the least, that doesn't set the level.
ASIDE = 0.01


def topic_hits(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """All topic terms in the text, in lower case; terms are words of the letters a to z."""
    terms = [term for group in topics.values() for term in group]
    return F.filter(F.split(F.lower(text), "[^a-z]+"), lambda word: word.isin(terms))


def topic(hits: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """The topic with the most hits; of equals the last by name; without hits "other"."""

    def uses(group: Sequence[str]) -> Column:
        return F.size(F.filter(hits, lambda hit: hit.isin(*group)))

    most = F.greatest(*[F.struct(uses(group).alias("n"), F.lit(name).alias("name")) for name, group in topics.items()])
    return F.when(F.size(hits) > 0, most["name"]).otherwise("other")


def _target(dimension: str, shares: Mapping[str, float] | float) -> tuple[Column, Column]:
    """What the cell's value of this dimension is to get, and the cell's part of it; both still to be scaled."""
    own = F.sum("tokens").over(Window.partitionBy(dimension))
    if isinstance(shares, Mapping):
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        share = F.coalesce(F.try_element_at(given, F.col(dimension).cast("string")), F.lit(0.0))
    else:
        share = F.pow(own.cast("double"), F.lit(float(shares)))
    return share, F.col("tokens") / own * share


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """`cells` (the dimensions and `tokens`) with `weight`, the share of all tokens each cell is to get.

    A target is either shares by value (values not named get nothing) or an exponent that
    flattens the present shares: 1 keeps them, 0 makes all values equal. Where empty cells
    make the targets unreachable, the weights of the last round are returned with a warning.
    """
    names = list(targets)
    parts = {d: _target(d, targets[d]) for d in names}
    cells = cells.withColumns({f"share_{d}": parts[d][0] for d in names} | {f"part_{d}": parts[d][1] for d in names})
    sums = cells.agg(*[F.sum(f"part_{d}").alias(d) for d in names], F.sum("tokens").alias("tokens")).first()
    cells = cells.select(
        *names, "tokens", (F.col("tokens") / F.lit(float(sums["tokens"] or 1))).alias("weight"),
        *[(F.col(f"share_{d}") / F.lit(float(sums[d] or 1))).alias(f"share_{d}") for d in names],
    )
    before = float("inf")
    while True:
        for _ in range(ROUNDS):
            for d in names:
                held = F.sum("weight").over(Window.partitionBy(d))
                cells = cells.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"share_{d}") / held).otherwise(0.0))
        cells = stored(cells, "cells")
        errors = [
            cells.groupBy(d).agg(F.abs(F.sum("weight") - F.first(f"share_{d}")).alias("e")).agg(F.max("e").alias("e"))
            for d in names
        ]
        error = reduce(DataFrame.union, errors).agg(F.max("e")).first()[0] or 0.0
        if error <= TOLERANCE:
            return cells.select(*names, "tokens", "weight")
        if error > before / 2:
            warnings.warn(f"the targets cannot all be met; a share is off by {error:.2g}", stacklevel=2)
            return cells.select(*names, "tokens", "weight")
        before = error


def mix(
    df: DataFrame, targets: Mapping[str, Mapping[str, float] | float], id_column: str = "doc_id",
    text_column: str = "text", seed: int = 29, repeat: bool = False, sample: float | None = None,
) -> DataFrame:
    """`df` with topic, tokens, `rate`, `probability`, `repeats` (how often a document is taken) and `sampled`.

    The dimensions are columns of `df`, or "topic", which is told from the text. Tokens are
    counted as words. Expected shares of the sampled tokens equal the targets.

    `sample` draws a sample with that share of the corpus' tokens. `rate` is how often each
    document is expected in it: its cell's target over what the cell has. Below 1 it is the
    probability of being taken; above 1 the document is taken once for every whole number,
    and once more with the rest as probability. So all targets hold in expectation.

    Without `sample` and `repeat` no document is taken twice: the cell that needs the most relative to
    what it has is kept whole and the others in proportion, so one scarce cell can make the
    sample small. With `repeat` no document of a cell with a target is lost: the large cells
    that need the least are taken once and scarcer ones more often, as `repeats` says; count
    each document that often. Cells that need even less, with a hundredth of the tokens
    together, are also taken once, and so exceed their targets.

    The choice depends on the seed and the id only (the text where the id is null), so
    repeated rows are chosen alike. Missing values of a dimension count as a value. Texts
    without words have no weight but share their cell's probability; a cell without any
    words has probability 0. Columns that have the names of the added ones are replaced.
    """
    added = ("topic", "tokens", "rate", "probability", "repeats", "sampled")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in added]
    names = list(targets)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = df.select(
        F.struct(*kept).alias("row"),
        *[F.col(f"`{d}`").alias(d) for d in names if d != "topic"],
        F.size(words(text)).cast("long").alias("tokens"),
        F.coalesce(F.col(f"`{id_column}`").cast("string"), text).alias("key"),
        # A generator keeps the search out of the expressions that use its result, so it runs once per text.
        *([F.explode(F.array(topic_hits(text))).alias("hits")] if "topic" in names else []),
    )
    if "topic" in names:
        rows = rows.withColumn("topic", topic(F.col("hits"))).drop("hits")
    cells = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "cells")
    cells = rake(cells, targets)
    scale = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    if sample is not None:
        rate = scale * float(sample * (cells.agg(F.sum("tokens")).first()[0] or 0))
    elif repeat:
        # Rounded up, so that the percentile keeps few distinct values however many cells there are.
        least = F.percentile(F.ceil(F.log(F.when(scale > 0, scale)) * 1000) / 1000, F.lit(ASIDE), F.col("tokens"))
        unit = math.exp(cells.agg(least).first()[0] or 0.0)
        rate = F.when(scale > 0, F.greatest(scale / unit, F.lit(1.0))).otherwise(0.0)
    else:
        rate = scale / (cells.agg(F.max(scale)).first()[0] or 1.0)
    rates = stored(cells.select(*[F.col(d).alias(f"cell_{d}") for d in names], rate.alias("rate")), "rates")
    same = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"cell_{d}")) for d in names])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / F.lit(float(1 << 53))
    repeats = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return rows.join(rates, same, "left").select(
        "row.*", *(["topic"] if "topic" in names else []), "tokens", "rate", F.least("rate", F.lit(1.0)).alias("probability"),
        repeats.alias("repeats"), (repeats > 0).alias("sampled"),
    )
