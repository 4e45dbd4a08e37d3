"""Personal data and secrets in texts, by patterns and by weak supervision.

Addresses, card and phone numbers have fixed patterns. Other identifiers (access tokens,
account numbers) have none that is safe alone, so three labelers vote on every candidate:
one looks at its form, one at a list of words that name such data, one at the characters
just before it. Expectation-maximisation estimates from all votes how reliable each
labeler is, without labelled data, and a naive Bayes classifier trained on these estimates
decides about each span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.storage import stored

#: Kind and pattern. The looks behind and possessive repeats change no match; they keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Runs of letters and digits that may be an identifier: eight or more, a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+"
#: Words that name secrets or accounts, and words that name harmless numbers.
NAMING = "account|api|apikey|auth|bearer|credential|iban|key|passport|passwd|password|pin|secret|ssn|token"
HARMLESS = "chapter|commit|figure|isbn|issn|page|rfc|table|version|volume|year"
KINDS = (*PATTERNS, "secret")

LABELERS = ("form", "gazetteer", "context")
EM_ROUNDS = 12
_SPAN = "struct<start:int,end:int,value:string,before:string>"


def _spans(df: DataFrame, name: str, pattern: str, check: str) -> DataFrame:
    """Adds `name`: the pattern's matches that pass `check` (over s.value), with their places in code points.

    The text between matches gives the places: a match starts where the texts and matches before it end.
    """
    df = df.withColumn("hits", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    df = df.withColumn("gaps", F.when(F.size("hits") > 0, F.split("text", pattern, -1)))
    df = df.withColumn(name, F.when(F.size("hits") > 0, F.expr(f"""
        filter(aggregate(sequence(0, size(hits) - 1), struct(0 as at, cast(array() as array<{_SPAN}>) as spans),
          (a, i) -> struct(
            a.at + length(gaps[i]) + length(hits[i]) as at,
            array_append(a.spans, struct(a.at + length(gaps[i]) as start, a.at + length(gaps[i]) + length(hits[i]) as end,
              hits[i] as value, right(gaps[i], 40) as before)) as spans),
          a -> a.spans), s -> {check})""")).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)")))
    return df.drop("hits", "gaps")


_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
_LUHN = (
    f"aggregate(sequence(1, length({_DIGITS})), 0, (a, i) -> a + case when i % 2 = 1 then int(substr(reverse({_DIGITS}), i, 1))"
    f" else int(substr('0246813579', int(substr(reverse({_DIGITS}), i, 1)) + 1, 1)) end) % 10 = 0"
)
CHECKS = {
    "email": "true",
    "ip": "s.value rlike '^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})([.]|$)){4}$'",
    "card": f"length({_DIGITS}) between 14 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 10 and 15",
}


def _votes(span: str) -> dict[str, str]:
    """Each labeler's vote on a candidate: 1 for an identifier, -1 against, 0 for no opinion."""
    return {
        "form": f"case when length({span}.value) >= 20 and {span}.value rlike '[A-Za-z]' then 1"
                f" when length({span}.value) between 10 and 19 and {span}.value rlike '^[0-9]+$' then 0"
                f" when length({span}.value) < 12 then -1 else 0 end",
        "gazetteer": f"case when {span}.before rlike '(?i)\\\\b({NAMING})\\\\b[^A-Za-z]*$' then 1"
                     f" when {span}.before rlike '(?i)\\\\b({HARMLESS})\\\\b[^A-Za-z]*$' then -1 else 0 end",
        "context": f"case when {span}.before rlike '[=:#][ \\'\"]*$' then 1 when {span}.before rlike '[a-z,.] $' then -1 else 0 end",
    }


def _estimate(votes: DataFrame) -> DataFrame:
    """Vote patterns (at most 27 rows) with `p`, the probability that such a candidate is an identifier.

    A labeler's reliability is its distribution of votes in either class. Every round counts
    these distributions with the patterns weighed by the current p, and takes the new p from
    them; the first p follows the sum of the votes. The few patterns are one array, so all
    rounds are one expression.
    """
    total = lambda part: f"aggregate(zip_with(v, p, (y, q) -> {part}), 0D, (a, b) -> a + b)"
    yes, no = total("y.n * q"), total("y.n * (1 - q)")
    odds = [f"ln(({yes} + 1) / ({no} + 1))"]
    for name in LABELERS:
        same_yes, same_no = (total(f"if(y.{name} = x.{name}, y.n * {q}, 0D)") for q in ("q", "(1 - q)"))
        odds.append(f"ln(({same_yes} + 1) / ({yes} + 3)) - ln(({same_no} + 1) / ({no} + 3))")
    patterns = votes.agg(F.sort_array(F.collect_list(F.struct(*LABELERS, "n"))).alias("v"))
    return patterns.withColumn("p", F.expr(f"""
        aggregate(sequence(1, {EM_ROUNDS}), transform(v, x -> if({" + ".join(f"x.{name}" for name in LABELERS)} > 0, 0.9D, 0.1D)),
          (p, round) -> transform(v, x -> 1 / (1 + exp(-({" + ".join(odds)})))))""")
    ).select(F.inline(F.zip_with("v", "p", lambda x, p: F.struct(*[x[name].alias(name) for name in LABELERS], p.alias("p")))))


#: What the classifier looks at in a candidate c; each has a few whole numbers as values.
FEATURES = {
    "letters": "int(c.value rlike '[A-Za-z]')",
    "length": "int(least(length(c.value), 64) / 8)",
    "digits": "int(4 * length(regexp_replace(c.value, '[^0-9]', '')) / length(c.value))",
    "named": f"int(c.before rlike '(?i)\\\\b({NAMING})\\\\b[^A-Za-z]*$')",
    "assigned": "int(c.before rlike '[=:#][ \\'\"]*$')",
}


def _classifier(candidates: DataFrame) -> str:
    """The trained span classifier as an SQL condition on a candidate c.

    A naive Bayes classifier over FEATURES, trained on all candidates, each weighed by the
    probability that the labelers' votes give it. Candidates are first counted by votes and
    features, so training reads few rows however many candidates there are.
    """
    seen = stored(
        candidates.selectExpr(*[f"{e} as {n}" for n, e in (_votes("c") | FEATURES).items()])
        .groupBy(*LABELERS, *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")), "candidates",
    )
    labelled = seen.join(_estimate(seen.groupBy(*LABELERS).agg(F.sum("n").alias("n"))), list(LABELERS))
    values = F.array(F.struct(F.lit("").alias("feature"), F.lit(0).alias("value")), *[
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURES
    ])
    sums = labelled.select("n", "p", F.inline(values)).groupBy("feature", "value").agg(
        F.sum(F.expr("n * p")).alias("yes"), F.sum(F.expr("n * (1 - p)")).alias("no")
    ).collect()  # one row for each value of a feature
    if not sums:
        return "false"
    all_yes, all_no = next((r["yes"], r["no"]) for r in sums if not r["feature"])
    terms = [f"{math.log((all_yes + 1) / (all_no + 1))!r}D"]
    for name, expression in FEATURES.items():
        own = [r for r in sums if r["feature"] == name]
        weight = lambda r, n=len(own): math.log((r["yes"] + 1) / (all_yes + n)) - math.log((r["no"] + 1) / (all_no + n))
        terms.append(f"case {expression} " + " ".join(f"when {r['value']} then {weight(r)!r}D" for r in own) + " else 0D end")
    return " + ".join(terms) + " > 0"


def find_personal_data(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `df`: id and `spans`, an array of kind, start and end in order of start.

    Kinds are those of PATTERNS, always reported, and "secret" for what the classifier
    accepts outside of them. Places count code points, the end is exclusive. Null and
    empty texts have no spans. Repeated rows get equal results; other columns are ignored.
    """
    rows = df.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        rows = _spans(rows, kind, pattern, CHECKS[kind])
    rows = _spans(rows, "secret", CANDIDATE, "true")
    base = F.expr("array_sort(concat({}))".format(", ".join(
        f"transform({kind}, s -> struct(s.start as start, {k} as kind, s.end as end))" for k, kind in enumerate(PATTERNS)
    )))
    found = stored(rows.select("id", base.alias("base"), "secret").withColumn("secret", F.expr(
        "filter(secret, c -> not exists(base, b -> b.start < c.end and c.start < b.end))"
    )), "spans")
    accepted = _classifier(found.select(F.explode("secret").alias("c")))
    secret = len(PATTERNS)
    kinds = F.array(*[F.lit(k) for k in KINDS])
    spans = F.expr(f"array_sort(concat(base, transform(filter(secret, c -> {accepted}), c -> struct(c.start as start, {secret} as kind, c.end as end))))")
    return found.select(F.col("id").alias(id_column), F.transform(
        spans, lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    ).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans inside others vanish with them."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(
        F.struct(
            F.concat(a["out"], text.substr(a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            s["end"].alias("at"),
        )
    )
    return F.aggregate(spans, start, step, lambda a: F.concat(a["out"], text.substr(a["at"] + 1, F.length(text))))
