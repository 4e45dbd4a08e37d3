"""Licences that texts name, and how far those bind whoever reuses them.

An Aho-Corasick automaton finds all notice phrases in one pass over the words of a text.
Where a text carries an SPDX tag, its licence expression is parsed (shunting-yard) and
evaluated: `or` leaves the choice of the freer side, `and` demands both, `with` adds an
exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, in lower-case words, and the licence's label.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: More notices. One that is part of a longer notice doesn't count, unless it is a base phrase.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc0": "cc0",
    "public domain": "public-domain",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

#: How far a licence binds a reuser: 0 not at all, 1 no reuse without permission.
BURDEN = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "bsl": 0.1, "zlib": 0.1,
    "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5,
    "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "proprietary": 1.0,
}
UNKNOWN_BURDEN = 0.5
#: What an exception such as Classpath leaves of the burden.
EXCEPTION = 0.5

_BINDING = {"or": 1, "and": 2, "with": 3}
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TO_WORDS = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))
_TAG_LINE = re.compile(rb"spdx[^0-9a-z\x80-\xff]+license[^0-9a-z\x80-\xff]+identifier[ \t]*:?([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+-]+")


def licence_label(identifier: str) -> str:
    """The label of an SPDX identifier: its longest known beginning, or the identifier itself."""
    name = identifier.lower()
    known = [label for label in BURDEN if name == label or re.match(re.escape(label) + r"[-.+0-9]", name)]
    return max(known, key=len, default=name.rstrip("+"))


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Burden and labels of an SPDX expression such as `(MIT OR GPL-2.0-only) AND BSD-3-Clause`.

    `with` binds tighter than `and`, which binds tighter than `or`. Reading stops where the
    expression ends, for example at a comment's end. None if no whole expression is there.
    """
    results: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = results.pop(), results.pop()
        if operator == "with":
            results.append((left[0] * EXCEPTION, left[1]))
        else:
            results.append(((min if operator == "or" else max)(left[0], right[0]), left[1] | right[1]))

    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token in _BINDING or token == ")" or not re.search("[a-z0-9]", token):
                return None
            else:
                exception = bool(waiting) and waiting[-1] == "with"
                label = licence_label(token)
                results.append((BURDEN.get(label, UNKNOWN_BURDEN), set() if exception else {label}))
                operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return results[0]


def phrase_finder() -> ahocorasick.Automaton:
    """Finds the phrases as whole words in words joined by single blanks."""
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE_PHRASES, TAG: None}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None, finder: ahocorasick.Automaton) -> dict:
    """What one text says about its licence; see `scan_licences`."""
    lower = (text or "").encode()
    words = lower.translate(_TO_WORDS).split()
    joined = " " + b" ".join(words).decode("latin-1") + " "
    places, base, notices, tagged = [], set(), [], False
    for end, (phrase, label) in finder.iter(joined):
        start = end - len(phrase) - 1
        if label is None:
            tagged = True
            continue
        notices.append((start, -end, label))
        if phrase in BASE_PHRASES:
            places.append(start)
            base.add(label)
    whole, reached = set(), -1
    for _, end, label in sorted(notices):
        if -end > reached:  # not part of a longer notice
            whole.add(label)
            reached = -end
    labels, burdens = base | whole, [BURDEN[label] for label in whole]
    if tagged:
        for line in _TAG_LINE.findall(lower.translate(bytes.maketrans(_UPPER, _LOWER))):
            result = evaluate(line.decode(errors="ignore"))
            if result:
                burdens.append(result[0])
                labels |= result[1]
    word_at = lambda place: joined.count(" ", 0, place + 1) - 1
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": word_at(min(places)) if places else None, "last_word": word_at(max(places)) if places else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": max(burdens, default=0.0),
    }


_FIELDS = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = phrase_finder()
    for batch in batches:
        found = pa.RecordBatch.from_pylist([scan(text.as_py(), finder) for text in batch.column(1)], schema=_FIELDS)
        yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], names=["id", *_FIELDS.names])


def scan_licences(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `n_words`, places of the base phrases (`n_base`, `first_word`,
    `last_word`; words count from 0), `base_labels`, `labels` (of all notices and tags) and
    `score`, how far the licences bind a reuser (0 none named or free, 1 no reuse).

    Words are runs of digits, letters and all characters beyond ASCII, A-Z in lower case.
    Null and empty texts have no words and no labels. Rows without an id, with a repeated
    id or repeated as a whole each return their own row. Tags that hold no whole expression
    are passed over.
    """
    rows = df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    schema = (
        f"id {df.schema[id_column].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return rows.mapInArrow(_scan_batches, schema).withColumnRenamed("id", id_column)
