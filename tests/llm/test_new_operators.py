"""Phrases, whitening and licence scans against plain versions, on small made-up rows with odd ones."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterwatch.llm.eigen import leading_eigenpairs
from meterwatch.llm.licences import BASE_PHRASES, evaluate, scan_licences
from meterwatch.llm.phrases import _counts, collocations, frequent_phrases
from meterwatch.llm.whitening import whiten

_random = random.Random(3)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top):
    """All counts in dictionaries."""
    counts, sizes, out = {}, Counter(), []
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        long = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in long.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in long.items())
            if not inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    words = ["a", "É", "ça", "New", "York", "x y", "deep", "SEA"]
    rows = [(_random.choice(["en", "fr", None]), "".join(_random.choice(words) + _random.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(80))) for _ in range(60)]
    rows += [("en", "new york city hall"), ("en", None), ("de", ""), (None, " .;")] + [("en", "rare pair")] * 5
    df = spark.createDataFrame([(None if i % 7 else i % 2, *row, 0) for i, row in enumerate(rows)], "doc_id long, lang string, text string, times int")
    got = collocations(frequent_phrases(df, least=5), top=9)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 9)
    assert collocations(frequent_phrases(df.limit(0), least=5), top=9).count() == 0


def test_counting_runs_also_finds_a_document_with_each():
    docs = pa.RecordBatch.from_pydict({
        "doc": pa.array([7, 3, 5], pa.int32()), "lang": ["en", "en", "en"], "text": ["deep sea. deep sea", "Deep sea", "new deep"],
    })
    pairs = [row for batch in _counts(2)(iter([docs])) for row in batch.to_pylist()]
    assert sorted((row["doc"], row["times"]) for row in pairs) == [(3, 3), (5, 1)]


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenpairs(size):
    random_rows = np.random.default_rng(size).standard_normal((size + 3, size))
    for matrix in (random_rows.T @ random_rows, np.eye(size) * 3, np.zeros((size, size)), np.ones((size, size)), np.diag(np.arange(size) // 3) * 1e-150):
        values, vectors = leading_eigenpairs(matrix, 5)
        scale = max(np.abs(matrix).max(), 1e-300)
        assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:5] / scale, atol=1e-12)
        assert np.allclose(matrix / scale @ vectors, vectors * values / scale, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening(spark):
    numbers = np.random.default_rng(5)
    rows = [(i, [float(v) for v in numbers.standard_normal(6) * [9, 5, 3, 1, 0.5, 0.1]], 1) for i in range(300)]
    odd = [(900, None, 1), (901, [1.0, None] * 3, 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1), (904, [], 1), (905, [1.0], 1), rows[0], (None, rows[1][1], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int")
    got = whiten(df, components=4).toPandas()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in vector] for i, vector, _ in [*rows, rows[0], rows[1]]])
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = {int(i): int(d) for i, d in zip(got["vec_id"].fillna(-1), got["deviation"])}
    assert all(deviation[i] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in range(300))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        own = got[(got["component"] == k) & got["vec_id"].between(1, 299)].sort_values("vec_id")
        want = (x[1:300] - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own["whitened"] * np.sign(own["whitened"].iloc[0]), want * np.sign(want[0]), atol=1e-9)
        assert np.allclose(own["explained"], values[-k] / values.sum())
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(same).count() == whiten(df.limit(0)).count() == 0


def test_licence_scans_equal_brute_force(spark):
    parts = ["MIT", "license", "Apache", "the", "General", "PUBLIC", "é", "lesser", "7"]
    texts = ["".join(_random.choice(parts) + _random.choice([" ", "-", "\n", ", "]) for _ in range(200)) for _ in range(40)] + [None, "", "MIT License"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, labels string")
    found = {r["doc_id"]: r for r in scan_licences(df).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        want = (len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want
    assert scan_licences(df.limit(0)).count() == 0


@pytest.mark.parametrize("expression, result", [
    ("MIT", (0.1, {"mit"})),
    ("GPL-3.0-only OR MIT", (0.1, {"gpl", "mit"})),
    ("GPL-3.0-only AND MIT OR CC0-1.0", (0.0, {"gpl", "mit", "cc0"})),
    ("GPL-3.0-only AND (MIT OR CC0-1.0) */", (0.7, {"gpl", "mit", "cc0"})),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", (0.35, {"gpl"})),
    ("MIT OR", None), ("(MIT", None), ("", None), ("AND MIT", None), ("MIT) OR", (0.1, {"mit"})),
])
def test_licence_expressions(expression, result):
    assert evaluate(expression) == result


def test_tagged_text(spark):
    text = "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)\r\nint main() { }"  # made up
    row = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["base_labels"], row["labels"], row["score"]) == ("", "bsd,gpl", 0.1)
