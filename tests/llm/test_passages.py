"""Repeated passages and benchmark leaks against plain versions, on made-up texts."""

import random

from meterwatch.llm import decontamination
from meterwatch.llm.line_dedup import remove_repeated_lines

_random = random.Random(11)
SCHEMA = "doc_id long, text string"


def without_repeats(texts):
    """Cuts every line that lies in a repeated three-line window but in no window's first occurrence."""
    first, later = {}, set()
    for doc, lines in enumerate(texts):
        for at in range(len(lines) - 2):
            places = {(doc, at + k) for k in range(3)}
            if first.setdefault(tuple(lines[at : at + 3]), places) != places:
                later |= places
    counts = {}
    for lines in texts:
        for at in range(len(lines) - 2):
            counts[tuple(lines[at : at + 3])] = counts.get(tuple(lines[at : at + 3]), 0) + 1
    kept = set().union(*(places for window, places in first.items() if counts[window] > 1))
    return ["\n".join(line for k, line in enumerate(lines) if (doc, k) not in later - kept) for doc, lines in enumerate(texts)]


def test_every_passage_survives_once(spark):
    texts = [list("xxxxx"), list("pxxxq"), *([_random.choice("abc") for _ in range(_random.randint(1, 12))] for _ in range(40))]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts)
    windows = [tuple(lines[at : at + 3]) for lines in texts for at in range(len(lines) - 2)]
    for repeated in {w for w in windows if windows.count(w) > 1}:
        assert any("\n".join(repeated) in text for text in found.values())


def edit_distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_leaks_equal_brute_force(spark):
    words = ["".join(_random.choices("abcde", k=_random.randint(2, 6))) for _ in range(60)]
    prose = lambda n: " ".join(_random.choices(words, k=n))
    items = [prose(12) for _ in range(6)]
    texts = []
    for k in range(60):
        inserted = list(_random.choice(items))
        for _ in range(_random.randint(0, 9)):
            inserted[_random.randrange(len(inserted))] = _random.choice("abcde ")
        texts.append(f"{prose(9)} {''.join(inserted)} {prose(9)}" if k % 3 else prose(30))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()}
    assert found == {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
        if edit_distance_to_part(f" {item} ", f" {decontamination.normalised(text)} ") <= int(len(item) * decontamination.EDIT_RATE)
    }


def test_items_are_not_found_inside_words(spark):
    docs = spark.createDataFrame([(1, "A party of startled carters."), (2, "Art!"), (3, "xone two three four fivex")], SCHEMA)
    bench = spark.createDataFrame([(1.5, "art"), (2.5, "a"), (3.5, "one two three four five")], "item_id double, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, bench, edit_rate=0.0).collect()] == [(2, 1.5, 0, 3, 0)]
