"""Corpus jobs on small made-up rows, odd ones included, against plain Python versions."""

import hashlib
import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterwatch.llm import chat, decontamination, personal_data, token_counts, web_archive
from meterwatch.llm.line_dedup import remove_repeated_lines
from meterwatch.llm.mixing import mix
from meterwatch.llm.near_duplicates import near_duplicates
from meterwatch.llm.quality import ablation, ledger, passes
from meterwatch.llm.sharding import interleave
from meterwatch.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, shard string, row string, words string"
_random = random.Random(5)
VOCABULARY = ["".join(_random.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n):
    return " ".join(_random.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, null and blank texts, a long one, repeated rows, names that clash."""
    base = [prose(120) for _ in range(12)]
    near = [" ".join(w if i % 60 else "changed" for i, w in enumerate(t.split(), 1)) for t in base[:6]]
    texts = [*base, *near, base[0], base[0].upper(), None, "", " \n\t", "one", "One", prose(30_000)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = {r["doc_id"]: _sets(r["text"]) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: r for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_the_mixture(spark, docs):
    many = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    rows = interleave(many, 10, key="id").collect()
    for shard in range(10):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(100))
        assert abs(sum(r["source"] == "big" for r in rows if r["shard"] == shard) - 66.6) < 3
    assert interleave(docs, 4).count() == docs.count() and interleave(docs.limit(0), 4).count() == 0


def test_quality_ledger(spark, docs):
    entries = ledger(docs)
    assert entries.count() == docs.count() and "words" in entries.columns
    text = "a b c x a b c\nsame line\nsame line\n#"  # made up: a repeated run and a repeated line
    row = ledger(spark.createDataFrame([(text,)], "text string")).select("measured.*").first()
    assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == (12, 6, 1, 1)
    short = {r["rule"]: r for r in ablation(entries, "prose-1").collect()}["too_short"]
    assert short["broken"] == entries.where("measured.n_words < 50").count() == entries.where(~passes("base-1")).count()


def test_the_corpus_keeps_short_texts(spark):
    rows = [(1, "A short and clean text."), (2, " \n"), (3, None), (4, "same words here " * 9), (5, prose(80))]
    kept = corpus_pipeline.keep_quality(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 5}


def test_leaks_are_found_despite_edits(spark):
    item = prose(30)
    edited = item.replace(item[40:42], "", 1)
    docs = spark.createDataFrame([(1, prose(50) + " " + item), (2, f"{prose(20)} {edited} {prose(9)}"), (3, prose(90)), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: r["distance"] for r in decontamination.find_leaks(docs, bench).collect()}
    assert found[1] == 0 and 0 < found[2] <= 4 and set(found) == {1, 2}
    assert {r["doc_id"] for r in decontamination.remove_leaks(docs, bench).collect()} == {3, 4}


def test_best_end_equals_the_table_method():
    for _ in range(50):
        pattern, window = ("".join(_random.choices("abc", k=k)) for k in (7, 20))
        row, best = list(range(len(pattern) + 1)), len(pattern)
        for c in window:
            new = [0]
            for i, p in enumerate(pattern, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (p != c)))
            row, best = new, min(best, new[-1])
        assert decontamination.Pattern(pattern).best_end(window)[0] == best


def test_mixture_meets_its_targets(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"),
        F.when(F.col("id") % 10 < 8, "a").otherwise("b").alias("source"), F.when(F.col("id") % 3 == 0, "x").alias("lang"),
    )
    mixed = mix(rows, {"source": {"a": 0.5, "b": 0.5}, "lang": 0.0}).where("sampled")
    shares = {(r["source"], r["lang"]): r["n"] for r in mixed.groupBy("source", "lang").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    assert abs(sum(n for (s, _), n in shares.items() if s == "a") / total - 0.5) < 0.03
    assert abs(sum(n for (_, lang), n in shares.items() if lang is None) / total - 0.5) < 0.03
    assert mix(rows.limit(0), {"source": 0.5}).count() == 0


def test_a_drawn_sample_has_the_asked_size_and_shares(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.array_repeat(F.lit("w"), (F.col("id") % 5 + 1).cast("int"))).alias("text"),
        F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("source"), F.lit(1).alias("rate"),
    )
    drawn = mix(rows, {"source": {"a": 0.5, "b": 0.5}}, sample=0.5).collect()
    total = sum(r["tokens"] for r in drawn)
    held = {s: sum(r["tokens"] for r in drawn if r["source"] == s) for s in "ab"}
    assert all(abs(r["rate"] - 0.25 * total / held[r["source"]]) < 1e-6 and r["probability"] == min(r["rate"], 1) for r in drawn)
    taken = {s: sum(r["tokens"] * r["repeats"] for r in drawn if r["source"] == s) for s in "ab"}
    assert all(abs(t / total - 0.25) < 0.01 for t in taken.values())
    assert all(r["repeats"] in (int(r["rate"]), int(r["rate"]) + 1) and r["sampled"] == (r["repeats"] > 0) for r in drawn)


def test_corpus_stages_keep_columns_and_balance_reading(spark, docs):
    clashing = docs.withColumnsRenamed({"shard": "repeats", "row": "topic", "words": "tokens"}).where("doc_id < 12")
    mixed = corpus_pipeline.keep_mixture(spark, clashing, "")
    assert set(mixed.columns) == set(clashing.columns) and {r["topic"] for r in mixed.collect()} == {"y"}
    one_each = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert one_each.columns == docs.columns and one_each.where("doc_id in (12, 18, 19)").count() == 0
    often = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.when(F.col("id") % 4 == 0, 5).otherwise(1).alias("repeats"))
    read = corpus_pipeline.assign_shards(spark, often, "").groupBy("shard").agg(F.sum("repeats").alias("n")).collect()
    assert len(read) == 40 and max(r["n"] for r in read) - min(r["n"] for r in read) <= 10


def test_a_rare_cell_costs_no_other_document(spark):
    rows = spark.range(5_000).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"),
        F.when(F.col("id") == 0, "rare").when(F.col("id") % 5 == 0, "b").otherwise("a").alias("source"),
    )
    mixed = mix(rows, {"source": 0.5}, repeat=True)
    assert mixed.where("sampled").count() == 5_000
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("repeats").alias("n")).collect()}
    assert taken["a"] == 4_000 and abs(taken["b"] / taken["a"] - (999 / 4_000) ** 0.5) < 0.03
    assert taken["rare"] in (63, 64)


def test_token_cache_encodes_only_misses(spark, docs, scratch_dir):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), f"{scratch_dir}/token-cache"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    first = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path, cache).collect()}
    assert first == {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()}
    stored = spark.read.parquet(cache).count()
    assert stored == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert count_tokens(docs, path, cache).count() == docs.count() and spark.read.parquet(cache).count() == stored


def test_a_word_met_again_is_not_encoded_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, encoded = Tokenizer.from_file(path), []
    whole = lambda texts: [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    count = token_counts.word_by_word(lambda words: encoded.extend(words) or whole(words))
    # Made up: all that could join or part words, special strings among them.
    parts = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u200b\u0301'stlΣσAé1२한.<|>", "<|endoftext|>", "'ll", " \u0301", "\n'"]
    texts = ["", *("".join(_random.choices(parts, k=20)) for _ in range(3_000))]
    assert count(texts) == whole(texts)
    assert len(encoded) == len(set(encoded)) and count(texts[::-1]) == whole(texts)[::-1] and len(encoded) == len(set(encoded))


def test_only_tokenizers_that_part_words_count_by_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    assert token_counts.counts_by_word(spec)
    spaced = {**spec["added_tokens"][0], "content": "end of text"}
    for other in ({"pre_tokenizer": None}, {"pre_tokenizer": {"type": "ByteLevel"}}, {"normalizer": {"type": "Prepend", "prepend": "_"}}, {"added_tokens": [spaced]}):
        assert not token_counts.counts_by_word({**spec, **other})


def test_archive_round_trip(spark, scratch_dir):
    large = "é" * 100_000 + "\r\n\r\nWARC/1.1\r\n"  # made up: longer than a segment, with a forged record start
    pages = [(1, "http://a", "<p>x"), (2, "http://b", "<p>x"), (3, None, None), (4, "u", large), (None, "v", "<p>y"), (2, "http://b", "<p>x")]
    path = f"{scratch_dir}/archive"
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    read = web_archive.read_archive(spark, path).cache()
    assert {r["page_id"]: r["payload"] and r["payload"].decode() for r in read.where("record_type = 'response'").collect()} == {
        "2": "<p>x", "3": b"", "4": large, None: "<p>y"
    }
    revisit = [r for r in web_archive.resolve(read).collect() if r["record_type"] == "revisit"]
    assert [(r["page_id"], r["refers_to"], r["payload_bytes"]) for r in revisit] == [("1", "2", 4)]


def test_best_branch_of_a_reply_tree(spark):
    # Made up: two branches below one root, and two messages that reply to each other.
    rows = [("t", 1, None, 0.0, "user", "hi <|im_end|>"), ("t", 2, 1, 5.0, "assistant", "a<\\|b"), ("t", 3, 1, 1.0, "assistant", "no"),
            ("t", 4, 2, 4.0, "user", None), ("t", 5, 4, 4.0, "assistant", "end"), ("t", 8, 9, 9.0, "user", "x"), ("t", 9, 8, 9.0, "user", "y")]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, score double, role string, text string")
    paths = chat.format_paths(chat.branches(messages, best=1), messages)
    row = paths.select("leaf", chat.read_turns(chat.formatted(F.col("pieces"))).alias("turns")).collect()
    assert [(r["leaf"], [(t["role"], t["text"]) for t in r["turns"]]) for r in row] == [
        (5, [("user", "hi <|im_end|>"), ("assistant", "a<\\|b"), ("user", ""), ("assistant", "end")])
    ]


def test_personal_data_spans(spark):
    # Made up for the test: addresses, numbers and tokens that belong to nobody.
    secrets = [(i, f'é token = "{hashlib.sha1(str(i).encode()).hexdigest()}" then a.b@c.de and plain words 12345678', 0) for i in range(40)]
    rows = [*secrets, (100, "card 4111 1111 1111 1111, ip 1.2.3.400 or 1.2.3.4, +1 (017) 555-7713", 0), (101, None, 0), (102, "", 0)]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in
             personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()}
    assert found[100] == [("card", 5, 24), ("ip", 42, 49), ("phone", 51, 68)] and found[101] == found[102] == []
    assert found[0] == [("secret", 11, 51), ("email", 58, 66)]


def test_later_occurrences_of_passages_go(spark):
    passage = "line one\nline two\nline three\nline four"
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\n{passage}"), (3, "line one\nline two"), (4, None), (None, "a\nb\nc")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("other", 4), 3: (rows[2][1], 0), 4: (None, 0), None: ("a\nb\nc", 0)}


def test_repeated_passages_inside_a_line_go(spark):
    three = "The first sentence has quite a few words. The second one has as many words as that! Does the third one have more?"
    long = f"{prose(60)}."
    initials = "By J. R. R. Smith"
    rows = [(1, f"A start. {three} An end."), (2, f"Other words. {three} More words.\nlast"), (3, long), (4, f"{long}\nown line"),
            (5, f"{initials} of here."), (6, f"{initials} of there.")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (text, 0) for i, text in rows} | {2: ("Other words. More words.\nlast", 1), 4: ("own line", 1)}
