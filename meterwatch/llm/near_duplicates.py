"""Near-duplicate documents, found by a multi-index join of b-bit MinHash signatures.

A document's set holds the distinct runs of a few words. Its signature has 66 values
of 16 bits; two documents with similarity s agree in each value with probability s or
slightly more. The signature is cut into 11 chunks of 6 values. If two signatures
differ in at most 21 values, one chunk has at most one wrong value (pigeonhole), so
both documents meet under a key that leaves out that value. All such keys are
enumerated, and every pair within the signature distance shares one.

Documents with equal sets are first reduced to one. Those that meet under a key are
compared by a 128-bit sketch, which gives clusters that may be too wide but lose no
link; inside a cluster the full sets are compared. Clusters, not pairs, travel: a
group of n near copies yields about n links, however many pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.components import connected_components
from meterwatch.llm.storage import stored

CHUNKS, CHUNK_VALUES, SKETCH_BITS = 11, 6, 128
#: Shingles that one comparison task holds at most, unless a single document has more.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 2**63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, SKETCH_BITS, dtype=np.uint64)
_WORD_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the text's runs of `words` words.

    Words are what white space (ASCII) separates, A-Z in lower case. A shorter text is
    one run; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    n = len(found) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _WORD_FACTORS[k % 64] + hashes[k : k + n]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _WORD_FACTORS[0])


def minhashes(items: np.ndarray) -> np.ndarray:
    """For each of the hash functions the smallest value over the set, mixed to 64 random bits."""
    least = np.full(SKETCH_BITS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 512):
        block = items[at : at + 512, None] * _FACTORS + _OFFSETS
        np.minimum(least, block.min(axis=0), out=least)
    least = (least ^ (least >> np.uint64(31))) * _FACTORS[0]
    return least ^ (least >> np.uint64(33))


def _profiles(words: int):
    """Per document: size and digest of its set, sketch, and keys that near documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, digests = np.zeros(n, np.int64), [b""] * n
            hashes = np.zeros((n, SKETCH_BITS), np.uint64)
            for i, text in enumerate(batch.column(1)):
                items = shingles(text.as_py(), words)
                sizes[i] = len(items)
                digests[i] = xxhash.xxh3_128_digest(items.tobytes())
                if len(items):
                    hashes[i] = minhashes(items)
            sketch = np.packbits((hashes & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            values = (hashes[:, : CHUNKS * CHUNK_VALUES] >> np.uint64(48)).reshape(n, CHUNKS, CHUNK_VALUES)
            keys = np.empty((n, CHUNKS, CHUNK_VALUES), np.uint64)
            for left_out in range(CHUNK_VALUES):
                key = np.broadcast_to(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(left_out + 1), (n, CHUNKS))
                for k in range(CHUNK_VALUES):
                    if k != left_out:
                        key = (key ^ (key >> np.uint64(29))) * _WORD_FACTORS[k] + values[:, :, k]
                keys[:, :, left_out] = key ^ (key >> np.uint64(32))
            flat = pa.array(keys.reshape(-1).view(np.int64))
            offsets = pa.array(np.arange(0, keys.size + 1, CHUNKS * CHUNK_VALUES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(sketch[:, 0]),
                 pa.array(sketch[:, 1]), pa.ListArray.from_arrays(offsets, flat)],
                names=["id", "size", "digest", "s0", "s1", "keys"],
            )

    return run


def sketch_distance(similarity: float) -> int:
    """Differing sketch bits that two documents of at least this similarity exceed about once in a million pairs."""
    p = (1 - similarity) / 2
    return int(np.ceil(SKETCH_BITS * p + 5 * np.sqrt(SKETCH_BITS * p * (1 - p))))


def _bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=-1)


class _Bucket:
    """The documents met so far under one key.

    Only leaders are kept: documents further than `near` bits from all earlier leaders.
    A document is linked to every group of leaders within `near + far` bits. If two
    documents are within `far` bits, each lies within that distance of the other's
    leader, so both end in one cluster. Memory grows with the leaders, not the rows.
    """

    def __init__(self, far: int):
        self.near, self.far = far // 3, far
        self.ids: list[int] = []
        self.group: list[int] = []
        self.sketches = np.empty((16, 2), np.int64)

    def add(self, doc: int, sketch: np.ndarray) -> list[tuple[int, int]]:
        n = len(self.ids)
        distance = _bits(self.sketches[:n], sketch)
        close = np.flatnonzero(distance <= self.near + self.far)
        links, groups = [], {}
        for i in close.tolist():
            groups.setdefault(self.group[i], i)
        for i in groups.values():
            links.append((doc, self.ids[i]))
        target = min(groups, default=n)
        if len(groups) > 1:
            self.group = [target if g in groups else g for g in self.group]
        if not len(close) or distance[close].min() > self.near:
            if n == len(self.sketches):
                self.sketches = np.concatenate([self.sketches, np.empty_like(self.sketches)])
            self.sketches[n] = sketch
            self.ids.append(doc)
            self.group.append(target)
        return links


def _meetings(far: int):
    """Links between documents that share a key and have close sketches, from rows sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, bucket = None, _Bucket(far)
        for batch in batches:
            key = batch.column(0).to_numpy()
            doc = batch.column(1).to_numpy()
            sketch = np.stack([batch.column(2).to_numpy(), batch.column(3).to_numpy()], axis=1)
            if not len(key):
                continue
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ends = np.append(starts[1:], len(key))
            size = ends - starts
            inside = (starts > 0) & (ends < len(key))  # the others may go on in the next batch
            two = starts[inside & (size == 2)]
            two = two[_bits(sketch[two], sketch[two + 1]) <= far]
            links = set(zip(doc[two].tolist(), doc[two + 1].tolist(), strict=True))
            more = ~inside | (size > 2)
            for start, end in zip(starts[more].tolist(), ends[more].tolist(), strict=True):
                if key[start] != last_key:
                    last_key, bucket = key[start], _Bucket(far)
                for i in range(start, end):
                    links.update(bucket.add(int(doc[i]), sketch[i]))
            pairs = np.array(sorted(links), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def _postings(sets: list[np.ndarray], members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of the members' sets the members that hold it: item k's are owners[first[k]:first[k + 1]]."""
    owners = np.repeat(members, [len(sets[m]) for m in members])
    held = np.concatenate([sets[m] for m in members])
    return owners[np.argsort(held, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(held))])


def _compare(words: int, percent: int):
    """Links of one block of a cluster, by the full sets: enough to connect all that are connected.

    A document that is linked joins its group at once, and later ones are compared only
    with those that still wait. A large group of near copies so costs few comparisons each.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        members = {}
        for doc, digest, text in zip(group["id"], group["digest"], group["text"], strict=True):
            items = shingles(text, words)
            if xxhash.xxh3_128_digest(items.tobytes()) == digest:  # an id may come with other texts
                members[doc] = items
        ids, sizes = list(members), np.array([len(s) for s in members.values()])
        _, items = np.unique(np.concatenate(list(members.values())), return_inverse=True)
        sets = np.split(items, np.cumsum(sizes)[:-1])
        waiting, indexed = np.ones(len(ids), bool), 0
        linked: list[int] = []
        links = []
        while waiting.any():
            i = linked.pop() if linked else int(waiting.argmax())
            waiting[i] = False
            left = np.flatnonzero(waiting)
            if not len(left):
                break
            if not indexed or 2 * len(left) < indexed:
                (owners, first), indexed = _postings(sets, left), len(left)
            own = sets[i][sets[i] < len(first) - 1]
            lengths = first[own + 1] - first[own]
            places = np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(owners[places], minlength=len(ids))[left]
            alike = left[100 * shared >= percent * (sizes[i] + sizes[left] - shared)]
            waiting[alike] = False
            linked += alike.tolist()
            links += [(ids[i], ids[j]) for j in alike]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: id, `n_shingles` (size of its set), `component_id` and `kept`.

    Documents are linked when their sets' intersection is at least `percent` per cent of
    their union; `component_id` is the smallest id reachable over links, and `kept` marks
    the document that has it. Links are confirmed on the full sets. Ids are integers.
    Texts that are null or have no words have an empty set and are linked with nothing.
    Rows that share an id are one document with one of their texts (always the same);
    rows without an id are left out, since nothing could refer to them. Other columns of
    `df` are ignored.
    """
    docs = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    docs = docs.where("id is not null")
    far = sketch_distance(percent / 100)
    profiles = stored(
        docs.mapInArrow(_profiles(words), "id long, size long, digest binary, s0 long, s1 long, keys array<long>"),
        "profiles",
    )
    one_each = profiles.groupBy("id").agg(F.min_by(F.struct("size", "digest"), "digest").alias("of")).select("id", "of.*")
    # One document stands for all with the same set; only those are compared.
    classes = one_each.where("size > 0").groupBy("digest").agg(F.min("id").alias("class"))
    leaders = profiles.where("size > 0").join(classes, [profiles["id"] == classes["class"], profiles["digest"] == classes["digest"]], "left_semi")
    met = (
        leaders.select(F.explode("keys").alias("key"), "id", "s0", "s1")
        .repartition("key").sortWithinPartitions("key", "id")
        .mapInArrow(_meetings(far), "a long, b long").distinct()
    )
    clusters = stored(connected_components(stored(met, "meetings")), "clusters")

    members = clusters.join(leaders.select("id", "digest", "size").dropDuplicates(["id"]), "id")
    sizes = members.groupBy("component_id").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(sizes, "component_id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every two blocks of a cluster meet in one task; most clusters have one block.
    placed = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "digest", "component_id",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    links = (
        placed.join(docs, "id").groupBy("component_id", "low", "high")
        .applyInPandas(_compare(words, percent), "a long, b long")
    )
    components = connected_components(stored(links, "links"))

    classes = classes.join(components.withColumnRenamed("id", "class"), "class", "left").select(
        "digest", F.coalesce("component_id", "class").alias("component_id")
    )
    return (
        one_each.join(classes, "digest", "left")
        .select(
            F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )
