"""Web archives (WARC): writing pages as records, and putting split records together again.

A response is stored as it was transferred, in chunks. One that is longer than a segment
continues in further records; these name the first record and carry a number, the last
one the total length. Reading groups the parts of a record by that name, orders them,
compares the length and takes the chunk framing off. Equal payloads are stored once;
later copies are revisit records that point to the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.operators.dedup import first_per_key

#: Largest content of one record, size of a transfer chunk, and records per file (so at most 128 MB).
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 64 * 1024, 8 * 1024, 2000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(body: bytes) -> bytes:
    """The body in chunked transfer framing."""
    parts = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body without its framing; a body that ends early or has a wrong size raises ValueError."""
    out, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = line + 2 + size
        if framed[at : at + 2] != b"\r\n":
            raise ValueError(f"a chunk of {size} bytes doesn't end where it should")
        out.append(framed[line + 2 : at])
        at += 2


def _record(fields: dict[str, object], content: bytes) -> bytes:
    """A record without its last line break, which the file writer adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n"


def records(page_id: object, url: str | None, payload: bytes | None, digest: str, original: object) -> Iterator[bytes]:
    """The records of one page: a response in as many segments as it needs, or a revisit of `original`."""
    name = f"<urn:page:{page_id}:{digest}>"
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()) or None, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if payload is None:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{original}:{digest}>"}, HTTP_HEAD)
        return
    content = HTTP_HEAD + chunked(payload)
    parts = [content[i : i + SEGMENT_BYTES] for i in range(0, len(content), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield _record(fields, content)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}:{k}>", "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": k,
            "WARC-Segment-Total-Length": len(content) if k == len(parts) else None,
        }, part)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[bytes] = []
        size = 0
        for page in batch.to_pylist():
            payload = None if page["html"] is None else page["html"].encode()
            digest = base64.b32encode(page["hash"]).decode()
            for record in records(page["page_id"], page["url"], payload, digest, page["original"]):
                out.append(record)
                size += len(record)
            if size > 16_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                out, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes page_id, url and html as gzipped WARC files below `path`.

    Of pages with equal html the one with the largest page_id is stored, the others
    revisit it. A null html is an empty page. Rows that repeat page_id and html are one
    page. A page without an id is stored under the name None and read back without one.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("hash", F.unhex(F.sha1("html")))
    responses = first_per_key(pages, ["hash"], [F.desc_nulls_last("page_id"), F.asc_nulls_last("url")])
    originals = responses.select("hash", F.col("page_id").alias("original"))
    revisits = (
        pages.groupBy("hash", "page_id").agg(F.min("url").alias("url")).join(originals, "hash")
        .where(~F.col("page_id").eqNullSafe(F.col("original")))
        .select("page_id", "url", F.lit(None).cast("string").alias("html"), "hash", "original")
    )
    (
        responses.withColumn("original", F.col("page_id")).union(revisits)
        .mapInArrow(_write, "value binary").select(F.col("value").cast("string"))
        .write.option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")
    )


def _parse(split: bool):
    """The records of whole archive files that are (`split`) or are not parts of a longer one.

    `name` is the record that a part belongs to.
    """
    names = ["name", "number", "total", "type", "url", "refers_to", "content"]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                data, at, rows = file.as_py(), 0, []
                if data.startswith(b"\x1f\x8b"):
                    data = gzip.decompress(data)
                while at < len(data):
                    end = data.index(b"\r\n\r\n", at)
                    lines = data[at:end].decode().split("\r\n")
                    if not lines[0].startswith("WARC/"):
                        raise ValueError(f"no record starts at byte {at}")
                    head = dict(line.split(": ", 1) for line in lines[1:])
                    at = end + 4 + int(head["Content-Length"])
                    number, total = head.get("WARC-Segment-Number"), head.get("WARC-Segment-Total-Length")
                    if split == (number is not None):
                        rows.append((
                            head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), int(number or 1), total and int(total),
                            head["WARC-Type"], head.get("WARC-Target-URI"), head.get("WARC-Refers-To"), data[end + 4 : at],
                        ))
                    at += 4
                columns = zip(*rows, strict=True) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payload and its digest from the parts of a response; null where parts are missing or damaged."""
    for batch in batches:
        payloads: list[bytes | None] = []
        for kind, parts in zip(batch.column(1), batch.column(4), strict=True):
            parts = parts.as_py()
            content, total = b"".join(p["content"] for p in parts), parts[-1]["total"]
            payload = None
            if kind.as_py() == "response" and total in (None, len(content)) and [p["number"] for p in parts] == list(range(1, len(parts) + 1)):
                head, _, body = content.partition(b"\r\n\r\n")
                try:
                    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                except ValueError:
                    payload = None
            payloads.append(payload)
        sizes = [None if p is None else len(p) for p in payloads]
        digests = [None if p is None else base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(4)), pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            names=["name", "record_type", "url", "refers_to", "payload", "payload_bytes", "payload_digest"],
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the WARC files below `path`: page_id, record_type, url, refers_to, payload, payload_bytes, payload_digest.

    Only the parts of split records are shuffled. Revisits have no payload of their own, see `resolve`. A response that lacks a part, or
    whose length or framing is wrong, keeps its row with a null payload.
    """
    page = lambda name: F.nullif(F.regexp_extract(name, "^<urn:page:(.*):[A-Z2-7]+>$", 1), F.lit("None"))
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "name string, number int, total long, type string, url string, refers_to string, content binary"
    part = F.struct("number", "total", "content")
    whole = files.mapInArrow(_parse(split=False), schema).select("name", "type", "url", "refers_to", F.array(part).alias("parts"))
    # The first part of a response carries its type; "response" is the largest of a split record's types.
    joined = files.mapInArrow(_parse(split=True), schema).groupBy("name").agg(
        F.max("type").alias("type"), F.max("url").alias("url"), F.max("refers_to").alias("refers_to"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    return whole.union(joined).mapInArrow(
        _decode, "name string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    ).select(
        page("name").alias("page_id"), "record_type", "url", page("refers_to").alias("refers_to"),
        "payload", "payload_bytes", "payload_digest", "name", F.col("refers_to").alias("original"),
    )


def resolve(records: DataFrame) -> DataFrame:
    """`records` with the size and digest of the payload that each page had, revisits included."""
    stored_pages = records.where("record_type = 'response'")
    found = stored_pages.select(F.col("name").alias("original"), F.col("payload_digest").alias("d"), F.col("payload_bytes").alias("b"))
    revisits = records.where("record_type = 'revisit'").join(found, "original", "left").withColumns({"payload_digest": F.col("d"), "payload_bytes": F.col("b")})
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    return stored_pages.select(columns).union(revisits.select(columns))
