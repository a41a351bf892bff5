"""Writing web pages to WARC archives and reading them back.

Each page becomes an HTTP response in a WARC record.  A page whose payload an
earlier page already has is written as a `revisit` record without payload.  A
response longer than `SEGMENT` is split: a first segment and `continuation`
records that name it as their origin.  The payload is sent in chunks, as HTTP
allows, and a chunk always ends inside the text `WARC/1.1`.  That line thus
only occurs where a record begins, so Spark can read archives in parallel from
any place in a file.

Reading groups the segments of a record by their origin, orders them by number,
checks the total length and decodes the chunks.  Cases: a null page is written
as an empty one; line breaks in an address are escaped; a record with missing or
damaged segments comes back with a null payload.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.bitset import bit_set, may_hold
from airq.llm.lineage import cut

VERSION = "WARC/1.1\r\n"
SEGMENT = 64 * 1024
CHUNK = 16 * 1024
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: forty bits at a time become eight digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _pieces(data: bytes, size: int) -> Iterator[bytes]:
    """`data` in pieces of about `size` bytes that don't split a character."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


def _chunked(payload: bytes) -> bytes:
    parts = payload.split(b"WARC/1.1")
    parts = [b"RC/1.1" * (i > 0) + part + b"WA" * (i < len(parts) - 1) for i, part in enumerate(parts)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for part in parts for c in _pieces(part, CHUNK)) + b"0\r\n\r\n"


def _record(fields: dict, block: bytes) -> str:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{VERSION}{head}Content-Length: {len(block)}\r\n\r\n{block.decode()}"


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            name = f"<urn:uuid:{uuid.uuid4()}>"
            address = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A").replace("WARC/1.1", "WARC%2F1.1")
            fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Target-URI": address or None, "Page-ID": page["page_id"], "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http;msgtype=response"}
            if page["revisits"]:
                profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                out.append(_record(fields | {"WARC-Type": "revisit", "WARC-Profile": profile}, HTTP.encode()))
                continue
            block = HTTP.encode() + _chunked((page["html"] or "").encode())
            segments = list(_pieces(block, SEGMENT))
            if len(segments) == 1:
                out.append(_record(fields, block))
                continue
            out.append(_record(fields | {"WARC-Segment-Number": 1}, segments[0]))
            for number, segment in enumerate(segments[1:], 2):
                more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
                out.append(_record(more | {"WARC-Segment-Total-Length": len(block) if number == len(segments) else None}, segment))
        yield pa.RecordBatch.from_pydict({"value": pa.array(out, pa.string())})


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html) as WARC files under `path`.

    Of pages with equal payloads of at least `least_bytes`, that with the lowest
    page_id (null last) is a response and the others revisit it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "html", payload_digest(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    hashed = F.xxhash64("digest")
    counts = cut(digested.where(F.col("bytes") >= least_bytes).groupBy(hashed.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    bits = bit_set(counts, min(max(counts.count().bit_length() + 4, 12), 28))
    # Most payloads occur once and are written from where they are read; only those that may repeat are moved.
    repeats = _in_set(bits)(hashed) & (F.col("bytes") >= least_bytes)
    once = digested.where(~repeats).select("page_id", "url", "html", "digest", F.lit(False).alias("revisits"))
    again = digested.where(repeats)
    place = F.struct(F.col("page_id").isNull().alias("missing"), "page_id", "url")
    first = again.groupBy("digest").agg(F.min(place).alias("first"), F.max("html").alias("html"))
    responses = first.select("first.page_id", "first.url", "html", "digest", F.lit(False).alias("revisits"))
    # Equal rows are counted, so that exactly one of all is the response.
    copies = again.groupBy("digest", "page_id", "url").agg(F.count(F.lit(1)).cast("int").alias("n"), F.min(place).alias("own"))
    left = F.col("n") - F.col("own").eqNullSafe(F.col("first")).cast("int")
    others = copies.join(first.select("digest", "first"), "digest").where(left > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), left)))
    revisits = others.select("page_id", "url", F.lit(None).cast("string").alias("html"), "digest", F.lit(True).alias("revisits"))
    once.unionByName(responses).unionByName(revisits).mapInArrow(_records, "value string").write.option("lineSep", "\r\n\r\n").text(path)


def _in_set(bits: np.ndarray):
    @F.arrow_udf(T.BooleanType())
    def found(hashes: pa.Array) -> pa.Array:
        return pa.array(may_hold(bits, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return found


def _unchunked(body: bytes) -> bytes | None:
    """The payload in a chunked HTTP body; None if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
        if line < 0 or len(out[-1]) != size or body[at - 2 : at] != b"\r\n":
            return None


@F.arrow_udf(T.BinaryType())
def http_payload(blocks: pa.Array) -> pa.Array:
    """The payload of each HTTP response, with chunked framing decoded; null for a broken one."""
    out = []
    for block in blocks:
        head, found, body = (block.as_py() or b"").partition(b"\r\n\r\n")
        chunked = b"transfer-encoding: chunked" in head.lower()
        out.append((_unchunked(body) if chunked else body) if found else None)
    return pa.array(out, pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the WARC files under `path`: page_id, url, record_type, digest and payload.

    A revisit has no payload of its own; `digest` names the response that has it.
    """
    text = spark.read.option("lineSep", VERSION).text(path).where("value <> ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))
    raw = text.select(head.alias("head"), F.col("value").cast("binary").alias("raw"))
    records = raw.select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("id"), field("WARC-Segment-Origin-ID").alias("origin"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(0)).alias("number"), field("WARC-Segment-Total-Length").cast("long").alias("total"),
        field("Page-ID").cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"), F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"),
        F.expr("substring(raw, octet_length(head) + 5, cast(regexp_extract(head, '(?im)^Content-Length: *([0-9]+)', 1) as int))").alias("block"),
    )
    columns = ["page_id", "url", "record_type", "digest"]
    segments = records.where("number > 0").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in columns),
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    joined = segments.withColumn("block", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part.block)))
    joined = joined.withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")))
    single = records.where("number = 0").select(*columns, "block")
    everything = single.unionByName(joined.where("record_type is not null").select(*columns, "block"))
    return everything.withColumn("payload", F.when(F.col("record_type") == "response", http_payload("block"))).drop("block")
