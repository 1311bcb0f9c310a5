"""Web archives (WARC): writing, and reading back with segment reassembly.

A page is one HTTP response in chunked transfer framing. Large responses are
split into a first record and continuation records. The reader groups
continuations by the record they continue, orders them by segment number,
verifies the total length and decodes the chunks. Pages whose payload equals
that of a later page are revisits, which only refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.common import bound_batches

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("type string, record_id string, refers_to string, url string, payload_digest string, "
           "origin string, segment int, total_length bigint, block binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 8_192) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%s\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError if it is cut short or malformed."""
    parts, at = [], 0
    while True:
        line_end = framed.find(b"\r\n", at)
        if line_end < 0:
            raise ValueError("chunk size missing")
        size = int(framed[at:line_end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        start = line_end + 2
        if framed[start + size:start + size + 2] != b"\r\n":
            raise ValueError("chunk cut short")
        parts.append(framed[start:start + size])
        at = start + size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str, segment_bytes: int):
    """The records of one page, without the blank lines between records."""
    fields = {"WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        yield _record({"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
                      | fields, head.encode())
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(pieces) == 1:
        yield _record({"WARC-Type": "response"} | fields, block)
        return
    yield _record({"WARC-Type": "response", "WARC-Segment-Number": 1} | fields, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{number}>", "WARC-Date": date,
                       "WARC-Segment-Origin-ID": f"<urn:page:{name}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", revisit_bytes: int = 0, segment_bytes: int = 65_536,
                   records_per_file: int = 5_000) -> None:
    """Write every page to compressed archives in a new ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that with
    the largest id is stored and the others revisit it. Records are named
    ``<urn:page:ID-HASH>`` by the page's id (``none`` if null) and a hash of its address
    and content, so pages without an id, or of one id, stay apart. A null page
    is empty. A null address is left out. Repeated rows give repeated records, which the
    reader takes as one. An empty table gives archives without records.
    """
    bound_batches(pages.sparkSession)
    html, url = F.coalesce(F.col(html_column), F.lit("")), F.col(url_column)
    content = F.sha1(F.concat(F.coalesce(url, F.lit("")), F.lit("\n"), html))
    name = F.concat_ws("-", F.coalesce(F.col(id_column).cast("string"), F.lit("none")), F.substring(content, 1, 20))
    rows = pages.select(name.alias("name"), F.col(id_column).alias("id"), url.alias("url"), html.cast("binary").alias("payload"))
    keys = rows.select("name", "id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")).distinct()
    stored = keys.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max(F.struct("id", "name"))["name"].alias("refers_to"))
    refers = keys.join(stored, "digest").filter("name <> refers_to").select("name", "refers_to")
    rows = rows.join(refers, "name", "left").select("name", "url", "payload", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("name", "url", "payload", "refers_to")), strict=True):
                name, url, payload, refers_to = (v.as_py() for v in row)
                records = list(page_records(name, url, payload, refers_to, date, segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # records end with two line ends, which is how the text writer ends its rows
    (rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(content: bytes):
    """The records of one archive file, compressed or not, as tuples of the columns of RECORDS."""
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = file.read(int(fields.get("content-length", 0)))
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield (fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-refers-to"),
               fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
               fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
               int(number) if number else None, int(total) if total else None, block)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, columns as in RECORDS."""
    bound_batches(spark)
    files = spark.read.format("binaryFile").load(folder).filter(F.col("length") > 0).select("content")
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches):
        schema = pa.schema([pa.field(n, t) for n, t in zip(names, [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()], strict=True)])
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in parse_records(content.as_py()):
                    held.append(record)
                    size += len(record[-1])
                    if size > 4 << 20 or len(held) >= 2_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    return files.mapInArrow(run, RECORDS)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived response or revisit in ``folder``.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_digest``, ``payload_bytes``, ``payload`` (null for revisits) and
    ``problem``: null, or why the payload could not be restored (segments
    missing, total length wrong, framing broken, digest wrong). Payload and
    size are null then.
    """
    parts = read_records(spark, folder).filter(F.col("type").isin("response", "revisit", "continuation"))
    first = F.col("type") != "continuation"
    whole = parts.groupBy("origin").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "refers_to", "url", "payload_digest")],
        F.max("total_length").alias("total_length"), F.max("segment").alias("last"),
        F.sort_array(F.collect_set(F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block"))).alias("parts"))
    rows = whole.select("origin", "type", "refers_to", "url", "payload_digest", "total_length", "last",
                        F.col("parts.segment").alias("segments"), F.col("parts.block").alias("blocks"))

    def restore(kind, digest, total, last, segments, blocks):
        if kind is None or segments != list(range(1, len(segments) + 1)) or (last and total is None):
            return None, None, "segments missing"
        block = b"".join(blocks)
        if total is not None and total != len(block):
            return None, None, "total length wrong"
        head, _, body = block.partition(b"\r\n\r\n")
        fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
        if kind == "revisit":
            return int(fields.get(b"content-length", 0)), None, None
        try:
            payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
        except ValueError:
            return None, None, "framing broken"
        if digest and digest != f"sha1:{payload_digest(payload)}":
            return None, None, "digest wrong"
        return len(payload), payload, None

    def run(batches):
        for batch in batches:
            restored = [restore(*(v.as_py() for v in row)) for row in zip(
                *(batch.column(c) for c in ("type", "payload_digest", "total_length", "last", "segments", "blocks")), strict=True)]
            size, payload, problem = zip(*restored, strict=True) if restored else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("origin", "type", "refers_to", "url", "payload_digest")),
                 pa.array(size, pa.int64()), pa.array(payload, pa.binary()), pa.array(problem, pa.string())],
                ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload", "problem"])

    return rows.mapInArrow(run, "record_id string, record_type string, refers_to string, url string, "
                                "payload_digest string, payload_bytes bigint, payload binary, problem string")
