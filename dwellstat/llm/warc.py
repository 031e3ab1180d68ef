"""Write web pages to WARC archives and read them back, whole and without repeated payloads.

Pages are stored as HTTP responses in chunked transfer framing. A payload that an earlier page has already
stored becomes a revisit record without content. A message longer than one segment is split: continuation
records name the record they continue, their number, and, in the last one, the total length.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.llm.tables import read, sent_if_small
from dwellstat.plans.workspace import run_dir

GAP = "\r\n\r\n"
MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
FILE_BYTES = 64 << 20
# No record holds more than a segment, so this also bounds the bytes of a file, which readers take whole.
RECORDS_PER_FILE = FILE_BYTES // SEGMENT_BYTES
HTTP_RESPONSE = {"Content-Type": "application/http; msgtype=response"}


def cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most `size` bytes that never split a UTF-8 character; one empty piece for no data."""
    at = 0
    while True:
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end
        if at >= len(data):
            return


def http_message(payload: bytes) -> bytes:
    """A response whose body is framed in chunks."""
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cut(payload, CHUNK_BYTES) if c)
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"


def payload_of(message: bytes) -> bytes:
    """The body of an HTTP message, with chunked framing undone."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def records_of(key, url, payload: bytes, digest: str, refers_to, date: str) -> Iterator[str]:
    """The records of one page, without the gap that ends each of them; `date` is a UTC time like 2024-05-01T12:00:00Z."""
    name = lambda: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {url} {digest}')}>"
    about = {"WARC-Target-URI": quote(str(url), safe=":/?#[]@!$&'()*+,;=%~") if url is not None else "",
             "WARC-Payload-Digest": f"sha256:{digest}", "X-Page-Key": quote(str(key)) if key is not None else ""}

    def record(kind: str, identifier: str, fields: dict, block: bytes) -> str:
        fields = {"WARC-Type": kind, "WARC-Record-ID": identifier, "WARC-Date": date, **fields, "Content-Length": len(block)}
        return "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items()) + GAP + block.decode("utf-8")

    if refers_to is not None:
        about |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Key": quote(str(refers_to))}
        yield record("revisit", name(), about | HTTP_RESPONSE, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    message = http_message(payload)
    parts = list(cut(message, SEGMENT_BYTES))
    if len(parts) == 1:
        yield record("response", name(), about | HTTP_RESPONSE, message)
        return
    for number, part in enumerate(parts, 1):
        fields = {"WARC-Segment-Number": number}
        if number == len(parts):
            fields["WARC-Segment-Total-Length"] = len(message)
        if number == 1:
            yield record("response", name(), about | HTTP_RESPONSE | fields, part)
        else:
            yield record("continuation", f"<urn:uuid:{uuid.uuid4()}>", {"WARC-Segment-Origin-ID": name(), **fields}, part)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: dt.datetime | None = None) -> None:
    """Write one record for each row of `pages` to gzip-compressed archives in `folder`, dated `date` (default: now).

    Of rows with equal payloads of at least 100 bytes, the smallest key stores it and the others refer to
    it. Missing html counts as empty.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sizes = rows.where(F.length("payload") >= MIN_REVISIT_BYTES).select("key", "digest")
    shared = sizes.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    told = rows.join(sent_if_small(shared), "digest", "left")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        for pdf in batches:
            yield pd.DataFrame({"value": [r for k, u, p, d, f in zip(pdf["key"], pdf["url"], pdf["payload"], pdf["digest"], pdf["first"])
                                          for r in records_of(k, u, p, d, f, stamp)]}, dtype=str)

    refers = F.when(F.col("first") != F.col("key"), F.col("first")).cast("string")
    (told.select(F.col("key").cast("string"), "url", "payload", "digest", refers.alias("first")).mapInPandas(write, "value string")
     .write.option("lineSep", GAP).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record of an archive, whose gzip members may be many or one."""
    if data[:2] == b"\x1f\x8b":
        plain = []
        while data:
            member = zlib.decompressobj(31)
            plain.append(member.decompress(data) + member.flush())
            data = member.unused_data
        data = b"".join(plain)
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        size = int(fields["Content-Length"])
        yield fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(key, url, record_type, refers_to, payload, payload_bytes, stored_digest, complete) for each page in the archives.

    Revisits have no payload, only its size. Segments are joined by the record they continue, in order of
    number; if one is missing or the total length is wrong, `complete` is false and the payload null.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = ("origin string, number int, total long, key string, url string, record_type string, refers_to string, "
              "stored_digest string, payload_bytes long, block binary")

    def records(segments: bool):
        def run(batches):
            for pdf in batches:
                for data in pdf["content"]:
                    out = []
                    for f, block in parse(data):
                        number = int(f.get("WARC-Segment-Number", 0))
                        if bool(number) != segments:
                            continue
                        kind, size = f["WARC-Type"], None
                        if kind == "revisit":
                            size, block = int(block.partition(b"Content-Length: ")[2].split(b"\r\n")[0]), None
                        elif not number:
                            block = payload_of(block)
                        out.append((f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), number, f.get("WARC-Segment-Total-Length"),
                                    f.get("X-Page-Key"), f.get("WARC-Target-URI"), kind, f.get("X-Refers-To-Key"),
                                    f.get("WARC-Payload-Digest", "").removeprefix("sha256:"), size, block))
                    pdf = pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])
                    yield pdf.astype({"total": "Int64", "payload_bytes": "Int64"})
        return run

    @F.pandas_udf("binary")
    def joined(parts: pd.Series, total: pd.Series) -> pd.Series:
        messages = (b"".join(p["block"] for p in some) for some in parts)
        return pd.Series([payload_of(m) if len(m) == t else None for m, t in zip(messages, total)], dtype=object)

    about = ["key", "url", "record_type", "refers_to", "stored_digest"]
    whole = files.mapInPandas(records(False), schema).select(*about, "payload_bytes", F.col("block").alias("payload"), F.lit(True).alias("complete"))
    first = F.col("number") == 1
    parts = (files.mapInPandas(records(True), schema).groupBy("origin")
             .agg(F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
                  *[F.max(F.when(first, F.col(c))).alias(c) for c in about], F.count_if(first).cast("int").alias("copies")))
    rebuilt = (parts.withColumn("payload", joined("parts", F.coalesce("total", F.lit(-1))))
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))  # equal rows have equal names
               .select(*about, F.lit(None).cast("long").alias("payload_bytes"), "payload", F.col("payload").isNotNull().alias("complete")))
    plain = lambda c: F.url_decode(F.when(F.col(c) != "", F.col(c)))
    return (whole.unionAll(rebuilt).withColumn("payload_bytes", F.coalesce("payload_bytes", F.length("payload").cast("long")))
            .withColumns({"key": plain("key"), "refers_to": plain("refers_to"), "url": F.when(F.col("url") != "", F.col("url"))}))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each page's record with its payload's size and digest."""
    pages = read(spark, folder, "pages")
    archives = run_dir(spark, "archives")
    write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    back = read_archives(spark, archives)
    digest = F.when(F.col("record_type") == "revisit", F.col("stored_digest")).otherwise(F.sha2("payload", 256))
    return back.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
                       F.col("refers_to").cast(kind).alias("refers_to"))
