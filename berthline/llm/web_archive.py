"""Web archives (WARC 1.1): writing pages, reading records, joining captures.

A page becomes three records: the request, the response and metadata. The
request and the metadata name the response they belong to in
``WARC-Concurrent-To``; reading joins them by it into one nested row per
capture. A payload that several pages share is written once; the others
become ``revisit`` records that refer to it.

Spark's text writer produces the archives: a record is one value, and the two
line breaks that end it are the separator. So archives can lie wherever Spark
can write.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.llm.storage import stored
from berthline.session import new_run_dir
from berthline.sources.tables import read_table

LINE = "\r\n"
#: Smaller payloads are always written in full.
REVISIT_BYTES = 1000
PAGES_PER_ARCHIVE = 20_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Columns of a record and the header fields they come from.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "date": "warc-date", "concurrent_to": "warc-concurrent-to", "refers_to": "warc-refers-to",
          "payload_digest": "warc-payload-digest", "content_type": "content-type"}
RECORD = ", ".join(f"{name} string" for name in FIELDS) + ", http_header string, payload_bytes long, payload binary"


def _record(kind: str, record_id: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """A record without its end; fields that are null are left out."""
    named = [F.concat(F.lit(f"{name}: "), value, F.lit(LINE)) for name, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1{LINE}WARC-Type: {kind}{LINE}WARC-Record-ID: "), record_id, F.lit(LINE),
                    *[F.coalesce(n, F.lit("")) for n in named],
                    F.lit(f"Content-Type: {content_type}{LINE}Content-Length: "), F.octet_length(block).cast("string"),
                    F.lit(LINE + LINE), block)


def page_records(pages: DataFrame) -> DataFrame:
    """Column ``records`` with the three records of every page."""
    known = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumns({"digest": F.sha1(F.encode("html", "UTF-8")), "size": F.octet_length("html")})
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                    F.substring(F.sha1(F.concat_ws(" ", "digest", "url").cast("binary")), 1, 16))
    known = known.withColumn("name", name)
    originals = stored(known.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size")
                       .agg(F.max(F.struct("page_id", "name")).alias("original"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "shared-payloads")
    known = known.join(originals, ["digest", "size"], "left")
    ident = lambda part, of="name": F.concat(F.lit("<"), F.col(of), F.lit(f":{part}>"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": now, "WARC-Target-URI": F.col("url")}
    beside = common | {"WARC-Concurrent-To": ident("response")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(LINE + LINE))
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/]+://([^/?#]*)([^#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/]+://([^/?#]*)([^#]*)", 2)
    request = F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)),
                       F.lit(f" HTTP/1.1{LINE}Host: "), address, F.lit(LINE + LINE))
    response = F.when(
        F.col("original.name") != F.col("name"),
        _record("revisit", ident("response"), common | digest | {
            "WARC-Refers-To": ident("response", "original.name"), "WARC-Profile": F.lit(PROFILE)},
            "application/http;msgtype=response", http)
    ).otherwise(_record("response", ident("response"), common | digest, "application/http;msgtype=response",
                        F.concat(http, "html")))
    metadata = F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(LINE))
    return known.select(F.array(
        _record("request", ident("request"), beside, "application/http;msgtype=request", request), response,
        _record("metadata", ident("metadata"), beside, "application/warc-fields", metadata)).alias("records"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of ``pages`` as compressed
    archives into the new folder ``path``.

    Of equal payloads of at least ``REVISIT_BYTES`` the one with the largest
    ``page_id`` is written in full. A null ``html`` is an empty payload, a
    null ``url`` leaves out the target. Other columns are ignored.
    """
    (page_records(pages).select(F.explode("records").alias("value"))
     .write.option("lineSep", LINE + LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * PAGES_PER_ARCHIVE).text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record. A record
    cut off at the end of the archive is left out."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            size = int(fields.get("content-length", 0))
            block = stream.read(size)
            if len(block) < size:
                return
            yield fields, block
    except EOFError:
        return


def record_reader(with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * (len(FIELDS) + 1) + [pa.int64(), pa.binary()]
        names = [*FIELDS, "http_header", "payload_bytes", "payload"]
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for files in batches:
            for content in files.column("content"):
                for fields, block in parse_archive(content.as_py()):
                    header, payload = "", block
                    if fields.get("content-type", "").startswith("application/http"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        header = head.decode("latin-1")
                    size = len(payload)
                    kind = fields.get("warc-type")
                    if kind == "revisit":
                        size = next((int(x.split(":")[1]) for x in header.split("\r\n")
                                     if x.lower().startswith("content-length:")), size)
                    elif kind == "response":
                        fields["warc-payload-digest"] = "sha1:" + hashlib.sha1(payload).hexdigest()
                    keep = with_payload or kind == "metadata"
                    rows.append([*[fields.get(f) for f in FIELDS.values()], header, size, payload if keep else None])
                    held += len(payload) if keep else 100
                    if held > 32_000_000:
                        yield batch()
                        rows, held = [], 0
        yield batch()
    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives (``.gz`` or plain) in folder ``path``.
    ``payload_digest`` of a response is computed from what was read. Without
    ``with_payload`` only metadata keeps its content."""
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(record_reader(with_payload), RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the ``response`` (or revisit) with its
    ``request`` and ``metadata``, joined by the identifier that these name in
    ``WARC-Concurrent-To``.

    A capture without request or metadata has null there; requests and
    metadata that name no known response are left out. Records that repeat an
    identifier are one record; of several requests or metadata records of a
    capture the one with the largest identifier is taken.
    """
    body = F.struct(*[c for c in records.columns])
    part = lambda kinds: records.where(F.col("record_type").isin(*kinds))
    responses = (part(["response", "revisit"]).dropDuplicates(["record_id"])
                 .select(F.col("record_id").alias("capture_id"), body.alias("response")))
    beside = lambda kind: (part([kind]).where("concurrent_to IS NOT NULL").groupBy(F.col("concurrent_to").alias("capture_id"))
                           .agg(F.max_by(body, "record_id").alias(kind)))
    return responses.join(beside("request"), "capture_id", "left").join(beside("metadata"), "capture_id", "left")


def page_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and tell per page what was
    written and which page a revisit refers to."""
    path = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    captures = assemble_captures(read_archives(spark, path, with_payload=False))
    number = lambda text, pattern: F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("long")
    return captures.select(
        number(F.col("metadata.payload").cast("string"), r"page_id: (-?\d+)").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.regexp_replace("response.payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        number(F.col("response.refers_to"), r"^<urn:page:(-?\d+):").alias("refers_to"),
        F.col("response.target_uri").alias("url"))
