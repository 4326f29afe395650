"""WARC archives of web pages: writing them, and reading them back from their segments.

A page becomes an HTTP response with chunked transfer framing.  Responses longer than one
segment are written as a first record and continuation records that name it as their origin.
Pages with an equal payload are written as revisits of one response.  Spark's text writer
stores the archives, so they can lie in any file system that Spark reaches.

Reading takes the records by their stated lengths, gathers the segments of those that have
several in order of their numbers, checks their total length and takes the transfer framing off.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
RECORDS_PER_FILE = 4_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, the form of digests in archives."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _slices(data: Column, size: int, make) -> Column:
    """``make(slice, number)`` for every slice of binary ``data``, as an array; one at least."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(data) / size).cast("int"))
    return F.transform(F.sequence(F.lit(1), count), lambda i: make(F.substring(data, (i - 1) * size + 1, F.lit(size)), i))


def _framed(payload: Column) -> Column:
    """``payload`` in chunked transfer framing."""
    chunk = lambda part, _: F.concat(F.hex(F.octet_length(part)), F.lit(CRLF), part.cast("string"), F.lit(CRLF))
    return F.concat(F.when(F.octet_length(payload) > 0, F.array_join(_slices(payload, CHUNK_BYTES, chunk), "")).otherwise(""), F.lit(f"0{CRLF}{CRLF}"))


def _field(name: str, value: Column) -> Column:
    """A header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write one response or revisit per row of ``pages`` as gzipped archives below ``path``.

    The payload is the page's text in UTF-8, empty for null.  Of pages with equal payloads of
    at least ``revisit_bytes`` the one with the smallest id is the response and the others
    revisit it; rows that repeat that id are responses too, and rows without an id revisit
    unless no equal page has one.
    """
    # Equal payloads are found on ids and digests alone.
    source = pages.select(F.col(id_column).alias("_id"), F.col(url_column).alias("_url"), F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("_payload"))
    source = source.withColumns({"_digest": base32_sha1(F.col("_payload")), "_size": F.octet_length("_payload")})
    first = source.groupBy("_digest", "_size").agg(F.min("_id").alias("_first"))
    revisit = (F.col("_size") >= revisit_bytes) & ~F.col("_id").eqNullSafe(F.col("_first"))
    record = source.join(first, ["_digest", "_size"]).withColumns({"_revisit": revisit, "_record": F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))})
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        F.when(F.col("_revisit"), F.concat(_field("Content-Length", F.col("_size")), F.lit(CRLF))).otherwise(
            F.concat(F.lit(f"Transfer-Encoding: chunked{CRLF}{CRLF}"), _framed(F.col("_payload")))
        ),
    )
    block = record.select("_id", "_url", "_digest", "_first", "_revisit", "_record", http.cast("binary").alias("_block"))
    segment = lambda part, i: F.struct(i.alias("number"), part.alias("bytes"))
    segments = block.withColumns({"_total": F.octet_length("_block"), "_segment": F.explode(_slices(F.col("_block"), segment_bytes, segment))})
    number, many = F.col("_segment.number"), F.col("_total") > segment_bytes
    head = number == 1
    lines = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(~head, "continuation").when(F.col("_revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(head, F.col("_record")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("_url", r"\s", "%20")),
        _field("WARC-Page-ID", F.col("_id")),
        _field("WARC-Payload-Digest", F.when(head, F.concat(F.lit("sha1:"), F.col("_digest")))),
        _field("WARC-Profile", F.when(F.col("_revisit"), REVISIT_PROFILE)),
        _field("WARC-Refers-To-Page", F.when(F.col("_revisit"), F.col("_first"))),
        _field("WARC-Segment-Number", F.when(many, number)),
        _field("WARC-Segment-Origin-ID", F.when(~head, F.col("_record"))),
        _field("WARC-Segment-Total-Length", F.when(many & (number * segment_bytes >= F.col("_total")), F.col("_total"))),
        F.lit("Content-Type: application/http;msgtype=response" + CRLF),
        _field("Content-Length", F.octet_length("_segment.bytes")),
        F.lit(CRLF),
        F.col("_segment.bytes").cast("string"),
    )
    # Two line ends close a record, so they can be the writer's line separator.
    writer = segments.select(lines.alias("value")).write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


RECORD = "record_id string, origin_id string, segment int, total_length long, record_type string, url string, page_id string, refers_to string, payload_digest string, block binary"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive in the columns of ``RECORD``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = {}
        for line in data[at:end].split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            head[name.strip().lower()] = value.strip().decode()
        size = int(head[b"content-length"])
        block = data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4
        get = lambda name: head.get(b"warc-" + name)
        record = get(b"record-id")
        kind, total = get(b"type"), get(b"segment-total-length")
        yield (
            record, get(b"segment-origin-id") or record, int(get(b"segment-number") or 1), int(total) if total else None if get(b"segment-number") else size,
            None if kind == "continuation" else kind, get(b"target-uri"), get(b"page-id"), get(b"refers-to-page"), (get(b"payload-digest") or "").removeprefix("sha1:") or None, block,
        )


def http_payload(block: bytes) -> tuple[bytes | None, int | None]:
    """Payload of an HTTP response without transfer framing, and its stated or true length.

    The payload is null where the framing is damaged.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip().lower() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding") != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size == 0:
            payload = b"".join(parts)
            return payload, len(payload)
        at = end + 2 + size + 2
        if size < 0 or body[at - 2 : at] != b"\r\n":
            return None, None
        parts.append(body[end + 2 : at - 2])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the archives below ``path``, one row each.

    ``payload`` is the page as it was sent, null for a revisit, and ``payload_bytes`` and
    ``payload_digest`` describe the full payload for both.  ``complete`` is false, and the
    payload null, where segments are missing, their total length differs or the framing is
    damaged.
    """
    names = [c.strip().split(" ")[0] for c in RECORD.split(",")]
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 5, pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns = [*zip(*parse_records(gzip.decompress(content.as_py())))]
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    @F.arrow_udf("payload binary, payload_bytes long")
    def unwrap(blocks: pa.Array) -> pa.Array:
        found = [http_payload(b"".join(b)) if b is not None else (None, None) for b in blocks.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([p for p, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int64())], names=["payload", "payload_bytes"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(parse, RECORD)
    # A record in one segment is whole as it lies in its archive; only the others have to meet.
    segment = F.struct("segment", "block")
    is_whole = (F.col("segment") == 1) & (F.col("total_length") == F.octet_length("block")) & F.col("record_type").isNotNull()
    is_whole = F.coalesce(is_whole, F.lit(False))
    gathered = records.where(~is_whole).groupBy("origin_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        *[F.max(c).alias(c) for c in names[3:9]],
    )
    whole = records.where(is_whole).select("origin_id", F.array(segment).alias("segments"), *names[3:9]).unionByName(gathered)
    length = F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["block"]))
    in_order = F.col("segments")[F.size("segments") - 1]["segment"] == F.size("segments")
    whole = whole.withColumn("sound", F.coalesce((length == F.col("total_length")) & in_order & F.col("record_type").isNotNull(), F.lit(False)))
    http = whole.withColumn("http", unwrap.asNondeterministic()(F.when(F.col("sound"), F.col("segments.block"))))
    is_response = F.col("record_type") == "response"
    return http.select(
        F.col("origin_id").alias("record_id"),
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.when(is_response, F.col("http.payload")).alias("payload"),
        F.col("http.payload_bytes").alias("payload_bytes"),
        F.when(is_response, base32_sha1(F.col("http.payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        (F.col("sound") & F.col("http.payload").isNotNull()).alias("complete"),
    )
