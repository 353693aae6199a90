"""Convert legacy ARC web archives to WARC."""

from __future__ import annotations

import gzip
from base64 import b32decode
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BufferedReader, BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
BATCH_BYTES = 4 << 20
#: Fields behind the URL in a record's header line, by version of the format.
ARC_FIELDS = {b"1": ("ip", "date", "content_type", "length"),
              b"2": ("ip", "date", "content_type", "result", "checksum", "location", "offset", "file", "length")}
ARC_SCHEMA = "file string, offset long, url string, ip string, date string, content_type string, content binary, payload_bytes long, payload_digest string, truncated boolean"
WARC_SCHEMA = "record_id string, record_type string, url string, date string, payload_digest string, payload_bytes long, refers_to string, refers_to_date string, content binary"


def _opened(content: bytes) -> BufferedReader:
    return BufferedReader(gzip.GzipFile(fileobj=BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content))


def _next_line(stream: BufferedReader) -> bytes:
    """The next line that is not blank, without its end; empty at the end of the file."""
    while line := stream.readline():
        if line.strip():
            return line.rstrip(b"\r\n")
    return b""


def http_payload(content: bytes) -> memoryview:
    """What follows the header of an HTTP response; the whole content if it is none."""
    end = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -1
    return memoryview(content)[end + 4 if end >= 0 else 0 :]


def arc_records(content: bytes, file: str) -> Iterator[dict]:
    """Read one ARC file, plain or gzipped.

    The first record names the version, and with it the fields of all other
    header lines. The last field is the length of the content. A URL may hold
    spaces, so fields are counted from the end. A file that ends early gives
    its last record as far as it goes, marked as truncated.
    """
    stream, fields, offset = _opened(content), None, 0
    while line := _next_line(stream):
        length = int(line.rsplit(b" ", 1)[-1])
        found = stream.read(length)
        if fields is None:
            version = found.split(b" ", 1)[0]
            if not line.startswith(b"filedesc://") or version not in ARC_FIELDS:
                raise ValueError(f"{file} does not start with an ARC version block")
            fields = ARC_FIELDS[version]
            continue
        url, *values = line.rsplit(b" ", len(fields))
        header = {name: value.decode("utf-8", "replace") for name, value in zip(fields, values, strict=True)}
        payload = http_payload(found)
        offset += 1
        yield {"file": file, "offset": offset, "url": url.decode("utf-8", "replace"), "ip": header["ip"], "date": header["date"],
               "content_type": header["content_type"], "content": found, "payload_bytes": len(payload),
               "payload_digest": sha1(payload).hexdigest(), "truncated": len(found) < length}


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 digest of a header in hex, as which or in base 32 it may be given; null for other algorithms."""
    algorithm, _, digest = (value or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def warc_records(content: bytes, file: str) -> Iterator[dict]:
    """Read one WARC file, plain or gzipped, by the declared lengths."""
    stream = _opened(content)
    while line := _next_line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{file}: a record starts with {line[:40]!r}")
        header = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            header[name.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        found = stream.read(int(header["content-length"]))
        whole = header["warc-type"] != "revisit"
        payload = http_payload(found)
        size = len(payload) if whole else header.get("payload-length")
        yield {"record_id": header["warc-record-id"], "record_type": header["warc-type"], "url": header.get("warc-target-uri"), "date": header.get("warc-date"),
               "payload_digest": sha1(payload).hexdigest() if whole else _hex_digest(header.get("warc-payload-digest")), "payload_bytes": None if size is None else int(size),
               "refers_to": header.get("warc-refers-to"), "refers_to_date": header.get("warc-refers-to-date"), "content": found}


def _read(spark: SparkSession, path: str, schema: str, records: Callable[[bytes, str], Iterator[dict]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                for record in records(content.as_py(), file):
                    rows.append(record)
                    size += len(record["content"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, types)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder, but for the version blocks. Empty files have none."""
    return _read(spark, path, ARC_SCHEMA, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, with size and digest of the full payload.

    A response's are taken from its bytes, a revisit's from its header; what
    that doesn't tell is null, such as the size in files of most other tools.
    """
    return _read(spark, path, WARC_SCHEMA, warc_records).withColumns({name: F.to_timestamp(name, "yyyy-MM-dd'T'HH:mm:ssX") for name in ("date", "refers_to_date")})


def _header(**fields: Column) -> Column:
    """``Name: value`` lines; a field without a value is left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ARC records (see ``read_arc``) as gzipped WARC files into the new folder ``path``.

    Of the records with one payload of at least 1000 bytes, the latest is a
    response, and the others are revisits that refer to it and keep only
    their HTTP header. Between captures of the same second, file and place in
    it decide. Identifiers are derived from file and place, so a second run
    gives the same ones.
    """
    hex_id = F.md5(F.concat_ws(" ", "file", "offset"))
    uuid = F.regexp_replace(hex_id, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    records = records.withColumns({"id": uuid, "date": date})
    latest = (records.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.max(F.struct("date", "file", "offset", "id", "url")).alias("latest")))
    records = records.join(latest, "payload_digest", "left")
    again = F.col("latest.id") != F.col("id")
    block = F.when(again, F.expr("substring(content, 1, octet_length(content) - payload_bytes)")).otherwise(F.col("content"))
    http = F.expr("startswith(content, binary('HTTP/'))")
    of_revisit = lambda value: F.when(again, value)
    header = _header(
        WARC_Type=F.when(again, "revisit").when(http, "response").otherwise("resource"),
        WARC_Record_ID=F.col("id"), WARC_Date=F.col("date"), WARC_Target_URI=F.col("url"), WARC_IP_Address=F.col("ip"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "payload_digest"), WARC_Truncated=F.when(F.col("truncated"), "unspecified"),
        WARC_Profile=of_revisit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Refers_To=of_revisit(F.col("latest.id")), WARC_Refers_To_Target_URI=of_revisit(F.col("latest.url")),
        WARC_Refers_To_Date=of_revisit(F.col("latest.date")), Payload_Length=of_revisit(F.col("payload_bytes").cast("string")),
        Content_Type=F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        Content_Length=F.octet_length("block").cast("string"))
    text = records.withColumn("block", block).select(F.concat(header, F.col("block").cast("string")).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")
