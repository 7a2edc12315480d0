"""Convert ARC archives to WARC 1.1 with payload deduplication, and read WARC files.

Conversion reads the archives twice and never shuffles a payload. The first pass builds an index of
all records, which Spark groups by payload digest to decide which records become revisits. The second
pass streams each ARC file into one WARC file, using that file's list of revisits.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    regexp_replace,
    sha1,
    struct,
    when,
)

from touchline.llm.arc import (
    FILEDESC_SCHEME,
    ArcRecord,
    CorruptSegment,
    read_arc_records,
    open_archive,
    read_block,
)
from touchline.operators.batches import flat_map
from touchline.operators.skew import skew_aware_join
from touchline.session import save_step, scratch_steps
from touchline.sources.filesystem import escape_glob
from touchline.sources.sinks import quarantine, write_table
from touchline.sources.task_files import (
    create_file,
    repartition_by_file,
    prepare_folder,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS

_INDEX_SCHEMA = (
    "arc_path string, offset bigint, version int, record_id string, record_type string, target_uri string, "
    "date string, http_head string, payload_bytes bigint, payload_sha1 string, problem string"
)
_CONVERSION_SCHEMA = "path string, arc_path string, n_records bigint, n_revisits bigint"
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "declared_sha1 string, warc_head string, http_head string, payload binary, intact boolean"
)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Return the ``path`` of every file under ``folder`` whose name matches ``pattern``, searching recursively."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(escape_glob(folder)).select("path")


def index_arc(files: DataFrame) -> DataFrame:
    """Return one row of WARC metadata, without the payload, per record of the ARC files listed in ``path``.

    A corrupt segment produces one row with only its location and the ``problem``.
    """
    return flat_map(
        repartition_by_file(files.select("path").dropna().distinct()),
        _index_file,
        _INDEX_SCHEMA,
    )


def convert_arc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Convert the ARC files listed in ``path``. Returns the list of WARC files, also written to ``<folder>/index``.

    Among HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    ``precedence`` (an expression over ``index_arc``; by default the earliest) stays a response, and the
    others become revisit records. The highest record id breaks ties. Ids depend only on a record's file,
    offset and content, so task retries and reruns are idempotent.

    Corrupt segments are listed in ``<folder>/quarantine/arc_damage``. Empty payloads are treated like any other.
    Null paths, duplicate paths and other columns are ignored, and empty input gives empty output.
    """
    folder = prepare_folder(files.sparkSession, folder)
    if precedence is None:
        precedence = -regexp_replace("date", r"\D", "").cast("bigint")
    with scratch_steps(files.sparkSession) as materialise:
        index = materialise(index_arc(files))
        quarantine(
            index.select("arc_path", "offset", "problem").dropna(), folder, "arc_damage"
        )
        large_responses = index.filter(
            (col("record_type") == "response")
            & (col("payload_bytes") >= min_revisit_bytes)
        )
        original = F.max(
            struct(precedence.alias("precedence"), "record_id", "target_uri", "date")
        ).alias("original")
        with_originals = skew_aware_join(
            large_responses,
            large_responses.groupBy("payload_sha1").agg(original),
            ["payload_sha1"],
        )
        revisit = struct(
            "offset", "original.record_id", "original.target_uri", "original.date"
        )
        revisits = with_originals.filter(
            col("record_id") != col("original.record_id")
        ).groupBy("arc_path")
        files_to_convert = (
            index.filter(col("problem").isNull()).select("arc_path").distinct()
        )
        files_to_convert = materialise(
            files_to_convert.join(
                revisits.agg(collect_list(revisit).alias("revisits")),
                "arc_path",
                "left",
            )
        )
        converted = flat_map(
            repartition_by_file(files_to_convert),
            partial(_convert_file, folder, compression_level),
            _CONVERSION_SCHEMA,
        )
        return write_table(converted, f"{folder}/index")


def read_warc(files: DataFrame) -> DataFrame:
    """Return one row per record of the WARC files listed in ``path``. A malformed file fails the job, reporting its path.

    ``payload`` is the block without its ``http_head``, and is empty for revisits. ``declared_sha1`` is the payload
    digest from the header, in hexadecimal. ``intact`` indicates whether the block matches its SHA-1 digest.
    """
    return flat_map(
        repartition_by_file(files.select("path").dropna().distinct()),
        _read_file,
        _RECORD_SCHEMA,
    )


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (empty if absent) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def _labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_to_hex(digest: str) -> str | None:
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _build_record_identity(path: str, record: ArcRecord) -> dict[str, str]:
    """Derive the WARC record id, type, target URI and date for an ARC record."""
    if record.url.startswith(FILEDESC_SCHEME):
        record_type = "warcinfo"
    else:
        record_type = "response" if record.block.startswith(b"HTTP/") else "resource"
    record_key = f"{path}#{record.offset}:{zlib.crc32(record.block)}"
    return {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "record_type": record_type,
        "target_uri": quote(record.url, safe=string.punctuation),
        "date": f"{record.archived_at.isoformat()}Z",
    }


def _index_file(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record in read_arc_records(stream):
            if isinstance(record, CorruptSegment):
                yield {"arc_path": path, **record._asdict()}
                continue
            http_head, payload = _split_http(record.block)
            yield _build_record_identity(path, record) | {
                "arc_path": path,
                "offset": record.offset,
                "version": record.version,
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_sha1": hashlib.sha1(payload).hexdigest(),
            }


def _convert_file(
    folder: str, level: int, arc_path: str, revisits: Iterable[dict] | None
) -> Iterator[dict]:
    originals = {revisit["offset"]: revisit for revisit in revisits or ()}
    stem = re.sub(r"(\.arc)?(\.gz)?\Z", "", posixpath.basename(arc_path))
    # Append a hash of the path, since files in different folders may share a name.
    file_name = f"{stem}-{hashlib.sha1(arc_path.encode()).hexdigest()[:16]}.warc.gz"
    n_records = 0
    with open_archive(arc_path) as stream, create_file(f"{folder}/{file_name}") as warc:
        for record in read_arc_records(stream):
            if isinstance(record, ArcRecord):
                serialised = _serialise_warc_record(
                    record,
                    _build_record_identity(arc_path, record),
                    originals.get(record.offset),
                    file_name,
                )
                warc.write(zlib.compress(serialised, level, _GZIP_WINDOW))
                n_records += 1
    yield {
        "path": f"{folder}/{file_name}",
        "arc_path": arc_path,
        "n_records": n_records,
        "n_revisits": len(originals),
    }


def _serialise_warc_record(
    record: ArcRecord, identity: dict[str, str], original: dict | None, file_name: str
) -> bytes:
    http_head, payload = _split_http(record.block)
    block = http_head if original else record.block
    fields = {
        "WARC-Type": "revisit" if original else identity["record_type"],
        "WARC-Record-ID": identity["record_id"],
        "WARC-Date": identity["date"],
    }
    if identity["record_type"] == "warcinfo":
        fields["WARC-Filename"] = file_name
    else:
        fields["WARC-Target-URI"] = identity["target_uri"]
        fields["WARC-IP-Address"] = record.ip_address
        fields["WARC-Payload-Digest"] = _labelled_digest(payload)
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["target_uri"]
        fields["WARC-Refers-To-Date"] = original["date"]
    content_type = quote(record.content_type, safe=string.punctuation + " ")
    if "/" not in content_type:
        content_type = "application/octet-stream"
    fields["WARC-Block-Digest"] = _labelled_digest(block)
    fields["Content-Type"] = HTTP_RESPONSE if http_head else content_type
    fields["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _parse_warc_records(
    stream: BinaryIO,
) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Yield each record's header text, its fields keyed by lower-case name, and its block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError("a record does not start with its version")
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines).decode(errors="replace")
        field_parts = (
            field.partition(":")
            for field in re.sub(r"\n[ \t]+", " ", header).split("\n")
        )
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := read_block(stream, length)) < length:
            raise ValueError("a record lacks its length or is cut short")
        yield header, fields, block


def _read_file(path: str) -> Iterator[dict]:
    try:
        with open_archive(path) as stream:
            for header, fields, block in _parse_warc_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_head, payload = _split_http(block) if is_http else (b"", block)
                block_sha1 = _digest_to_hex(fields.get("warc-block-digest", ""))
                yield {
                    "path": path,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "target_uri": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "refers_to": fields.get("warc-refers-to"),
                    "declared_sha1": _digest_to_hex(
                        fields.get("warc-payload-digest", "")
                    ),
                    "warc_head": header,
                    "http_head": http_head.decode("latin-1"),
                    "payload": payload,
                    "intact": block_sha1
                    and block_sha1 == hashlib.sha1(block).hexdigest(),
                }
    except (ValueError, EOFError, zlib.error) as error:
        raise ValueError(f"Cannot read {path}: {error}") from error


def resolve_revisits(records: DataFrame, name: Column) -> DataFrame:
    """Return the ``name``, ``record_type``, and full payload size and SHA-1 of each capture from ``read_warc``.

    A revisit takes ``payload_bytes`` and ``payload_digest`` from its original record, whose name is in ``refers_to``.
    All three are null if that record is missing. Payloads are never shuffled, and empty input gives empty output.
    """
    captures = save_step(
        records.filter(col("record_type") != "warcinfo").select(
            name.alias("name"),
            "record_type",
            coalesce("refers_to", "record_id").alias("holder"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    originals = (
        captures.filter(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("name", "holder_name")
    )
    resolved = skew_aware_join(
        captures.select("name", "record_type", "holder"), originals, ["holder"], "left"
    )
    refers_to = when(is_revisit, col("holder_name")).alias("refers_to")
    return resolved.select(
        "name", "payload_bytes", "payload_digest", "record_type", refers_to
    )
