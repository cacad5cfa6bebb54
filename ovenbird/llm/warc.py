"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

Conversion streams the archives twice so that payloads are never shuffled. The first pass lists captures and their
digests, and an aggregation selects the original capture for each payload. The second pass rewrites each file using
only the revisit rows for that file.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct

from ovenbird.llm.archive_formats import (
    VERSION_BLOCK_PREFIX,
    ArcRecord,
    parse_arc_records,
    digest,
    split_http,
    serialize_warc_record,
    parse_warc_records,
)
from ovenbird.llm.batches import SLICE_SIZE
from ovenbird.llm.gzip_members import GZIP_WBITS, read_segments
from ovenbird.llm.task_files import list_files, create_output_dir, publish_file
from ovenbird.operators.joins import skew_safe_join, union_by_name
from ovenbird.operators.walks import map_batches
from ovenbird.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_CAPTURE_SCHEMA = (
    "name string, offset long, record_id string, url string, date string, http_head string, "
    "payload_bytes long, payload_digest string"
)

# Maps ``read_warc`` output columns to WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "ip": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
    "payload_digest": "warc-payload-digest",
}


def list_captures(spark: SparkSession, arc_folder: str) -> DataFrame:
    """List the complete HTTP responses in the ``*.arc`` and ``*.arc.gz`` files under a folder, without payloads."""
    return map_batches(
        _list_arc_files(spark, arc_folder),
        lambda batches: _to_column_batches(_extract_captures(batches)),
        _CAPTURE_SCHEMA,
    )


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
    compression_level: int = 4,
) -> DataFrame:
    """Convert each ARC file to a ``.warc.gz`` in a new folder and return one row of counts per file.

    HTTP responses become ``response`` records and other captures become ``resource`` records. Version blocks, corrupt
    gzip members and other unparsed bytes become ``metadata`` records.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps its payload
    and the rest become ``revisit`` records that refer to it. Duplicates are ordered by ``precedence``, an expression
    over the columns of :func:`list_captures`, then by file and offset. Incomplete records are marked as truncated and
    never deduplicated. Record IDs are derived from the input, so reruns produce byte-identical output.
    """
    warc_folder = create_output_dir(spark, warc_folder)
    capture_struct = struct(
        array(precedence), "name", "offset", "record_id", "url", "date"
    ).alias("own")
    eligible_captures = list_captures(spark, arc_folder).filter(
        col("payload_bytes") >= min_revisit_bytes
    )
    captures = materialize(eligible_captures.select("payload_digest", capture_struct))
    digest_groups = captures.groupBy("payload_digest").agg(
        F.min("own").alias("original"), count("*").alias("copies")
    )
    revisits = (
        skew_safe_join(
            captures, digest_groups.filter("copies > 1"), "payload_digest", "inner"
        )
        .filter("own.record_id <> original.record_id")
        .select(
            "own.name",
            "own.offset",
            "original.record_id",
            "original.url",
            "original.date",
        )
    )
    archives = _list_arc_files(spark, arc_folder)
    partitioned_rows = union_by_name(archives, revisits).repartition(
        max(archives.count(), 1), "name"
    )
    sorted_rows = partitioned_rows.sortWithinPartitions("name", "offset")
    convert = partial(_convert_files, warc_folder, compression_level)
    return materialize(
        map_batches(
            sorted_rows,
            convert,
            "name string, records long, revisits long, stray_bytes long",
        )
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under a folder, returning one row per record.

    Each row contains the file ``name``, the main header fields, and the block split into ``http_head`` and
    ``payload``. ``intact`` is true if the block has the declared length and all declared SHA-1 digests match. Corrupt
    gzip members and other unparsed bytes are returned as rows with null header fields and ``intact`` set to false.
    """
    header_schema = ", ".join(f"{column} string" for column in _FIELD_COLUMNS)
    schema = f"name string, {header_schema}, http_head string, payload binary, intact boolean"
    archives = list_files(spark, folder, "*.{warc,warc.gz}")
    return map_batches(
        archives, lambda batches: _to_column_batches(_read_warc_rows(batches)), schema
    )


def _list_arc_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder, "*.{arc,arc.gz}")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_column_batches(sized_rows: Iterable[tuple[int, tuple]]) -> Iterator[list]:
    """Group ``(size, row)`` pairs into batches of bounded size, yielding each batch as a list of columns."""
    rows, batch_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        batch_bytes += size + 512
        if batch_bytes >= SLICE_SIZE:
            yield list(map(list, zip(*rows)))
            rows, batch_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows)))


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _extract_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    for archive in _iter_rows(batches):
        for record in parse_arc_records(read_segments(archive["path"])):
            fields, http_head, payload = _map_arc_record_to_warc(
                archive["name"], record
            )
            if fields["WARC-Type"] == "response" and not record.truncated:
                metadata = (
                    archive["name"],
                    record.offset,
                    fields["WARC-Record-ID"],
                    record.url,
                    record.date,
                )
                yield len(http_head), (
                    *metadata,
                    http_head.decode("latin-1"),
                    len(payload),
                    fields["WARC-Payload-Digest"],
                )


def _map_arc_record_to_warc(
    archive_name: str, record: ArcRecord
) -> tuple[dict, bytes, bytes]:
    """Return the WARC header fields, HTTP head and payload for an ARC record."""
    is_capture = record.url is not None and not record.url.startswith(
        VERSION_BLOCK_PREFIX
    )
    http_head, payload = (
        split_http(record.content) if is_capture else (b"", record.content)
    )
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": (
            "response" if http_head else "resource" if is_capture else "metadata"
        ),
        "WARC-Record-ID": _make_record_id(
            archive_name, record.offset, record.url, record.date, payload_digest
        ),
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": payload_digest if is_capture else None,
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE if http_head else record.content_type
        ),
    }
    return fields, http_head, payload


def _build_warcinfo(archive_name: str, date: str) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(archive_name, date),
        "WARC-Date": date,
        "WARC-Filename": quote(f"{archive_name}.warc.gz"),
        "Content-Type": "application/warc-fields",
    }
    return (
        fields,
        f"format: WARC File Format 1.1\r\ndescription: converted from {quote(archive_name)}\r\n".encode(),
    )


def _convert_archive_records(
    archive: dict, revisits: Iterator[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and block of each WARC record for an archive. ``revisits`` must be sorted by offset."""
    revisit = next(revisits, None)
    for index, record in enumerate(parse_arc_records(read_segments(archive["path"]))):
        if index == 0:
            yield _build_warcinfo(archive["name"], record.date)
        fields, http_head, _ = _map_arc_record_to_warc(archive["name"], record)
        if revisit is None or revisit["offset"] != record.offset:
            yield fields, record.content
            continue
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": revisit["record_id"],
            "WARC-Refers-To-Target-URI": revisit["url"],
            "WARC-Refers-To-Date": revisit["date"],
            "WARC-Truncated": "length",
        }
        yield fields | revisit_fields, http_head
        revisit = next(revisits, None)


def _convert_files(
    folder: str, compression_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for archive_name, rows in groupby(_iter_rows(batches), itemgetter("name")):
        record_count = revisit_count = unparsed_bytes = 0
        with publish_file(f"{folder}/{archive_name}.warc.gz") as stream:
            for fields, block in _convert_archive_records(next(rows), rows):
                stream.write(
                    zlib.compress(
                        serialize_warc_record(fields, block),
                        compression_level,
                        GZIP_WBITS,
                    )
                )
                record_count += 1
                revisit_count += fields["WARC-Type"] == "revisit"
                unparsed_bytes += len(block) * (
                    fields["WARC-Type"] == "metadata" and not fields["WARC-Target-URI"]
                )
        yield [f"{archive_name}.warc.gz"], [record_count], [revisit_count], [
            unparsed_bytes
        ]


def _read_warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    for archive in _iter_rows(batches):
        for fields, block in parse_warc_records(read_segments(archive["path"])):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            header_values = map(fields.get, _FIELD_COLUMNS.values())
            is_intact = _is_record_intact(fields, block, payload)
            yield len(block), (
                archive["name"],
                *header_values,
                http_head.decode("latin-1"),
                payload,
                is_intact,
            )


def _is_record_intact(fields: dict[str, str], block: bytes, payload: bytes) -> bool:
    def passes_digest_check(field: str, data: bytes) -> bool:
        return not fields.get(field, "").startswith("sha1:") or fields[field] == digest(
            data
        )

    return (
        fields.get("content-length") == str(len(block))
        and passes_digest_check("warc-block-digest", block)
        and (
            fields.get("warc-type") == "revisit"
            or passes_digest_check("warc-payload-digest", payload)
        )
    )
