"""Write pages as WARC (web archive) files, and read large files in parallel byte ranges.

A task that starts mid-file cannot tell a real record from payload bytes that look like one. Tasks
therefore first report every candidate record with its end offset. The real records are those on
the chain from the start of the file. Pointer jumping finds them, first within each range and then
across ranges, in a logarithmic number of joins.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleettally.llm.files import open_file, write_files
from fleettally.llm.frames import SLICE_SIZE, slice_batches, materialize
from fleettally.llm.warc_format import (
    BLANK_LINE,
    ArchiveRange,
    CorruptRecordError,
    format_head,
    format_record,
    payload_digest,
)
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.session import get_parallelism
from fleettally.sources.folder import Folder
from fleettally.sources.scratch import create_scratch_folder

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RANGES_PER_TASK = 16


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    target_file_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the highest id become
    response records and the rest become revisit records. A null id sorts lowest, a null ``html``
    is an empty payload, and a null ``url`` is omitted. The id is stored in ``WARC-Page-ID``.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))

    def write_records(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        for batch in batches:
            for batch_slice in slice_batches([batch], "payload"):
                for page in batch_slice.to_pylist():
                    stream.write(
                        format_record(*_build_page_record(timestamp, **page), compress)
                    )
            if stream.tell() >= target_file_bytes:
                break
        return stream.tell()

    with create_scratch_folder(pages.sparkSession, "payload-digests") as scratch_folder:
        large_pages = pages.where(length("payload") >= min_revisit_bytes)
        digests = materialize(large_pages.select("content", "page_id"), scratch_folder)
        digest_stats = digests.groupBy("content").agg(
            F.max("page_id").alias("response_id"), count("*").alias("copies")
        )
        responses = materialize(
            digest_stats.where("copies > 1").drop("copies"), scratch_folder
        )
        pages_with_response_id = (
            HotKeys.find(digests, ["content"]).join(pages, responses).drop("content")
        )
        write_files(
            pages_with_response_id,
            location,
            ".warc.gz" if compress else ".warc",
            write_records,
            scratch_folder,
        )


def read_archives(
    spark: SparkSession, location: str, range_bytes: int = 8 << 20
) -> DataFrame:
    """Read all records from a folder's ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    ``payload`` is the content after any HTTP header, and ``payload_digest`` is computed from it;
    both are null for revisits. If a corrupt record breaks a file's chain, a row with only ``path``,
    ``offset`` and ``error`` replaces the untrusted remainder. A payload that does not match its
    declared digest is also returned with an ``error``.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(location).select("path", "length").where("length > 0")
    total_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    num_partitions = max(
        get_parallelism(spark), (total_bytes or 0) // (_RANGES_PER_TASK * range_bytes)
    )
    range_starts = sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes))
    ranges = files.select("path", explode(range_starts).alias("start"))

    scratch_folder = create_scratch_folder(spark, "record-chains")
    candidates = _candidates(
        ranges.repartition(num_partitions, "path", "start"), range_bytes
    )
    max_hops = ((max_file_bytes or 1) - 1) // range_bytes
    first_offsets = _find_first_record_offsets(
        files, materialize(candidates, scratch_folder), max_hops, scratch_folder
    )

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset in _iter_row_tuples(batches):
            yield from _rows_to_batches(
                _read_records(path, offset, (offset // range_bytes + 1) * range_bytes)
            )

    return first_offsets.repartition(num_partitions, "path", "offset").mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy ``columns`` to each revisit from the response it references.

    The response's page id is added as ``refers_to``. These are all null if the response is missing.
    """
    records = materialize(
        records, create_scratch_folder(records.sparkSession, "records")
    )
    responses = (
        records.where("record_type = 'response'")
        .groupBy(col("record_id").alias("target"))
        .agg(first(struct("page_id", *columns)).alias("response"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn("target", col("refers_to_record"))
    resolved = (
        HotKeys.find(revisits, ["target"])
        .join(revisits, responses)
        .withColumns({name: col("response")[name] for name in columns})
        .withColumn("refers_to", col("response.page_id"))
        .drop("target", "response")
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _build_page_record(
    timestamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> tuple[dict, bytes]:
    digest = payload_digest(payload)
    is_revisit = response_id not in (None, page_id)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{timestamp}/{record_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": timestamp,
        "WARC-Target-URI": url and quote(url, _URI_CHARACTERS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(response_id) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return fields, format_head(b"HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _candidates(ranges: DataFrame, range_bytes: int) -> DataFrame:
    """Return each candidate record's ``offset`` and the ``exit`` where its chain leaves the range.

    Candidates whose chain breaks within the range or reaches the end of the file are dropped.
    """

    def scan_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in _iter_row_tuples(batches):
            with open_file(path) as file:
                candidates = list(
                    ArchiveRange(file, start, start + range_bytes).candidates()
                )
                file_size = file.size()
            offsets, exits = np.array(candidates, np.int64).reshape(-1, 2).T.copy()
            while (has_successor := np.isin(exits, offsets)).any():
                exits[has_successor] = exits[offsets.searchsorted(exits[has_successor])]
            columns = {
                "path": pa.repeat(path, len(candidates)),
                "offset": offsets,
                "exit": exits,
            }
            yield pa.record_batch(columns).filter(exits < file_size)

    return ranges.mapInArrow(scan_ranges, "path string, offset long, exit long").where(
        floor(col("exit") / range_bytes) > floor(col("offset") / range_bytes)
    )


def _find_first_record_offsets(
    files: DataFrame, candidates: DataFrame, max_hops: int, scratch_folder: Folder
) -> DataFrame:
    """Return ``path`` and ``offset`` of each range's first real record, up to ``max_hops`` away."""
    join_keys = ["path", "offset"]

    def select_targets(jumps: DataFrame) -> DataFrame:
        return jumps.select("path", col("exit").alias("offset"))

    reachable = files.select("path", lit(0).cast("long").alias("offset"))
    jumps = candidates.join(
        reachable.union(select_targets(candidates)).distinct(), join_keys, "semi"
    )
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps, scratch_folder)
        reachable = materialize(
            reachable.union(select_targets(jumps.join(reachable, join_keys, "semi"))),
            scratch_folder,
        )
        first_jump = jumps.toDF("path", "origin", "offset")
        jumps = first_jump.join(jumps, join_keys).select(
            "path", col("origin").alias("offset"), "exit"
        )
    return reachable


def _read_records(path: str, offset: int, end: int) -> Iterator[dict]:
    with open_file(path) as file:
        archive, end = ArchiveRange(file, offset, end), min(end, file.size())
        while offset < end:
            try:
                fields, block, next_offset = archive.record(offset)
            except CorruptRecordError as error:
                yield {"path": path, "offset": offset, "error": str(error)}
                return
            yield {"path": path, "offset": offset, **_record_to_row(fields, block)}
            offset = next_offset


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    page_id = fields.get("warc-page-id")
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": (
            int(page_id) if page_id and page_id.removeprefix("-").isdecimal() else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    if row["record_type"] != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        row["payload"] = block.partition(BLANK_LINE)[2] if is_http else block
        row["payload_digest"] = payload_digest(row["payload"])
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if (
            algorithm == "sha1"
            and len(declared_digest) == 32
            and declared_digest.upper() != row["payload_digest"]
        ):
            row["error"] = "the payload does not have its stated digest"
    return row


def _rows_to_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += len(row.get("payload", b"")) + len(row)
        if buffered_size >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
