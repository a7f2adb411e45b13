"""Write web pages to WARC 1.1 archives and read them back through an index.

Each record is a separate gzip member, and the writer stores its file, offset, length, URL and digest in an index.
Readers filter that index instead of scanning archives: the selected records are sorted, and nearby records are fetched
in a single byte-range read.

Each task attempt writes to a new file name, and Spark commits the index rows of only one attempt. A lost executor can
therefore leave an orphan file, but never an incorrect or duplicate record. Executors access storage through PyArrow.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volute.llm.arrays import SLICE_BYTES, slice_batches
from volute.llm.hot_keys import salted_join
from volute.llm.steps import nulls_last, materialise, text_or_empty
from volute.storage import qualify_path

_HEADERS_SCHEMA = "page_id long, url string, record_id string, record_type string, payload_digest string, refers_to string"
INDEX_SCHEMA = f"{_HEADERS_SCHEMA}, file string, offset long, length long"
RECORDS_SCHEMA = f"{_HEADERS_SCHEMA}, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to `folder/records`; return the index at `folder/index`.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest id (nulls last) is
    stored as a response and the others as revisits of it. Null HTML is treated as empty, a null URL becomes
    `about:blank`, and invalid URL characters are percent-encoded. Payloads are never split across records, and rows
    equal in all three columns produce duplicate records. Other columns are ignored. Empty input gives an empty index
    and no archive. Fails if the folder already has an index.
    """
    spark = pages.sparkSession
    records_folder = f"{qualify_path(spark, folder)}/records"
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(_DEFAULT_URL)).alias("url"),
        payload.alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    is_dedup_eligible = F.length("payload") >= least_revisit_bytes
    originals = materialise(
        pages.select(
            "content",
            F.when(is_dedup_eligible, F.struct(*nulls_last("page_id"), "url")).alias(
                "page"
            ),
        )
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_uri = f"{records_folder}/{uuid.uuid4().hex}.warc.gz"
        sink = None
        with ExitStack() as stack:
            for batch in slice_batches(batches, "payload"):
                if sink is None:
                    sink = stack.enter_context(_create(file_uri))
                    sink.write(
                        _compress_record(
                            _build_warcinfo_record(file_uri, date), gzip_level
                        )
                    )
                index_rows = []
                for page in batch.to_pylist():
                    index_row, record = _build_page_record(date, **page)
                    offset = sink.tell()
                    length = sink.write(_compress_record(record, gzip_level))
                    index_rows.append(
                        index_row
                        | {"file": file_uri, "offset": offset, "length": length}
                    )
                yield pa.RecordBatch.from_pylist(index_rows, index_schema)

    pages_with_originals = salted_join(
        pages, originals, ["content"], "copies", "left"
    ).drop("copies")
    pages_with_originals.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_byte_ranges(
    selection: DataFrame, max_gap_bytes: int = 2**16, span_bytes: int = 2**21
) -> DataFrame:
    """Coalesce selected index rows into byte ranges: `file`, `start`, `end`, and the `records` in the range.

    Records at most `max_gap_bytes` apart share a range if they start in the same aligned block of `span_bytes`.
    """
    offset_window = Window.partitionBy("file", "span").orderBy("offset")
    end = F.col("offset") + F.col("length")
    starts_new_range = (
        F.col("offset") - F.lag(end).over(offset_window) > max_gap_bytes
    ).eqNullSafe(True)
    # Index rows are tiny relative to the reads they trigger, so Spark must not coalesce partitions by size.
    num_partitions = int(
        selection.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        selection.select(
            "file",
            "offset",
            "length",
            F.floor(F.col("offset") / span_bytes).alias("span"),
        )
        .repartition(num_partitions, "file", "span")
        .withColumn("read", F.count_if(starts_new_range).over(offset_window))
        .groupBy("file", "span", "read")
        .agg(
            F.min("offset").alias("start"),
            F.max(end).alias("end"),
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .select("file", "start", "end", "records")
        .sortWithinPartitions("file", "start")
    )


def read_records(selection: DataFrame, max_gap_bytes: int = 2**16) -> DataFrame:
    """Read the records for the selected index rows. A revisit's `payload` is null; a corrupt record fails the job."""
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for member in _read_gzip_members(
            row for batch in batches for row in batch.to_pylist()
        ):
            record = zlib.decompress(member, _GZIP_WBITS)
            records.append(_parse_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return coalesce_byte_ranges(selection, max_gap_bytes).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def with_responses(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Extend the selection with the index rows of the responses that its revisits refer to."""
    referenced_ids = (
        selection.where(F.col("refers_to").isNotNull())
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    missing_ids = referenced_ids.join(selection, "record_id", "left_anti")
    return selection.unionByName(index.join(missing_ids, "record_id", "left_semi"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload` from its response in `records`, and add that page's id as `refers_to_page`.

    `payload` can be any value derived from the raw payload, in which case only that value is stored and shuffled.
    """
    records = materialise(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    targets = responses.select("record_id", "page_id", "payload").toDF(
        "refers_to", "refers_to_page", "payload"
    )
    referenced_ids = records.where(is_revisit).select("refers_to").distinct()
    targets = materialise(
        targets.join(referenced_ids, "refers_to", "left_semi").dropDuplicates(
            ["refers_to"]
        )
    )
    revisits = (
        records.where(is_revisit)
        .drop("payload", "refers_to_page")
        .join(targets, "refers_to", "left")
    )
    return responses.withColumn("refers_to_page", F.lit(None).cast("long")).unionByName(
        revisits
    )


def sha1_base32(payload: Column) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest as used in WARC headers, without the `sha1:` prefix."""
    digest = F.sha1(payload)
    digits = F.concat(
        *(
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _resolve_filesystem(file_uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(file_uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _create(file_uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(file_uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    )


def _read_gzip_members(byte_ranges: Iterator[dict]) -> Iterator[bytes]:
    with ExitStack() as stack:
        file_uri = None
        for byte_range in byte_ranges:
            if byte_range["file"] != file_uri:
                stack.close()
                file_system, path = _resolve_filesystem(file_uri := byte_range["file"])
                source = stack.enter_context(file_system.open_input_file(path))
            data = source.read_at(
                byte_range["end"] - byte_range["start"], byte_range["start"]
            )
            for record in byte_range["records"]:
                start = record["offset"] - byte_range["start"]
                yield data[start : start + record["length"]]


def _compress_record(record: bytes, gzip_level: int) -> bytes:
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(
        [
            "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode(),
            block,
            b"",
        ]
    )


def _build_warcinfo_record(file_uri: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_uri),
        "WARC-Date": date,
        "WARC-Filename": file_uri.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: volute\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    content: bytes,
    original: dict | None,
) -> tuple[dict, bytes]:
    is_revisit = original is not None and (original["page_id"], original["url"]) != (
        page_id,
        url,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], content),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=_URL_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return _headers_to_columns(headers), _record(
        headers, http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    )


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    columns = _headers_to_columns(headers)
    if columns["record_type"] == "response":
        columns["payload"] = body[: int(headers["Content-Length"])].partition(
            _BLANK_LINE
        )[2]
        if _digest(columns["payload"]) != columns["payload_digest"]:
            raise ValueError(
                f"The payload of record {columns['record_id']} doesn't match its digest."
            )
    return columns


def _headers_to_columns(headers: dict) -> dict:
    page_id = headers.get("Page-ID")
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": headers.get("WARC-Refers-To"),
    }
