"""Extract records directly from listed files, reading large XML files in parallel splits.

A `<record>` tag in the middle of an XML file is not necessarily a record boundary: it may be inside
a comment or another record. Each task therefore parses speculatively. It starts at the first such
tag in its split, assumes the same ancestors as the file's first record, and stops at the first
record past the split. A split is valid if and only if the previous one stopped where it started.

A lightweight second pass reconciles the splits of each file in order. It numbers the records, stops
at the first error, and re-reads the rare ranges that no valid split covers. The output is therefore
identical to that of a sequential read.
"""

import math
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.scratch import materialize_to_parquet
from recordflow.sources.cutting import (
    CHUNK_BYTES,
    COMPRESSED_EXTENSIONS,
    CorruptFileError,
    XmlRecordExtractor,
    XmlPosition,
    decompress_chunks,
)
from recordflow.sources.filesystem import open_file
from recordflow.sources.formats import (
    EXTRACTED_RECORD_SCHEMA,
    RecordExtractor,
    FileFormat,
    XmlElements,
    flat_map_files,
    enumerate_records,
)

SPLIT_BYTES = 2**26

_POSITION_TYPE = pa.struct({"offset": pa.int64(), "ancestors": pa.string()})
_SPLIT_SUMMARY_TYPE = pa.struct(
    {"begin": _POSITION_TYPE, "stop": _POSITION_TYPE, "records": pa.int32()}
)
_SPLIT_OUTPUT_SCHEMA = pa.schema(
    [*EXTRACTED_RECORD_SCHEMA, ("summary", _SPLIT_SUMMARY_TYPE)]
)
_RECONCILED_SCHEMA = pa.schema(
    [*EXTRACTED_RECORD_SCHEMA, ("piece", pa.int64()), ("before", pa.int32())]
)
_MISSING_FILE_ROW = {"damage": "has vanished"}


class _SplitOverrunError(Exception):
    """Raised when a speculative parse reads far past its split, e.g. on an unclosed record."""


def extract_from_listed_files(
    files: DataFrame,
    file_format: FileFormat,
    scratch_dir: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Like `FileFormat.cut`, but for a materialized listing of `file_id`, `file_path` and `size`.

    Files are read in chunks, so there is no size limit. Each task reads about `split_bytes`. JSON
    and compressed files are not splittable. A missing file is reported as corrupt.
    """
    files = files.select("file_id", "file_path", "size")
    is_compressed = F.concat(F.lit("."), F.substring_index("file_path", ".", -1)).isin(
        *COMPRESSED_EXTENSIONS
    )
    should_split = (
        (F.col("size") > split_bytes)
        & ~is_compressed
        & isinstance(file_format, XmlElements)
    )
    splits_per_file = F.ceil(F.col("size") / split_bytes)
    unsplit_count, unsplit_bytes, total_splits = files.agg(
        F.count_if(~should_split),
        F.sum(F.when(~should_split, F.col("size"))),
        F.sum(F.when(should_split, splits_per_file)),
    ).first()

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil((unsplit_bytes or 0) / split_bytes), parallelism),
        max(unsplit_count, 1),
    )
    unsplit_files_df = files.filter(~should_split).repartition(num_partitions)
    unsplit_records_df = flat_map_files(
        unsplit_files_df,
        partial(_extract_whole_file, file_format.cutter()),
        EXTRACTED_RECORD_SCHEMA,
        ["size"],
    )
    if not total_splits:
        return unsplit_records_df
    splits_df = files.filter(should_split).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), splits_per_file - 1))
    )
    splits_df = splits_df.repartition(total_splits)
    split_records_df = _extract_in_splits(
        splits_df, file_format.row_tag, split_bytes, scratch_dir
    )
    return unsplit_records_df.union(split_records_df.select(unsplit_records_df.columns))


def _extract_in_splits(
    splits_df: DataFrame, row_tag: str, split_bytes: int, scratch_dir: str
) -> DataFrame:
    speculative_df = materialize_to_parquet(
        flat_map_files(
            splits_df,
            partial(_extract_split, row_tag, split_bytes),
            _SPLIT_OUTPUT_SCHEMA,
        ),
        scratch_dir,
    )
    summaries = F.collect_list(F.struct("piece", "summary.*", "damage")).alias("pieces")
    summaries_df = (
        speculative_df.dropna(subset="summary")
        .groupBy("file_id", "file_path")
        .agg(summaries)
    )
    reconcile = partial(_reconcile_splits, row_tag, split_bytes)
    reconciled_df = materialize_to_parquet(
        flat_map_files(summaries_df, reconcile, _RECONCILED_SCHEMA, ["pieces"]),
        scratch_dir,
    )

    valid_splits_df = reconciled_df.select("file_path", "piece", "before").dropna()
    records_df = speculative_df.dropna(subset="record_no").join(
        valid_splits_df, ["file_path", "piece"]
    )
    renumbered_df = records_df.withColumn(
        "record_no", F.col("record_no") + F.col("before")
    )
    return reconciled_df.filter(F.col("piece").isNull()).union(
        renumbered_df.select(reconciled_df.columns)
    )


def _extract_whole_file(
    cutter: RecordExtractor, listed: pa.StructScalar
) -> Iterator[dict]:
    path = listed["file_path"].as_py()
    try:
        with open_file(path) as file:
            yield from enumerate_records(lambda: cutter(decompress_chunks(file, path)))
    except FileNotFoundError:
        yield _MISSING_FILE_ROW


def _extract_split(
    row_tag: str, split_bytes: int, listed: pa.StructScalar
) -> Iterator[dict]:
    """Yield a split's records, numbered from 1, then a summary (empty without a usable start)."""
    start, end = (split_bytes * (listed["piece"].as_py() + i) for i in (0, 1))
    summary_row = {"summary": {}}
    with suppress(FileNotFoundError, _SplitOverrunError), open_file(
        listed["file_path"].as_py()
    ) as file:
        prolog, start_position = (
            _guess_split_start(row_tag, file, start, end)
            if start
            else (b"", XmlPosition())
        )
        if start_position:
            extractor = XmlRecordExtractor(row_tag, start_position, end, prolog)
            chunks = _read_chunks(
                file, start_position.offset, end + max(split_bytes, CHUNK_BYTES)
            )
            for record_count, row in enumerate(
                enumerate_records(lambda: extractor.records(chunks))
            ):
                if "damage" in row:
                    summary = {
                        "begin": start_position,
                        "stop": extractor.stop,
                        "records": record_count,
                    }
                    summary_row = row | {"summary": summary}
                else:
                    yield row
    yield summary_row


def _guess_split_start(
    row_tag: str, file: pa.NativeFile, start: int, end: int
) -> tuple[bytes, XmlPosition | None]:
    """Return the file's prolog and the position of the first candidate record in a split."""
    header = _read_xml_header(
        row_tag, _read_chunks(file, 0, max(end - start, CHUNK_BYTES))
    )
    start_tag = f"<{row_tag}".encode()
    pattern = re.compile(re.escape(start_tag) + rb"[\s/>]")
    for offset in (
        range(start, min(end, file.size()), CHUNK_BYTES) if header.stop else ()
    ):
        length = min(CHUNK_BYTES, end - offset) + len(start_tag)
        if match := pattern.search(file.read_at(length, offset)):
            return header.prolog, XmlPosition(
                offset + match.start(), header.stop.ancestors
            )
    return b"", None


def _reconcile_splits(
    row_tag: str, split_bytes: int, listed: pa.StructScalar
) -> Iterator[dict]:
    """Yield valid splits with their record offsets, any re-read records, and an end-of-file row."""
    splits_by_start = {
        XmlPosition(**summary["begin"]): summary
        for summary in listed["pieces"].as_py()
        if summary["begin"]
    }
    position = XmlPosition()
    record_count = 0
    error_message = None
    while position and not error_message:
        if split := splits_by_start.get(position):
            yield {"piece": split["piece"], "before": record_count}
            record_count = record_count + split["records"]
            error_message = split["damage"]
            position = split["stop"] and XmlPosition(**split["stop"])
            continue
        try:
            with open_file(listed["file_path"].as_py()) as file:
                prolog = (
                    _read_xml_header(row_tag, _read_chunks(file, 0)).prolog
                    if position.offset
                    else b""
                )
                end = split_bytes * (position.offset // split_bytes + 1)
                extractor = XmlRecordExtractor(row_tag, position, end, prolog)
                read_records = partial(
                    extractor.records, _read_chunks(file, position.offset)
                )
                for row in enumerate_records(read_records, record_count + 1):
                    record_count, error_message = row.get(
                        "record_no", record_count
                    ), row.get("damage")
                    if "damage" not in row:
                        yield row
                position = extractor.stop
        except FileNotFoundError:
            error_message = _MISSING_FILE_ROW["damage"]
    yield {"damage": error_message}


def _read_xml_header(row_tag: str, chunks: Iterator[bytes]) -> XmlRecordExtractor:
    """Return an extractor stopped at the file's first record, if there is one."""
    extractor = XmlRecordExtractor(row_tag, end=0)
    with suppress(CorruptFileError):
        for _ in extractor.records(chunks):
            pass
    return extractor


def _read_chunks(
    file: pa.NativeFile, start: int, limit: float = math.inf
) -> Iterator[bytes]:
    for offset in range(start, file.size(), CHUNK_BYTES):
        if offset >= limit:
            raise _SplitOverrunError
        yield file.read_at(min(CHUNK_BYTES, file.size() - offset), offset)
