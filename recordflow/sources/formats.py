"""File formats that extract records from source files and parse them into typed nested rows.

Extraction is strict and parsing is permissive: a corrupt file never yields a partial record, and a
value of the wrong type becomes null without affecting the rest of its record.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from recordflow.functions.arrays import evaluate_once
from recordflow.functions.dates import iso_instant
from recordflow.sources import schemas
from recordflow.sources.cutting import (
    CorruptFileError,
    Record,
    cut_json,
    cut_xml,
    decompress_chunks,
)

# Lineage columns kept for each record: its 1-based position in the file and its original text.
RAW_RECORD_COLUMNS = ("record_no", "raw_record")
BATCH_BYTES, _ROW_BYTES = 2**22, 2**8

RecordExtractor = Callable[[Iterable[bytes]], Iterator[Record]]

EXTRACTED_RECORD_SCHEMA = pa.schema(
    {"record_no": "int32", "raw_record": "str", "standalone": "str", "damage": "str"}
)


@dataclass(frozen=True)
class FileFormat(ABC):
    """Base class for file formats. `declared` is the record schema as a DDL string."""

    declared: str

    @property
    @abstractmethod
    def extension(self) -> str:
        """The file extension for this format."""

    @abstractmethod
    def cutter(self) -> RecordExtractor:
        """Return a function that extracts records from a file's chunks. It runs on executors."""

    @abstractmethod
    def parse(self, record: Column) -> Column:
        """Parse a record's text into a struct matching `landed_schema`."""

    def declared_schema(self) -> StructType:
        return StructType.fromDDL(self.declared)

    def landed_schema(self) -> StructType:
        """Return the schema with normalized names: lowercase, `_` for `-`, no namespace prefix."""
        return _transform_type(self.declared_schema(), name=_normalize_field_name)

    def records_schema(self) -> StructType:
        """Return the output schema of `records`."""
        return StructType([StructField("file_id", LongType()), *self.landed_schema()])

    def records(self, files_df: DataFrame) -> DataFrame:
        """Parse each file's `body` into one row per record, with `file_id`. Supports streaming."""
        return self.parsed(self.cut(files_df).where(is_record())).select(
            self.records_schema().names
        )

    def cut(self, files_df: DataFrame) -> DataFrame:
        """Extract one row per record, replacing `body` with `record_no` and `raw_record`.

        Each file also gets a trailing end-of-file row whose `damage` holds the read error, if any.
        Compression is inferred from the extension of `file_path`, if that column is present.
        """
        binary_df = files_df.withColumn("body", F.col("body").cast("binary"))
        return flat_map_files(
            binary_df,
            partial(_extract_from_body, self.cutter()),
            EXTRACTED_RECORD_SCHEMA,
            consumed=["body"],
        )

    def parsed(self, extracted_df: DataFrame) -> DataFrame:
        """Add the parsed record fields to the output of `cut`."""
        # Wrap the parse in a generator so Spark does not repeat it for each filter on its fields.
        fields = F.inline_outer(
            F.array(self.parse(F.coalesce("standalone", "raw_record")))
        )
        return extracted_df.select("*", fields).drop("standalone")


def is_record() -> Column:
    """Return a predicate that excludes the end-of-file rows emitted by `FileFormat.cut`."""
    return F.col("record_no").isNotNull()


@dataclass(frozen=True)
class JsonEnvelope(FileFormat):
    """A JSON object with its records in the `items` array. An invalid file yields no records."""

    items: str = "items"
    extension = "json"

    def cutter(self) -> RecordExtractor:
        return partial(cut_json, self.items)

    def parse(self, record: Column) -> Column:
        return F.from_json(record, self.declared, {"timeZone": "UTC"}).cast(
            self.landed_schema()
        )


@dataclass(frozen=True)
class XmlElements(FileFormat):
    """XML with one record per `row_tag` element. Records ending before the first error are kept."""

    row_tag: str
    extension = "xml"

    def cutter(self) -> RecordExtractor:
        return partial(cut_xml, self.row_tag)

    def parse(self, record: Column) -> Column:
        # Spark stops parsing an XML record at the first malformed number or timestamp, so read
        # all values as strings and cast them afterwards.
        string_schema = _transform_type(
            self.declared_schema(), leaf=lambda _: StringType()
        )
        parsed = F.from_xml(record, string_schema).cast(
            _transform_type(string_schema, name=_normalize_field_name)
        )
        return evaluate_once(parsed, self._convert)

    def _convert(self, record: Column) -> Column:
        for path, data_type in _iter_leaf_fields(self.landed_schema()):
            if data_type != StringType():
                raw_value = record
                for name in path:
                    raw_value = raw_value[name]
                value = (
                    iso_instant(raw_value)
                    if data_type.typeName() == "timestamp"
                    else raw_value.try_cast(data_type)
                )
                record = record.withField(".".join(path), value)
        return record


REGISTRY_FORMAT = JsonEnvelope(schemas.REGISTRY_RECORD_SCHEMA)
BIOMED_FORMAT = XmlElements(schemas.BIOMED_RECORD_SCHEMA, row_tag="PubmedArticle")
REPOSITORY_FORMAT = XmlElements(schemas.REPOSITORY_RECORD_SCHEMA, row_tag="ns0:record")
DIRECTORY_FORMAT = XmlElements(schemas.DIRECTORY_RECORD_SCHEMA, row_tag="record")


def flat_map_files(
    files_df: DataFrame,
    extract_rows: Callable[[pa.StructScalar], Iterator[dict]],
    added_schema: pa.Schema,
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each file with `extract_rows`, prepending the input columns not in `consumed`.

    Rows are emitted in size-bounded Arrow batches, regardless of file size.
    """

    def build_batch(
        batch: pa.RecordBatch, file_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.drop_columns(list(consumed)).take(file_indices)
        columns = [
            *passthrough.columns,
            *pa.RecordBatch.from_pylist(rows, added_schema).columns,
        ]
        return pa.record_batch(columns, pa.schema([*passthrough.schema, *added_schema]))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, rows, buffered_bytes = [], [], 0
            for file_index, file in enumerate(batch.to_struct_array()):
                for row in extract_rows(file):
                    file_indices.append(file_index)
                    rows.append(row)
                    buffered_bytes += len(row.get("raw_record", "")) + _ROW_BYTES
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch(batch, file_indices, rows)
                        file_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, file_indices, rows)

    schema = StructType(
        [*files_df.drop(*consumed).schema, *from_arrow_schema(added_schema)]
    )
    return files_df.mapInArrow(process_batches, schema)


def enumerate_records(
    read_records: Callable[[], Iterator[Record]], start: int = 1
) -> Iterator[dict]:
    """Yield a numbered row per record, then a final row with the read error, if any, in `damage`."""
    error_message = None
    try:
        for record_no, (raw, standalone) in enumerate(read_records(), start):
            yield {"record_no": record_no, "raw_record": raw, "standalone": standalone}
    except CorruptFileError as error:
        error_message = str(error)
    yield {"damage": error_message}


def _extract_from_body(
    cutter: RecordExtractor, file: pa.StructScalar
) -> Iterator[dict]:
    content = file["body"].as_buffer() if file["body"].is_valid else b""
    path = file["file_path"].as_py() if "file_path" in file else ""
    return enumerate_records(lambda: cutter(decompress_chunks(content, path)))


def _normalize_field_name(name: str) -> str:
    return name.rpartition(":")[2].lower().replace("-", "_")


def _transform_type(
    data_type: DataType,
    name: Callable[[str], str] = str,
    leaf: Callable[[DataType], DataType] = lambda x: x,
) -> DataType:
    """Recursively apply `name` to each field name and `leaf` to each leaf type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    name(field.name), _transform_type(field.dataType, name, leaf)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_transform_type(data_type.elementType, name, leaf))
    return leaf(data_type)


def _iter_leaf_fields(
    schema: StructType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple, DataType]]:
    """Yield the path and type of each leaf field, skipping arrays."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
        elif not isinstance(field.dataType, ArrayType):
            yield (*path, field.name), field.dataType
