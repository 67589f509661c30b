"""Pure Python reference implementations of logic that SQL cannot express, written for clarity over speed."""

import json
import re
import unicodedata
from datetime import UTC, date, datetime
from itertools import groupby
from xml.etree.ElementTree import Element, ParseError, XMLPullParser

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, LongType, StructType, TimestampType

from recordflow.sources.formats import FileFormat, JsonEnvelope

STOP_WORDS = "the a an of to in for on by with at from".split()


def title_key(title: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", (title or "")[:500].lower())
    unaccented = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    runs = groupby(
        re.sub(r"<\w[^>\n]*>", "", unaccented), key=lambda c: c.isalnum() or c == "_"
    )
    tokens = (word for _, run in runs if (word := "".join(run)) not in STOP_WORDS)
    return "".join(filter(str.isalpha, "".join(tokens)))


def clean_doi(text: str) -> str | None:
    prefix_pattern = r"\A(doi:|info:doi/|https?://(dx\.)?doi\.(org|example)/)"
    doi = re.sub(prefix_pattern, "", text.lower().strip(" ")).strip(" ")
    return doi if re.fullmatch(r"10\.\d{4,9}/\S+", doi, re.ASCII) else None


def parse_date_parts(parts: tuple[str | None, ...]) -> date | None:
    year, *month_day = (
        "-".join(part for part in parts if part is not None).strip(" ").split("-")
    )
    is_numeric = all(part.isascii() and part.isdigit() for part in (year, *month_day))
    if (
        not is_numeric
        or len(year) != 4
        or len(month_day) > 2
        or any(len(part) > 2 for part in month_day)
    ):
        return None
    try:
        return date(*map(int, [year, *month_day, 1, 1][:3]))
    except ValueError:
        return None


def parse_file(body: str, file_format: FileFormat) -> tuple[bool, list[dict]]:
    """Return whether the whole file parses, along with its records in the landing schema."""
    schema = file_format.landed_schema()
    if isinstance(file_format, JsonEnvelope):
        try:
            envelope = json.loads(body)
        except ValueError:
            return False, []
        items = envelope.get("items") if isinstance(envelope, dict) else None
        return True, [_from_json(item or {}, schema) for item in items or []]

    parser, records = XMLPullParser(["end"]), []
    try:
        parser.feed(body)
        for _, element in parser.read_events():
            if _local_name(element.tag) == _local_name(file_format.row_tag):
                records.append(_from_xml(element, schema))
        parser.close()
    except ParseError:
        return False, records
    return True, records


def build_landing_rows(files: list[dict], file_format: FileFormat) -> pa.Table:
    rows = [
        {"file_id": file["file_id"], **record}
        for file in sorted(files, key=lambda file: file["file_id"])
        for record in parse_file(file["body"], file_format)[1]
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(file_format.records_schema()))


def assign_record_ids(landing_rows: pa.Table, first_id: int = 0) -> pa.Table:
    """Replace `file_id` with a sequential `record_id`, assigned in delivery order."""
    record_ids = pa.array(range(first_id, first_id + len(landing_rows)), pa.int64())
    return landing_rows.drop_columns("file_id").add_column(0, "record_id", record_ids)


def _from_json(value, data_type: DataType):
    if value is not None and isinstance(data_type, StructType):
        values_by_name = {
            name.lower().replace("-", "_"): item for name, item in value.items()
        }
        return {
            field.name: _from_json(values_by_name.get(field.name), field.dataType)
            for field in data_type
        }
    if value is not None and isinstance(data_type, ArrayType):
        return [_from_json(item, data_type.elementType) for item in value]
    return _from_text(value, data_type)


def _from_xml(element: Element, data_type: DataType):
    text = (element.text or "").strip()
    if not isinstance(data_type, StructType):
        return _from_text(text, data_type)
    text_and_attributes = {"_value": text} | {
        f"_{name.lower()}": value for name, value in element.items()
    }
    record = {}
    for field in data_type:
        children = [child for child in element if _local_name(child.tag) == field.name]
        if not children:
            record[field.name] = _from_text(
                text_and_attributes.get(field.name), field.dataType
            )
        elif isinstance(field.dataType, ArrayType):
            record[field.name] = [
                _from_xml(child, field.dataType.elementType) for child in children
            ]
        else:
            record[field.name] = _from_xml(children[-1], field.dataType)
    return record


def _from_text(text: str | None, data_type: DataType):
    if text is not None and data_type == TimestampType():
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return int(text) if text is not None and data_type == LongType() else text


def _local_name(tag: str) -> str:
    return re.split("[}:]", tag)[-1].lower()
