"""Small input tables sampled from low-cardinality pools to force nulls, ties and key collisions.

All data is synthetic, including the deliberately malformed files.
"""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from recordflow.plans.works import FEEDS
from recordflow.sources.formats import DIRECTORY_FORMAT, FileFormat, JsonEnvelope
from recordflow.sources.schemas import HARVEST_RESULT_SCHEMA

NULL_FRACTION = 0.07

ARCHIVE_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp, body string"
SNAPSHOTS_SCHEMA = """
    id string, snapshot_date date, names array<struct<value string, types array<string>>>,
    locations array<struct<geonames_id bigint, geonames_details struct<
        country_code string, country_name string, name string, lat double, lng double>>>,
    admin struct<created struct<date string>, last_modified struct<date string>>,
    types array<string>, relationships array<struct<type string, label string, id string>>,
    links array<struct<type string, value string>>, established int,
    external_ids array<struct<type string, preferred string, ids array<string>>>
"""
PAGES_SCHEMA = """
    doi string, final_url string, status int, elapsed_ms int, headers map<string, string>,
    html string, failure string
"""
REVIEWS_SCHEMA = """
    review_id bigint, biomed_record_id bigint, registry_record_id bigint, same_work boolean,
    held_out boolean
"""

PLAIN_DOIS = [f"10.1000/w{number}" for number in range(70)]
DOIS = [
    *PLAIN_DOIS,
    *(doi.upper() for doi in PLAIN_DOIS[::3]),
    " 10.1000/w1",
    "10.1/x",
    "",
    "junk",
]
PREFIXED_DOIS = [
    prefix + doi
    for prefix in (
        "doi:",
        "DOI: ",
        "https://doi.org/",
        "HTTPS://DOI.EXAMPLE/",
        "http://dx.doi.org/",
        "",
    )
    for doi in DOIS[::4]
]
TITLES = [
    *(
        f"Long enough title about {letter * 4} and its kind"
        for letter in "bcdefghjklmn"
    ),
    *(f"LONG enough títle: about {letter * 4}, and its kind." for letter in "bcd"),
    "The <i>twenty</i> letters exactl",
    "The <i>twenty</i> letters exactly",
    "한국어 제목이 있는 논문입니다",
    "x" * 499 + "yz",
    "Editorial",
    "2024",
    "",
]
TIMESTAMPS = [
    datetime(2024, 6, 1, tzinfo=UTC)
    + timedelta(days=days, minutes=minutes, microseconds=micros)
    for days in (-152, -1, 0, 9)
    for minutes in (0, 2, 30, 60, 91)
    for micros in (0, 1)
]
ORGANISATIONS = [f"https://orgs.example/{number}" for number in range(14)]
INSTITUTION_NAMES = [
    "Alpha Institute",
    " alpha institute",
    "Beta College",
    "Gämma Lab",
    "Delta",
    "Zeta",
    "",
]
AFFILIATIONS = [
    f"{first}{sep} {second}"
    for first in INSTITUTION_NAMES
    for second in INSTITUTION_NAMES[:4]
    for sep in ",;"
]
ISSNS = [*(f"0000-00{number}x" for number in range(10, 99)), "0000-0010X ", " ", ""]
URLS = [
    "https://A.example/1",
    "https://a.example:80",
    "http://b.example?x://c",
    "b.example",
    "x://",
]

# Order matters: a field uses the first pool whose key is a suffix of its dotted path.
POOLS_BY_FIELD = {
    "pmid._value": list(range(1, 70)),
    "articleid._value": [*DOIS, *map(str, range(1, 40)), " 7 ", "07", "9" * 20],
    "_idtype": ["doi", "doi", "pubmed", "pmc", "pii", "DOI"],
    "_majortopicyn": ["Y", "N"],
    "header.identifier": [
        f"{prefix}:{n}" for prefix in ("oai:Host", "b", "OAI:c") for n in range(15)
    ],
    "dc.identifier": PREFIXED_DOIS,
    "dc.date": ["2020", "2020-05", "2020-05-06", "2020-13-45", " 2020", "0000", "junk"],
    "last_modified.date": ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"],
    "relationships.type": ["parent", "child", "related", "Parent"],
    "names.value": INSTITUTION_NAMES + [f"Unit {number}" for number in range(9)],
    "names.types": ["label", "alias", "Label"],
    "affiliation.name": AFFILIATIONS,
    "affiliation": AFFILIATIONS,
    "funder.doi": ["10.9/F", " 10.9/f", " "],
    "reference.doi": [
        *DOIS,
        *PREFIXED_DOIS[::9],
        "10.1000/unknown",
        "doi:10.1000/UNKNOWN",
    ],
    "doi": DOIS,
    "articletitle": [*TITLES, *(f"{title}s" for title in TITLES[:4])],
    "title": TITLES,
    "year": ["2020", "2021", "2021", " 2022", "20"],
    "month": ["5", "05", "02", "12", "Jan"],
    "day": ["1", "01", "30", "7 "],
    "issn": ISSNS,
    "issn._value": ISSNS,
    "issnlinking": ISSNS,
    "orcid": [
        "0-1x",
        "https://people.example/0-1X",
        " 0-2 ",
        "0-3",
        "https://people.example/",
    ],
    "given": ["Ann", "A.", "Abe", ""],
    "family": ["Roe", "Röe", "Poe", ""],
    "_url": URLS,
    "url": [*PREFIXED_DOIS, *(f"https://doi.example/{doi}" for doi in DOIS)],
    ".code": [200, 200, 200, 403, 429, 500],
    "status": [200, 404],
    "elapsed": [0.0, -0.0, 0.25, 1.5, 70.0, float("nan")],
    "elapsed_ms": [1, 1234, 60_000, 60_001],
    "html": ["<p>Solve the CAPTCHA</p>", "<p>A paper</p>", ""],
    "failure": [None] * 8 + ["reset", ""],
    "headers": ["text/html", "12", "12\n", "-1", "١٢", "9" * 19, " "],
    ".id": [*ORGANISATIONS, "https://orgs.example/unknown"],
}
POOLS_BY_TYPE = {
    "string": ["a", "A", "b & <c>", ""],
    "timestamp": TIMESTAMPS,
    "date": [date(2024, 1, 1)],
    "boolean": [True, False, False],
    "integer": [1, 2],
    "long": [1, 2],
    "double": [0.5, -1.0],
}
HEADER_NAMES = [
    "content-type",
    "Content-Type",
    "content-length",
    "retry-after",
    "doi",
    "x.y`z",
    "",
]


def build_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    rng = Random(seed)
    tables = {"directory_files": _generate_archive(rng, DIRECTORY_FORMAT)}
    for feed, num_records in zip(FEEDS, (260, 170, 110)):
        schema = StructType.fromDDL("record_id bigint, landed_at timestamp")
        schema = StructType([*schema, *feed.files.landed_schema()])
        ids = rng.sample(range(-20, 400), num_records)
        overrides = [
            {"record_id": record_id, "landed_at": rng.choice(TIMESTAMPS)}
            for record_id in ids
        ]
        tables[feed.table("records")] = _table(rng, schema, overrides)
        tables[feed.table("files")] = _generate_archive(rng, feed.files)

    results = _table(rng, StructType.fromDDL(HARVEST_RESULT_SCHEMA), [{}] * 80)
    tables["harvest_results"] = pa.concat_tables([results, results.slice(0, 25)])
    pages = [{"doi": doi} for doi in rng.sample(PLAIN_DOIS, 60)]
    tables["publisher_pages"] = _table(rng, StructType.fromDDL(PAGES_SCHEMA), pages)
    tables["organisation_snapshots"] = _generate_snapshots(rng)
    reviews = [
        {"review_id": review_id, "held_out": review_id % 4 == 0}
        | {
            f"{source}_record_id": rng.randrange(60)
            for source in ("biomed", "registry")
        }
        for review_id in range(60)
    ]
    tables["match_reviews"] = _table(rng, StructType.fromDDL(REVIEWS_SCHEMA), reviews)
    return tables


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rng: Random, schema: StructType, overrides: list[dict]) -> pa.Table:
    rows = [_random_value(rng, schema) | values for values in overrides]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _random_value(rng: Random, data_type: DataType, path: str = ""):
    if path and rng.random() < NULL_FRACTION:
        return None
    if isinstance(data_type, StructType):
        local_names = {
            field.name: field.name.rpartition(":")[2].lower() for field in data_type
        }
        return {
            f.name: _random_value(rng, f.dataType, f"{path}.{local_names[f.name]}")
            for f in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _random_value(rng, data_type.elementType, path)
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))
        ]
    if isinstance(data_type, MapType):
        names = rng.sample(HEADER_NAMES, rng.randrange(5))
        return [(name, _random_value(rng, data_type.valueType, path)) for name in names]
    pools = (pool for suffix, pool in POOLS_BY_FIELD.items() if path.endswith(suffix))
    return rng.choice(next(pools, None) or POOLS_BY_TYPE[data_type.typeName()])


def _generate_snapshots(rng: Random) -> pa.Table:
    """Generate four snapshots with added, removed, unchanged and updated organisations.

    Only some updates have a last-modified date in the month of their snapshot.
    """
    schema = StructType.fromDDL(SNAPSHOTS_SCHEMA)
    latest_by_id = {}
    rows = []
    for month in range(4, 8):
        for org_id in rng.sample(ORGANISATIONS, 12):
            if org_id not in latest_by_id or rng.random() < 0.4:
                latest_by_id[org_id] = _random_value(rng, schema)
                if rng.random() < 0.4:
                    latest_by_id[org_id]["admin"] = {
                        "last_modified": {"date": f"2024-0{month}-01"}
                    }
            row = latest_by_id[org_id] | {
                "id": org_id,
                "snapshot_date": date(2024, month, 2),
            }
            rows += [row] * rng.choice([1, 1, 2])
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _generate_archive(rng: Random, file_format: FileFormat) -> pa.Table:
    bodies = [_file(rng, file_format, rng.randrange(4, 14)) for _ in range(8)]
    midpoint = len(bodies[1]) // 2
    bodies += [
        bodies[0],
        bodies[1][:midpoint],
        bodies[1][:midpoint] + '"<&\x01' + bodies[1][midpoint:],
        bodies[2] + "trailing junk",
        _file(rng, file_format, 0),
        "service unavailable",
        "[]",
        "",
        "",
    ]
    rows = [
        {
            "file_id": file_id,
            "file_name": "same",
            "arrived_at": rng.choice(TIMESTAMPS),
            "body": body,
        }
        for file_id, body in zip(rng.sample(range(-3, 120), len(bodies)), bodies)
    ]
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(ARCHIVE_SCHEMA))
    )


def _file(rng: Random, file_format: FileFormat, num_records: int) -> str:
    schema = file_format.declared_schema()
    records = [
        _random_value(rng, schema) | {"undeclared": {"deep": ["x"]}}
        for _ in range(num_records)
    ]
    if isinstance(file_format, JsonEnvelope):
        sparse_records = [
            {k: v for k, v in record.items() if rng.random() > 0.05}
            for record in records
        ]
        items = sparse_records + [None] * (num_records % 2)
        return json.dumps(
            {"status": "ok", "items": items}, indent=1, default=datetime.isoformat
        )
    namespaces = " ".join(
        f'xmlns:{name}="urn:{name}"' for name in ("ns0", "ns1", "dc", "oai_dc")
    )
    return f"<all {namespaces}><some>\n{_to_xml(file_format.row_tag, records)}</some></all>\n"


def _to_xml(tag: str, value) -> str:
    """Serialize a value as XML, omitting null and blank values."""
    if isinstance(value, list):
        return "".join(_to_xml(tag, item) for item in value)
    fields = value if isinstance(value, dict) else {"_VALUE": value}
    attributes, content = "", ""
    for name, item in fields.items():
        if not name.startswith("_"):
            content += _to_xml(name, item)
        elif name != "_VALUE":
            attributes += f" {name[1:]}={quoteattr(item)}" if item else ""
        elif isinstance(item, datetime):
            content += item.isoformat().removesuffix("T00:00:00+00:00")
        elif item is not None:
            content += f" {escape(str(item))}\n"
    return f"<{tag}{attributes}>{content}</{tag}>" if content.strip() else ""
