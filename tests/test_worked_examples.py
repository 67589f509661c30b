"""Test ties, nulls and boundary values in record linkage and log queries.

Records are synthetic and expected results are calculated by hand.
"""

from datetime import UTC, date, datetime
from hashlib import md5

from tests.test_reports import MINUTE, NEW_YEAR, TICK, work

# Title keys at the minimum length for matching (21 letters) and just below it (20).
LONG, SHORT = "x" * 21, "y" * 20


def article(
    pmid,
    doi=None,
    title=None,
    year=None,
    authors=None,
    issn=None,
    revised=None,
    **extra_fields,
):
    journal = {"issn": {"_value": issn}, "journalissue": {"pubdate": {"year": year}}}
    metadata = {
        "articletitle": title,
        "journal": journal,
        "authorlist": {"author": authors},
    }
    citation = {
        "pmid": {"_value": pmid},
        "daterevised": {"year": revised},
        "article": metadata,
    }
    article_ids = {"articleidlist": {"articleid": [{"_idtype": "doi", "_value": doi}]}}
    return {"medlinecitation": citation, "pubmeddata": article_ids, **extra_fields}


def copy(identifier, doi=None, title=None, creator=None):
    dublin_core = {
        "identifier": [doi and f"doi:{doi}"],
        "title": [title],
        "creator": creator,
    }
    return {"header": {"identifier": identifier}, "metadata": {"dc": dublin_core}}


def make_organisation(name, country=None, parents=(), alias=None):
    return {
        "id": name,
        "snapshot_date": date(2024, 1, 1),
        "names": [
            {"value": name.upper(), "types": ["label"]},
            {"value": alias, "types": []},
        ],
        "locations": [{"geonames_details": {"country_code": country}}],
        "relationships": [{"type": "parent", "id": parent} for parent in parents],
    }


def by(*organisation_ids):
    return [{"affiliation": [{"id": [{"id": org_id}]}]} for org_id in organisation_ids]


def test_match_cascade_and_downstream_reports(given):
    registry = [work("A", title=[LONG]), work("a"), work("b", title=[LONG])]
    registry += [work("c", title=[SHORT])]
    registry += [
        work("d"),
        work("d", indexed={"date_time": NEW_YEAR}),
        work("d"),
        work(None),
    ]
    biomed = [
        article(1, "A", year="2020"),
        article(2, "a"),
        article(3, None, LONG, "2020"),
    ]
    biomed += [article(4, None, SHORT), article(5, "unknown", LONG)]
    repository = [copy("r", "D")]
    expect = given(
        registry_records=registry, biomed_records=biomed, repository_records=repository
    )
    expect(
        "match_cascade",
        *((pmid, doi, "doi_match") for pmid in (1, 2) for doi in "Aa"),
        (3, "b", "title_match"),
        *((pmid, None, "single_source") for pmid in (4, 5)),
        *((None, doi, "single_source") for doi in "cd"),
    )
    expect(
        "merge_quality_report",
        (2020, "pubmed", "doi_match", 1, 1, 0, 0, 6.0, 0.5),
        (2020, "pubmed", "title_match", 1, 1, 0, 0, 6.0, 0.5),
        (None, "pubmed", "single_source", 2, 1, 0, 0, 4.0, 0.5),
        (None, "crossref", "single_source", 2, 2, 0, 0, 2.5, 0.5),
    )
    expect(
        "record_lineage",
        ("registry", 0, "published", 0, ["a"]),
        ("registry", 1, "outranked", 1, ["a"]),
        ("registry", 2, "published", 2, ["b"]),
        ("registry", 3, "published", 3, ["c"]),
        ("registry", 4, "superseded", 5, ["d"]),
        ("registry", 5, "published", 5, ["d"]),
        ("registry", 6, "repeat", 5, ["d"]),
        ("registry", 7, "no_key", None, []),
        ("biomed", 0, "published", 0, ["a"]),
        ("biomed", 1, "outranked", 1, ["a"]),
        ("biomed", 2, "published", 2, ["b"]),
        ("biomed", 3, "published", 3, ["pmid:4"]),
        ("biomed", 4, "published", 4, ["unknown"]),
    )
    cluster_members = (
        "biomed:1 biomed:2 biomed:3 biomed:5 registry:A registry:a registry:b".split()
    )
    expect(
        "work_clusters",
        *((member, "biomed:1", 7, 3) for member in cluster_members),
        ("biomed:4", "biomed:4", 1, 0),
        ("registry:c", "registry:c", 1, 1),
        *((member, "registry:d", 2, 1) for member in ("registry:d", "repository:r")),
    )


def test_doi_colliding_with_pmid_key_is_a_separate_work(given):
    june = datetime(2024, 6, 1, tzinfo=UTC)
    expect = given(
        registry_records=[work("pmid:7", landed_at=june)],
        biomed_records=[article(7, landed_at=june - TICK)],
    )
    expect(
        "merged_works_changes", ("pmid:7", "inserted", None, "single_source", None, 2)
    )


def test_review_sample_excludes_highest_hash(given):
    dois = sorted(map(str, range(201)), key=lambda doi: md5(doi.encode()).hexdigest())
    given(
        registry_records=list(map(work, [*dois, "A"])),
        biomed_records=[article(1, "a", "T")],
    )(
        "match_review_sample",
        ("a", "doi_match", 1, "T", 1, 1.0),
        *((doi, "single_source", None, None, 201, 1.005) for doi in dois[:200]),
    )


def test_authors_are_conformed_and_aligned(given):
    def make_biomed_author(given_name, family_name, *affiliations):
        affiliation_info = [
            {"affiliation": affiliation} for affiliation in affiliations
        ]
        return {
            "forename": given_name,
            "lastname": family_name,
            "affiliationinfo": affiliation_info,
        }

    def make_conformed_author(given_name, family_name, *affiliations):
        full_name = " ".join(filter(None, [given_name, family_name]))
        fields = {
            "given": given_name,
            "family": family_name,
            "name": full_name,
            "orcid": None,
        }
        return fields | {"affiliations": list(affiliations)}

    biomed_authors = [("Ann", "Röe", "x"), ("Abe", "Roe"), (None, "Poe")]
    biomed_authors += [("Kim", "Doe"), ("J", "Li"), (None, None)]
    registry_names = [("A.", "Roe"), ("ANN", "Roe"), ("Cy", "Poe")]
    registry_names += [("Max", "Doe"), ("Jo", "Li"), ("Ji", "Li")]
    affiliations = [{"name": "y"}, {"name": None}, {"name": "x"}]
    registry_authors = [
        {
            "given": given_name,
            "family": family_name,
            "orcid": f"0-{position}",
            "affiliation": affiliations,
        }
        for position, (given_name, family_name) in enumerate(
            [*registry_names, (None, "?")], start=1
        )
    ]
    expect = given(
        registry_records=[work("A", author=registry_authors)],
        biomed_records=[
            article(
                1,
                "A",
                authors=[make_biomed_author(*author) for author in biomed_authors],
            ),
            article(2, "a"),
        ],
    )
    expect(
        "author_alignment",
        ("a", 1, 2, "full_name", "0-2", ["x", "y"]),
        ("a", 2, 1, "initial", "0-1", ["y", "x"]),
        ("a", 3, 3, "family", "0-3", ["y", "x"]),
        *(("a", position, None, None, None, []) for position in (4, 5, 6)),
    )
    authors_by_pmid = {
        1: [make_conformed_author(*author) for author in biomed_authors],
        2: None,
    }
    expect(
        "biomed_conformed",
        *(
            (pmid, "a", None, None, "", None, None, authors, None, [], *[None] * 6)
            for pmid, authors in authors_by_pmid.items()
        ),
    )


def test_additions_inherit_doi_only_when_unambiguous(given):
    single_doi_title = "a" * 21
    multi_doi_title = "b" * 21
    repository = [
        copy("known", "10.1000/K", single_doi_title),
        *(copy("titled", None, LONG), copy("no letter", None, "7")),
        *(
            copy("a1", "10.1000/a", single_doi_title),
            copy("a2", "junk", single_doi_title, []),
        ),
        copy("a3", "10.1000/A", "B"),
        *(
            copy("b1", "10.1000/b", multi_doi_title),
            copy("b2", "10.1000/c", multi_doi_title),
        ),
        *(copy(identifier, None, multi_doi_title) for identifier in ("b3", "b4")),
        *(copy(identifier, None, SHORT) for identifier in ("s1", "s2")),
    ]
    given(
        registry_records=[work("10.1000/k", title=[LONG])],
        repository_records=repository,
    )(
        "catalogue_additions",
        ("repository", "a2", "10.1000/a", single_doi_title, [], None, None, 3),
        ("repository", "b1", "10.1000/b", multi_doi_title, None, None, None, 1),
        ("repository", "b2", "10.1000/c", multi_doi_title, None, None, None, 1),
        ("repository", "b3", None, multi_doi_title, None, None, None, 2),
        *(
            ("repository", identifier, None, SHORT, None, None, None, 1)
            for identifier in ("s1", "s2")
        ),
    )


def test_history_journals_and_citations(given):
    def make_version(indexed_at, **fields):
        return work("A", NEW_YEAR, indexed={"date_time": indexed_at}, **fields)

    updated_at = NEW_YEAR + TICK
    cited_dois = ["B", "b", "A", "doi:10.1000/X", "10.1000/x", "junk"]
    records = [
        make_version(
            updated_at, cites=cited_dois, title=["q", "p"], issn=[" 1x", "1X", "2", ""]
        ),
        make_version(NEW_YEAR, title=["p", "q"]),
        make_version(NEW_YEAR, page="tied, and so ignored"),
        make_version(None),
        work("b", cites=["10.1000/x"], issn=["3", "2", None]),
    ]
    expect = given(registry_records=records, biomed_records=[article(1, issn="9")])
    expect(
        "registry_history",
        ("A", NEW_YEAR, updated_at, 1, 1, []),
        ("A", updated_at, None, 2, 0, ["reference", "title"]),
    )
    expect(
        "journal_clusters",
        *((issn, "1X", 3, 2) for issn in ("1X", "2", "3")),
        ("9", "9", 1, 1),
    )
    expect("citation_counts", ("a", 0, 1), ("b", 1, 0), ("pmid:1", 0, 0))
    expect("missing_cited_dois", ("10.1000/x", 3, 2, NEW_YEAR))


def test_organisation_rollups_collaborations_and_affiliation_links(given):
    organisations = [
        make_organisation("top", "DE", alias="Shared"),
        make_organisation("left", "FR", ["top"], alias=" shared"),
        make_organisation("lab", None, ["left", "top"]),
    ]
    affiliations = [
        {"name": text} for text in ("Shared; Left , top", "Láb,,", "Láb,,", None)
    ]
    works = [
        work("a", author=by("top", "left", "lab", "lab", "unknown")),
        *(work(doi, author=by("top", "left")) for doi in "bB"),
        work("c", author=[*by("lab"), {"affiliation": affiliations}]),
    ]
    expect = given(organisation_snapshots=organisations, registry_records=works)
    expected_counts = ("top", "TOP", 2, 3), ("left", "LEFT", 2, 3), ("lab", "LAB", 2, 2)
    expect("organisation_output_rollup", *expected_counts)
    expect(
        "organisation_collaborations",
        ("left", "top", 2, 1.5, True),
        *(("lab", partner_id, 1, 0.5, None) for partner_id in ("left", "top")),
    )
    expect(
        "affiliation_links",
        ("Shared; Left , top", 1, "left", "FR"),
        ("Láb,,", 2, None, None),
    )


def test_harvest_log_reports(given):
    harvested_at = NEW_YEAR + MINUTE
    url = "https://Site.example:8/x"
    blocked_result = {
        "doi": "A",
        "last_harvested": harvested_at,
        "code": 200,
        "is_soft_block": True,
    }
    results = [
        *[blocked_result | {"resolved_url": url, "elapsed": 1.0}] * 2,
        *(
            {"doi": "a", "last_harvested": NEW_YEAR, "error": error}
            for error in ("Z", "b")
        ),
        {"url": "https://doi.org/A", "error": "undated"},
        {
            "doi": "b",
            "last_harvested": harvested_at,
            "code": 200,
            "resolved_url": url,
            "elapsed": 2.0,
        },
        {
            "doi": "b",
            "last_harvested": harvested_at,
            "code": 400,
            "resolved_url": "site.example",
        },
        {"url": "HTTPS://doi.org/c", "code": 399, "elapsed": float("nan")},
    ]
    expect = given(harvest_results=results, registry_records=list(map(work, "Abc")))
    expect("harvest_retry_frontier", ("a", 4, harvested_at, "b"))
    expect(
        "harvest_latest_results",
        ("a", 4, harvested_at, 200, None, url, True, None),
        ("b", 2, harvested_at, 400, None, "site.example", None, None),
    )
    expect(
        "harvest_host_health",
        ("site.example", 2, 1, 1, 0, 1.5),
        (None, 5, 0, 0, 1, None),
    )


def test_headers_as_rows_and_as_columns(given):
    headers = {
        "content-length": "9" * 18,
        "retry-after": "9" * 19,
        "Server": " x",
        "server": None,
    }
    pages = [{"doi": "a", "status": 200, "headers": headers}]
    pages += [{"doi": "b", "headers": {}}, {"doi": "c"}]
    expect = given(publisher_pages=pages)
    expect("response_header_rows", *(("a", *header, 200) for header in headers.items()))
    expect(
        "response_header_columns",
        ("a", None, 10**18 - 1, None, None, None),
        *((doi, *[None] * 5) for doi in "bc"),
    )


def test_schema_drift_counts_only_valid_files_and_top_level_fields(given):
    bodies = ['{"items": [{"DOI": null, "doi": {"deep": 1}}, {"DOI": "a"}, 7]}']
    bodies += ['{"items": [{"DOI": 1}]}']
    files = [
        {"file_id": file_id, "arrived_at": NEW_YEAR - file_id * MINUTE, "body": body}
        for file_id, body in enumerate([*bodies, '{"items": [{"cut": 1}]'])
    ]
    given(registry_files=files)(
        "registry_schema_drift",
        ("DOI", True, 3, 2, NEW_YEAR - MINUTE),
        ("doi", False, 1, 1, NEW_YEAR),
    )
