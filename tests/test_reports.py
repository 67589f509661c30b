"""Report tests for ties, nulls and boundaries, using synthetic data and hand-computed results."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest

from recordflow.cli import discover_queries
from recordflow.plans.citations.related import related_works
from recordflow.plans.organisations.register import diff_releases
from tests.support import assert_same_rows, run_sql_spec

QUERIES = discover_queries()
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)


def work(doi, created=None, cites=(), **fields):
    references = [{"doi": cited_doi} for cited_doi in cites]
    return {
        "doi": doi,
        "created": {"date_time": created},
        "reference": references,
        **fields,
    }


def test_author_profiles_and_citation_percentiles(given):
    author, duplicate_author, blank_author = (
        {"orcid": orcid} for orcid in ("x/0-1x", " 0-1X ", "x/")
    )
    expect = given(
        registry_records=[
            work(
                "a",
                NEW_YEAR - TICK,
                ["b", "a"],
                author=[author, duplicate_author, blank_author],
            ),
            work("A", NEW_YEAR, ["B"], author=[author]),
            work("b", NEW_YEAR - MINUTE, ["a"], author=[author]),
            work("c", NEW_YEAR - MINUTE, ["a", "b", "d", "unknown"], author=[author]),
            work("d"),
            work("e", author=[{"orcid": "0-2"}]),
        ]
    )
    expect(
        "author_profiles", ("0-1X", 3, 2023, 2024, 4, 2), ("0-2", 1, None, None, 0, 0)
    )
    dated_rows = [("a", 2023, 2, 2 / 3), ("b", 2023, 2, 2 / 3), ("c", 2023, 0, 1 / 6)]
    expect(
        "citation_percentiles", *dated_rows, ("d", None, 1, 0.75), ("e", None, 0, 0.25)
    )


def test_funder_outputs(given):
    duplicate_funders = [
        {"doi": " F ", "award": ["x", None, "X"]},
        {"doi": "f", "name": "g", "award": ["x"]},
    ]
    expect = given(
        registry_records=[
            work("a", NEW_YEAR - TICK, funder=duplicate_funders),
            work("A", NEW_YEAR - TICK, funder=[{"name": "F"}]),
            work(
                "b",
                funder=[
                    {"name": "F", "award": []},
                    {"doi": " ", "name": "g"},
                    {},
                    None,
                ],
            ),
        ]
    )
    expect("funder_outputs", ("f", 2023, 1, 2), ("f", None, 1, 0))


def test_feed_lateness(given):
    def make_record(doi, landed_at, seconds):
        version = None if seconds is None else NEW_YEAR + timedelta(seconds=seconds)
        return {"doi": doi, "landed_at": landed_at, "indexed": {"date_time": version}}

    first_day = [("a", 10), ("a", 5), (None, 1), ("a", None)]
    second_day = [("a", 10), ("a", 11), ("a", 7.001), ("A", 1)]
    records = [make_record(doi, NEW_YEAR - TICK, seconds) for doi, seconds in first_day]
    records += [make_record(doi, NEW_YEAR, seconds) for doi, seconds in second_day]
    given(registry_records=records)(
        "feed_lateness",
        ("registry", date(2023, 12, 31), 4, 2, 2, 0, 0, 0, None),
        ("registry", date(2024, 1, 1), 4, 0, 1, 1, 1, 1, 2),
    )


def test_harvest_summary(given):
    session_end = NEW_YEAR + 30 * MINUTE
    next_start = NEW_YEAR + 60 * MINUTE + TICK
    results = [
        ("z", NEW_YEAR, "old"),
        ("z", NEW_YEAR, "old"),
        ("b", session_end, None),
        ("c", next_start, None),
    ]
    results += [
        (None, session_end, "reset"),
        ("1", session_end, "timeout"),
        ("d", None, "untimed"),
    ]
    given(
        harvest_results=[
            dict(zip(("doi", "last_harvested", "error"), row)) for row in results
        ]
    )(
        "harvest_summary",
        (NEW_YEAR, session_end, 4, 3, 75.0, 1800.0, 8.0, "DOI : reset"),
        (next_start, next_start, 1, 0, 0.0, 0.0, 0.0, ""),
    )


def test_harvest_coverage(given):
    def make_result(doi, harvested_at=None, **fields):
        return {"doi": doi, "last_harvested": harvested_at, "code": 200, **fields}

    dois = ["ON-TIME", "untimed", "stale", "blocked", "new"]
    works = [
        work(doi, publisher="P", deposited={"date_time": NEW_YEAR}) for doi in dois
    ]
    results = [
        *(
            make_result("on-time", NEW_YEAR),
            make_result("untimed"),
            make_result("blocked", is_soft_block=True),
        ),
        *(
            make_result("stale", NEW_YEAR - TICK),
            make_result("stale", NEW_YEAR + MINUTE, code=500),
        ),
        make_result(None, NEW_YEAR, url="https://doi.example/By-Url"),
    ]
    expect = given(registry_records=[*works, work("by-url")], harvest_results=results)
    expect("harvest_coverage", ("P", 5, 1, 1, 1, 2), (None, 1, 0, 0, 0, 1))


def test_source_conflicts(given):
    issue = {"volume": "7", "issue": None, "pubdate": {"year": "2024"}}
    article = {
        "articletitle": "2024",
        "journal": {"journalissue": issue},
        "authorlist": {"author": []},
    }
    biomed_record = {
        "medlinecitation": {"pmid": {"_value": 1}, "article": article},
        "pubmeddata": {
            "articleidlist": {"articleid": [{"_idtype": "doi", "_value": "a"}]}
        },
    }
    registry_record = work(
        "A", NEW_YEAR - TICK, title=["Words"], volume="7 ", issue="2", author=[{}]
    )
    given(registry_records=[registry_record], biomed_records=[biomed_record])(
        "source_conflicts",
        (1, "A", "volume", "7", "7 "),
        (1, "A", "year", "2024", "2023"),
        (1, "A", "author_count", "0", "1"),
    )


def test_reference_title_links(given):
    own_title = "o" * 21
    short_title = "s" * 20
    unique_title = "u" * 21
    shared_title = "t" * 21
    references = [{"doi": "b", "article_title": unique_title}, {}, None]
    references += [
        {"article_title": title}
        for title in (
            own_title,
            short_title,
            f"The {unique_title.upper()}!",
            shared_title,
        )
    ]
    titles = {
        "b": unique_title,
        "B": unique_title,
        "c": shared_title,
        "d": shared_title,
        "e": short_title,
    }
    cited_works = [work(doi, title=[title]) for doi, title in titles.items()]
    given(
        registry_records=[
            work("A", title=[own_title], reference=references),
            *cited_works,
        ]
    )(
        "reference_title_links",
        *(("A", 4, 0, None), ("A", 5, 0, None), ("A", 6, 1, "b"), ("A", 7, 2, None)),
    )


def test_journal_impact(given):
    def make_article(doi, year, issn, cites=()):
        return work(doi, year and datetime(year, 1, 1, tzinfo=UTC), cites, issn=issn)

    works = [
        *(make_article("a", 2020, ["y", " x"]), make_article("b", 2021, ["Y"], ["a"])),
        *(
            make_article("c", 2023, ["X"], ["a", "b"]),
            make_article("d", 2023, [" "], ["b", "c"]),
        ),
        make_article("e", None, ["X"], ["b"]),
    ]
    given(registry_records=works)(
        "journal_impact",
        *(
            ("X", 2020, 1, 0, 0, None),
            ("X", 2021, 1, 1, 1, 1.0),
            ("X", 2023, 1, 1, 2, 2.0),
        ),
        *((None, 2023, 1, 0, 0, None), ("X", None, 1, 0, 0, None)),
    )


def test_response_header_discovery(given):
    pages = [{"doi": "a", "headers": [("server", "s"), ("doi", None)]}, {"doi": "b"}]
    expect = given(
        publisher_pages=[
            *pages,
            {"doi": "c", "headers": [("Server", "S"), ("doi", "d")]},
        ]
    )
    expected_rows = [
        ("a", None, None, "s"),
        ("b", None, None, None),
        ("c", "S", "d", None),
    ]
    expect("response_header_discovery", *expected_rows, most_names=3)
    with pytest.raises(ValueError, match="over 2 distinct keys"):
        expect("response_header_discovery", most_names=2)


def test_diff_releases_scales_to_many_releases(spark, odd_tables):
    rows = [
        {"id": str(n // 6000), "snapshot_date": date(1990, 1, 1) + timedelta(n)}
        for n in range(12_000)
    ]
    snapshots = pa.Table.from_pylist(rows, odd_tables["organisation_snapshots"].schema)
    changes_df = diff_releases(spark.createDataFrame(snapshots))
    change_date = rows[6000]["snapshot_date"]
    assert sorted(changes_df.collect()) == [
        (change_date, "0", "removed", []),
        (change_date, "1", "added", []),
    ]


@pytest.mark.parametrize("popular", [1, 4])
def test_related_works_are_independent_of_popularity_threshold(
    spark, sample_dir, popular
):
    edges_df = spark.createDataFrame(run_sql_spec("citation_edges", sample_dir))
    assert_same_rows(
        related_works(edges_df, popular=popular),
        run_sql_spec("related_works", sample_dir),
    )


def test_related_works_avoids_quadratic_join_on_skewed_references(spark):
    edges_df = spark.range(10**5, 130_000).selectExpr(
        "string(id) AS citing_key", "explode(array('a', 'b', 'c')) AS cited_key"
    )
    summary_df = (
        related_works(edges_df)
        .groupBy("shared_references")
        .agg({"*": "count", "related_key": "max"})
    )
    assert set(summary_df.first()) == {3, 300_000, "100010"}
