"""Tests that the ML queries meet their accuracy targets on held-out data without label leakage."""

import hashlib
from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import mean

import pyarrow as pa
import pytest

from recordflow.plans.inputs import Inputs
from recordflow.plans.learning import queries
from recordflow.plans.learning.authors import disambiguate_authors
from recordflow.plans.learning.free_text import resolve_citations
from recordflow.plans.learning.subjects import predict_headings
from recordflow.plans.quality.queries import expectation_report
from recordflow.plans.works import BIOMED, REGISTRY
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, to_dicts, input_rows, run_sql_spec

MIN_SAMPLE_SIZE = 500


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def is_held_out(text):
    return hashlib.md5(text.encode()).hexdigest()[0] in "012"


def entries(values, *path):
    """Return the non-null values at a field path, flattening nested structs and lists."""
    if isinstance(values, list):
        return [entry for value in values for entry in entries(value, *path)]
    if values is None:
        return []
    return entries(values[path[0]], *path[1:]) if path else [values]


def f1(outcomes):
    counts = Counter(outcomes)
    assert counts.total() >= MIN_SAMPLE_SIZE
    true_positives = counts[True, True]
    errors = counts[True, False] + counts[False, True]
    return 2 * true_positives / (2 * true_positives + errors)


def accuracy(scores):
    assert len(scores) >= MIN_SAMPLE_SIZE
    return mean(scores)


def test_record_matcher(spark, large_dir):
    reviews = input_rows(large_dir, "match_reviews")
    labels = {
        r["review_id"]: r["same_work"]
        for r in reviews
        if r["held_out"] or r["same_work"] is None
    }
    rows = queries.learned_record_matcher(spark, large_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(labels)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    score = f1(
        (row.predicted, labels[row.review_id])
        for row in rows
        if labels[row.review_id] is not None
    )
    assert score >= 0.85


def test_affiliation_matcher(spark, large_dir):
    id_counts = defaultdict(Counter)
    for affiliation in entries(
        input_rows(large_dir, "registry_records"), "author", "affiliation"
    ):
        if affiliation["name"] is not None:
            id_counts[affiliation["name"]].update(entries(affiliation, "id", "id"))
    labels = {
        text: min(ids, key=lambda id: (-ids[id], id))
        for text, ids in id_counts.items()
        if ids
    }
    rows = queries.learned_affiliation_matcher(spark, large_dir).collect()
    assert sorted(row.affiliation for row in rows) == sorted(id_counts)
    assert all(row.held_out == is_held_out(row.affiliation) for row in rows)
    assert all(
        0 <= row.confidence <= 1 if row.organisation_id else row.confidence is None
        for row in rows
    )
    test_rows = [row for row in rows if row.held_out and row.affiliation in labels]
    score = accuracy(
        [row.organisation_id == labels[row.affiliation] for row in test_rows]
    )
    assert score >= 0.85


def test_soft_block_classifier(spark, large_dir):
    votes = defaultdict(list)
    for result in input_rows(large_dir, "harvest_results"):
        if result["doi"] is not None and result["is_soft_block"] is not None:
            votes[result["doi"].lower()].append(result["is_soft_block"])
    rows = queries.soft_block_classifier(spark, large_dir).collect()
    pages = input_rows(large_dir, "publisher_pages")
    assert sorted(row.doi for row in rows) == sorted(
        p["doi"] for p in pages if p["html"] is not None
    )
    assert all(row.held_out == is_held_out(row.doi) for row in rows)
    score = f1(
        (row.predicted, mean(votes[row.doi]) > 0.5)
        for row in rows
        if row.held_out and row.doi in votes
    )
    assert score >= 0.75


def test_subject_tagger(spark, large_dir):
    labels = {}
    for citation in entries(
        to_dicts(run_sql_spec("biomed_winners", large_dir)), "medlinecitation"
    ):
        headings = entries(citation, "meshheadinglist", "meshheading", "descriptorname")
        major_topics = [
            heading["_ui"] for heading in headings if heading["_majortopicyn"] == "Y"
        ]
        labels[str(citation["pmid"]["_value"])] = (
            major_topics[0] if major_topics else None
        )
    rows = queries.subject_tagger(spark, large_dir).collect()
    assert len(rows) == len(labels) + len(run_sql_spec("registry_winners", large_dir))
    assert all(row.subject_ui and 0 <= row.confidence <= 1 for row in rows)
    assert all(
        row.held_out == (row.source == "biomed" and int(row.work_id) % 5 == 0)
        for row in rows
    )
    test_rows = [row for row in rows if row.held_out and labels[row.work_id]]
    score = accuracy([row.subject_ui == labels[row.work_id] for row in test_rows])
    assert score >= 0.7


def test_author_disambiguation(spark, large_dir):
    orcids = {
        (work["doi"], author_no): author["orcid"]
        and author["orcid"].rpartition("/")[2].upper()
        for work in to_dicts(run_sql_spec("registry_works", large_dir))
        for author_no, author in enumerate(work["authors"] or [], start=1)
        if author["family"] is not None
    }
    rows = queries.author_disambiguation(spark, large_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(orcids)
    assert all(row.person_id is not None for row in rows)
    test_pairs = [
        (row.person_id, orcid)
        for row in rows
        if (orcid := orcids[row[:2]]) and is_held_out(orcid)
    ]
    pair_counts, person_counts, orcid_counts = Counter(test_pairs), *map(
        Counter, zip(*test_pairs)
    )
    precision = accuracy(
        [
            pair_counts[person, orcid] / person_counts[person]
            for person, orcid in test_pairs
        ]
    )
    recall = accuracy(
        [
            pair_counts[person, orcid] / orcid_counts[orcid]
            for person, orcid in test_pairs
        ]
    )
    assert min(precision, recall) >= 0.8


def test_free_text_reference_links(spark, large_dir):
    unstructured = entries(
        to_dicts(run_sql_spec("registry_works", large_dir)),
        "references",
        "unstructured",
    )
    dois_by_citation = defaultdict(set, {text: set() for text in unstructured})
    for reference in entries(
        to_dicts(run_sql_spec("biomed_works", large_dir)), "references"
    ):
        ids = [
            entry for entry in entries(reference, "ids") if entry["id_type"] == "doi"
        ]
        if reference["citation"] is not None:
            dois_by_citation[reference["citation"]] |= {
                doi.lower() for doi in entries(ids, "id_value")
            }
    known_dois = {
        doi.lower() for doi in entries(input_rows(large_dir, "registry_records"), "doi")
    }
    rows = queries.free_text_reference_links(spark, large_dir).collect()
    assert sorted(row.citation for row in rows) == sorted(dois_by_citation)
    assert all(
        row.cited_doi in known_dois if row.confidence else row.cited_doi is None
        for row in rows
    )
    test_rows = [
        row for row in rows if row.held_out and len(dois_by_citation[row.citation]) == 1
    ]
    score = accuracy(
        [
            row.cited_doi
            == min(dois_by_citation[row.citation] & known_dois, default=None)
            for row in test_rows
        ]
    )
    assert score >= 0.85


def test_same_name_authors_are_disambiguated_by_coauthors(spark):
    def make_work(doi, given, coauthor, orcid=None):
        return doi, [(given, "Roe", orcid, None), ("Kim", coauthor, None, None)]

    assert not is_held_out("0-1") and not is_held_out("0-2")
    schema = """doi string, authors array<struct<
        given string, family string, orcid string, affiliations array<string>>>"""
    works = [
        *(
            make_work("a1", "Ann", "Poe", "0-1"),
            make_work("a2", "Ann", "Poe"),
            make_work("a3", "A.", "Pöe"),
        ),
        *(
            make_work("b1", "Ann", "Doe", "0-2"),
            make_work("b2", "ANN", "Doe"),
            make_work("b3", None, "Doe"),
        ),
    ]
    dois_by_person = defaultdict(set)
    for row in (
        disambiguate_authors(spark.createDataFrame(works, schema))
        .filter("author_no = 1")
        .collect()
    ):
        dois_by_person[row.person_id].add(row.doi)
    assert sorted(dois_by_person.values(), key=min) == [
        {"a1", "a2", "a3"},
        {"b1", "b2", "b3"},
    ]


def test_any_shared_coauthor_or_affiliation_segment_can_link_mentions(spark):
    def make_work(doi, shared_names=(), affiliation=None, orcid=None):
        unique_coauthors = [("Kim", f"{doi}x{i}", None, None) for i in range(8)]
        shared_coauthors = [("Kim", family, None, None) for family in shared_names]
        author = (
            "Ann",
            "Roe",
            orcid,
            affiliation and [f"The long department of {doi}, {affiliation}"],
        )
        return doi, [
            *unique_coauthors[:2],
            author,
            *unique_coauthors[2:5],
            *shared_coauthors,
            *unique_coauthors[5:],
        ]

    schema = """doi string, authors array<struct<
        given string, family string, orcid string, affiliations array<string>>>"""
    team = ["Poe", "Doe", "Moe"]
    consortium = [f"member{i}" for i in range(600)]
    works = [
        *(
            make_work("a1", team, "Lab", "0-1"),
            make_work("a2", team),
            make_work("a3", affiliation="Lab"),
        ),
        *(
            make_work("b1", consortium, orcid="0-2"),
            make_work("b2", consortium[:-100][::-1]),
            make_work("c"),
        ),
    ]
    dois_by_person = defaultdict(set)
    for row in (
        disambiguate_authors(spark.createDataFrame(works, schema))
        .filter("author_no = 3")
        .collect()
    ):
        dois_by_person[row.person_id].add(row.doi)
    assert sorted(dois_by_person.values(), key=min) == [
        {"a1", "a2", "a3"},
        {"b1", "b2"},
        {"c"},
    ]


@pytest.mark.parametrize("signature_size, least_recall", [(128, 0.9), (None, 1.0)])
def test_small_team_mentions_link_to_consortium_mentions(
    spark, signature_size, least_recall
):
    def make_work(doi, lead, coauthor_ids, orcid=None):
        coauthors = [(None, f"{lead}x{i}", None, None) for i in coauthor_ids]
        return doi, [("Ann", lead, orcid, None), *coauthors]

    schema = """doi string, authors array<struct<
        given string, family string, orcid string, affiliations array<string>>>"""
    leads = [f"Roe{letter}" for letter in "abcdefghij"]
    team = range(1 if least_recall == 1 else 5)
    works = [
        *(make_work(f"{lead} large", lead, range(200), "0-1") for lead in leads),
        *(make_work(f"{lead} namesake", lead, [], "0-2") for lead in leads),
        *(make_work(f"{lead} small", lead, team) for lead in leads),
    ]
    authors_df = disambiguate_authors(
        spark.createDataFrame(works, schema), signature_size
    )
    matched_df = authors_df.filter(
        "endswith(doi, 'small') AND author_no = 1 AND person_id = 'orcid:0-1'"
    )
    assert matched_df.count() >= least_recall * len(leads)


def test_models_score_after_observed_query_in_same_session(spark, odd_dir, sample_dir):
    expectation_report(spark, odd_dir)
    for query in (queries.learned_record_matcher, queries.soft_block_classifier):
        assert len({row.score for row in query(spark, sample_dir).collect()}) > 1


def test_heading_prediction_handles_high_label_cardinality(spark):
    works_df = spark.range(120_000).selectExpr(
        "'biomed' AS source",
        "string(id) AS work_id",
        "if(id < 80000, 'H' || id % 40000, NULL) AS heading",
        "array('the', 'term' || id % 40000) AS terms",
    )
    predictions_df = predict_headings(works_df)
    assert (
        predictions_df.filter("subject_ui = 'H' || int(work_id) % 40000").count()
        == 120_000
    )


def test_resolves_multiple_citation_styles(spark, odd_dir):
    expected_dois = {
        "Röe A. Annals of Things 1999;12:34-56.": "10.1/a",
        "Roe AB, Poe C. On the year 1850. Annals of Things. 1999 May;12(3):34-56. Epub": "10.1/a",
        "Annals of Things 1999;12:34.": "10.1/a",
        "Roe, A. (1999). A study of things. Annals of Things, 12(3), 34–56.": "10.1/a",
        "Roe, A. and Poe, C., 1999. Another name. Annals of Things, 12(3), pp.34-56.": "10.1/a",
        '[1] A. B. Roe, "Words," Annals of Things, vol. 12, no. 3, pp. 34-56, 1999.': "10.1/a",
        "Roe, A. et al. Ann. Things 12, 34-56 (1999).": "10.1/a",
        "See “A Study of Things: Part 2”, in press.": "10.1/a",
        "Poe, C. (2001). A study of others. Annals of Things, 14(1), 1-9.": None,
        **{
            token * 100_000: None
            for token in ("word ", "a", "9", "1999 ", "(", "A. ", ", 1")
        },
        "Poe C. Annals of Things 1999;12:99.": None,
        "No year. " * 3000: None,
        "Doe J. Diet, age, sex, smoking, alcohol, and risk: a cohort study. In press.": "10.1/b",
        "Doe J. Diet, age, sex, smoking, alcohol, and risk: a review. In press.": None,
    }
    work = {
        "doi": "10.1/A",
        "authors": [{"family": "Roe"}],
        "title": "A study of <i>things</i>: part 2",
        "source_name": "Annals of Things",
        "created_date": datetime(1999, 5, 5, tzinfo=UTC),
        "volume": "12",
        "page": "34-56",
        "references": [{"unstructured": text} for text in expected_dois],
    }
    inputs = Inputs(spark, odd_dir)
    other_work = {
        "doi": "10.1/B",
        "title": "Diet, age, sex, smoking, alcohol, and risk: a cohort study",
    }
    registry_df = spark.createDataFrame(
        [work, other_work], inputs.works(REGISTRY).schema.toNullable()
    )
    rows = resolve_citations(registry_df, inputs.works(BIOMED).limit(0)).collect()
    assert {row.citation: row.cited_doi for row in rows} == expected_dois


def remove_held_out_labels(tables):
    """Return copies of the tables with all held-out labels, IDs and headings set to null."""
    rows = {name: to_dicts(table) for name, table in tables.items()}
    for review in rows["match_reviews"]:
        if review["held_out"]:
            review["same_work"] = None
    for result in rows["harvest_results"]:
        if is_held_out((result["doi"] or "").lower()):
            result["is_soft_block"] = None
    for author in entries(rows["registry_records"], "author"):
        if is_held_out((author["orcid"] or "").rpartition("/")[2].upper()):
            author["orcid"] = None
        for affiliation in entries(author, "affiliation"):
            if is_held_out(affiliation["name"] or ""):
                affiliation["id"] = None
    for citation in entries(rows["biomed_records"], "medlinecitation"):
        if any(pmid % 5 == 0 for pmid in entries(citation, "pmid", "_value")):
            citation["meshheadinglist"] = None
    for reference in entries(
        rows["biomed_records"], "pubmeddata", "referencelist", "reference"
    ):
        if is_held_out(reference["citation"] or ""):
            reference["articleidlist"] = None
    return {
        name: pa.Table.from_pylist(rows[name], table.schema)
        for name, table in tables.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.learned_record_matcher,
        queries.learned_affiliation_matcher,
        queries.soft_block_classifier,
        queries.subject_tagger,
        queries.author_disambiguation,
        queries.free_text_reference_links,
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, odd_tables, odd_dir, tmp_path, query
):
    def round_floats(df):
        return [
            {
                name: round(value, 4) if isinstance(value, float) else value
                for name, value in row.items()
            }
            for row in to_dicts(df)
        ]

    masked_result_df = query(
        spark, write_tables(remove_held_out_labels(odd_tables), tmp_path)
    )
    assert_same_rows(
        round_floats(query(spark, odd_dir)), round_floats(masked_result_df)
    )
