"""Test author alignment against a pure-Python reference that matches each work's author lists."""

import unicodedata

from recordflow.plans.catalogue.queries import author_alignment
from tests.support import assert_same_rows, to_dicts, run_sql_spec

MATCH_KEYS_BY_PASS = {
    "full_name": lambda family, given: (family, given),
    "initial": lambda family, given: (family, given[:1]),
    "family": lambda family, given: family,
}


def normalize_to_letters(text: str | None) -> str:
    return "".join(
        filter(str.isalpha, unicodedata.normalize("NFD", (text or "").lower()))
    )


def reference_align_authors(
    doi: str, biomed_authors: list[dict], registry_authors: list[dict]
) -> list[dict]:
    unmatched = [
        {
            i: (
                normalize_to_letters(author["family"]),
                normalize_to_letters(author["given"]),
            )
            for i, author in enumerate(authors)
        }
        for authors in (biomed_authors, registry_authors)
    ]
    matches = {}
    for pass_name, key_fn in MATCH_KEYS_BY_PASS.items():
        for i, (family, given) in list(unmatched[0].items()):
            match_key = key_fn(family, given)
            biomed_indices, registry_indices = (
                [n for n in side if key_fn(*side[n]) == match_key] for side in unmatched
            )
            if family and len(biomed_indices) == len(registry_indices) == 1:
                if (
                    pass_name != "family"
                    or not given
                    or not unmatched[1][registry_indices[0]][1]
                ):
                    matches[i] = (
                        registry_indices[0] + 1,
                        pass_name,
                        registry_authors[registry_indices[0]],
                    )
                    del unmatched[0][i], unmatched[1][registry_indices[0]]
    rows = []
    for i, author in enumerate(biomed_authors):
        registry_author_no, pass_name, matched_author = matches.get(i, (None, None, {}))
        affiliations = dict.fromkeys(
            [*author["affiliations"], *(matched_author.get("affiliations") or [])]
        )
        match_fields = {
            "registry_author_no": registry_author_no,
            "matched_by": pass_name,
            "orcid": matched_author.get("orcid"),
        }
        non_null_affiliations = [
            affiliation for affiliation in affiliations if affiliation is not None
        ]
        rows.append(
            {
                "doi": doi,
                "author_no": i + 1,
                **match_fields,
                "affiliations": non_null_affiliations,
            }
        )
    return rows


def test_author_alignment_matches_reference_implementation(spark, data_dir):
    def sort_key(row):
        return -row["quality_score"], row["pmid"], row["registry_doi"]

    biomed_authors = {
        work["pmid"]: work["authors"]
        for work in to_dicts(run_sql_spec("biomed_works", data_dir))
    }
    registry_authors = {
        work["doi"]: work["authors"]
        for work in to_dicts(run_sql_spec("registry_works", data_dir))
    }
    candidates = to_dicts(run_sql_spec("merge_candidates", data_dir))
    best_by_doi = {}
    linked = [
        candidate
        for candidate in candidates
        if candidate["match_type"] != "single_source"
    ]
    for row in sorted(linked, key=sort_key):
        best_by_doi.setdefault(row["doi"].lower(), row)
    expected = [
        entry
        for doi, row in best_by_doi.items()
        for entry in reference_align_authors(
            doi,
            biomed_authors[row["pmid"]] or [],
            registry_authors[row["registry_doi"]] or [],
        )
    ]
    assert len(expected) > 0
    assert_same_rows(author_alignment(spark, data_dir), expected)
