import sys
import unicodedata
from datetime import UTC, date, datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from recordflow.functions import arrays, dates, identifiers, text
from recordflow.functions.titles import normalize_title, title_key
from tests import brute_force
from tests.support import to_dicts


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(func, cases, data_type="string"):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        results = to_dicts(df.select(func(F.col("value")).alias("result")))
        assert list(zip(inputs, (row["result"] for row in results))) == list(
            zip(inputs, expected)
        )

    return assert_cases


def test_title_normalisation_examples(check):
    cases = {
        None: "",
        "": "",
        "On <i>X. yz</i> 2": "xyzi",
        "The café of İstanbul, from": "cafeistanbul",
        "cafe\u0301 Straße ª²": "cafestraßeª",
        "the_end an2 a-b": "theendanb",
        "x <b\n> y < c> z": "xbycz",
        "t<b>he rest": "rest",
        "ΟΔΟΣ": "οδος",
        "한": "\u1112\u1161\u11ab",
        "𝐀" * 499 + "bc": "𝐀" * 499 + "b",
    }
    check(normalize_title, cases)
    check(
        lambda title: normalize_title(title, strip_closing_tags=True),
        {"<i>X</i> y": "xy"},
    )
    check(title_key, {"x" * 20: None, "x" * 21: "x" * 21, None: None})


def test_composed_characters_follow_unicode_normalisation(check):
    characters = map(chr, range(sys.maxunicode + 1))
    composed = [c for c in characters if not unicodedata.is_normalized("NFD", c)]
    titles = [
        " of".join(composed[start : start + 100])
        for start in range(0, len(composed), 100)
    ]
    check(normalize_title, {title: brute_force.title_key(title) for title in titles})


def test_random_titles_match_reference_implementation(check):
    rng = Random(0)
    tokens = [
        *"<>/ \n\r_-2²éΣİß한ᄒ\u0301\u0903≮x😀",
        "a",
        "an",
        "The",
        "from",
        "<i>",
        "</i>",
    ]
    titles = {"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(4000)}
    check(normalize_title, {title: brute_force.title_key(title) for title in titles})


def test_date_from_parts(check):
    cases = {
        ("2020", None, None): date(2020, 1, 1),
        ("2020", "5", None): date(2020, 5, 1),
        (" 2020", "05", "6 "): date(2020, 5, 6),
        ("2020", None, "05"): date(2020, 5, 1),
        ("2020", "Jan", "1"): None,
        ("2020", "02", "30"): None,
        ("2020", "01", "01T"): None,
        ("2020\n", None, None): None,
        ("0000", None, None): None,
        ("20200", None, None): None,
        (None, "05", "01"): None,
        (None, None, None): None,
        None: None,
    }
    check(dates.date_from_parts, cases, "struct<year string, month string, day string>")


def test_date_part_edge_cases_match_reference_implementation(check):
    values = [
        None,
        "",
        " ",
        "2020",
        "1500",
        "0",
        "00",
        "2",
        "02",
        "10",
        "13",
        "29",
        "31",
        "002",
    ]
    values += ["-1", "+2020", "2020-02", "2 ", "\t2", "٢"]
    cases = {
        parts: brute_force.parse_date_parts(parts)
        for parts in product(values, repeat=3)
    }
    check(dates.date_from_parts, cases, "struct<year string, month string, day string>")


def test_parses_year_or_full_date(check):
    invalid_cases = dict.fromkeys(
        ["2020-05", "2020-13-45", "2020-5-6", " 2020", "soon", None]
    )
    check(
        dates.year_or_day,
        {"2020": date(2020, 1, 1), "2020-05-06": date(2020, 5, 6)} | invalid_cases,
    )


def test_timestamps_without_timezone_default_to_utc(check):
    cases = {
        "2024-01-02": datetime(2024, 1, 2, tzinfo=UTC),
        "2024-01-02T03:04:05": datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC),
        "2024-01-02T03:04:05-02:00": datetime(2024, 1, 2, 5, 4, 5, tzinfo=UTC),
        "yesterday": None,
    }
    check(dates.iso_instant, cases)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    check(dates.utc_day, {before_epoch: date(1969, 12, 31)}, "timestamp")


def test_clean_doi(check):
    valid_dois = [
        "10.1000/X",
        " doi: 10.1000/x ",
        "info:doi/10.1000/x",
        "HTTP://DX.DOI.ORG/10.1000/x",
    ]
    invalid_dois = [
        "10.100/x",
        "10.1000/",
        "10.1000/x y",
        "10.1000/x\n",
        "doi:doi:10.1000/x",
        "",
        None,
    ]
    check(
        identifiers.clean_doi,
        dict.fromkeys(valid_dois, "10.1000/x") | dict.fromkeys(invalid_dois),
    )


def test_doi_variants_match_reference_implementation(check):
    whitespace = ["", " ", "\t", "\n", "\x0b", "\xa0", "\u2028"]
    prefixes = [
        "",
        "DOI:",
        "doi",
        "https://dx.doi.example/",
        "https://doiXorg/",
        "doi:doi:",
    ]
    bodies = ["10.1234/İ", "10.123456789/a", "10.1234567890/a", "10.١٢٣٤/a", "10.1234/"]
    variants = set(
        map("".join, product(whitespace, prefixes, whitespace, bodies, whitespace))
    )
    check(
        identifiers.clean_doi,
        {variant: brute_force.clean_doi(variant) for variant in variants},
    )


def test_extracts_first_prefixed_doi(check):
    cases = [
        (["10.1/bare", None, "DOI: 10.1/A", "doi:10.1/b"], " 10.1/a"),
        (["HTTPS://DOI.ORG/10.1/C"], "10.1/c"),
        (["doi:" + "x" * 1001], "x" * 1000),
        (["http://doi.org/10.1/d"], None),
        ([], None),
        (None, None),
    ]
    check(identifiers.first_marked_doi, cases, "array<string>")


def test_extracts_repository_host_and_orcid(check):
    repository_cases = {
        "oai:Host:1": "host",
        "Host:1": "host",
        "OAI:x:1": "oai",
        "plain": "plain",
        None: None,
    }
    check(identifiers.repository_of, repository_cases)
    check(
        identifiers.host_of,
        {"https://A.example:8/x": "a.example", "x://": "", "a.example": None},
    )
    check(identifiers.bare_orcid, {"https://people.example/0-1x ": "0-1X", "a/": None})


def test_parses_integers(check):
    check(
        text.whole_number,
        {" 12 ": 12, "-3": -3, "1.0": None, "9" * 19: None, "\t1": None},
    )


def test_array_helpers_handle_null_and_empty_arrays(check):
    def assert_outputs(func, *expected):
        inputs = [None, [], [None], ["b", " ", None, "a", "b"]]
        check(func, list(zip(inputs, expected)), "array<string>")

    assert_outputs(arrays.first_item, None, None, None, "b")
    assert_outputs(
        lambda items: arrays.find_first(items, lambda item: item == "a"),
        None,
        None,
        None,
        "a",
    )
    assert_outputs(arrays.clean_distinct, None, [], [], ["b", "a"])
    assert_outputs(
        lambda items: arrays.join_non_null(items, "|"), None, None, None, "b| |a|b"
    )
