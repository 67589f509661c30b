"""Tests for license notice detection. The misspelled notices are synthetic."""

import random

from recordflow.llm.licenses import LicenseNotice, find_license_notices
from recordflow.llm.queries import license_notices
from tests.llm.support import (
    index_by_id,
    documents,
    edit_distance,
    write_data_dir,
    generate_text,
    split_words,
)
from tests.support import to_dicts, input_rows

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def assert_base_license_positions(spark, data_dir: str) -> None:
    results = index_by_id(license_notices(spark, data_dir))
    for doc in input_rows(data_dir, "documents"):
        words, row = split_words(doc["text"]), results[doc["doc_id"]]
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    assert_base_license_positions(spark, sample_dir)


def test_finds_all_exact_matches_in_edge_case_texts(spark, tmp_path):
    texts = [
        None,
        "",
        "CC-BY-NC",
        "cc cc by nc cc_by_nc",
        "acc by nc",
        "cc by ncé",
        "cc by nc " * 3_000,
    ]
    texts += [
        "thunder the MIT license",
        "under the under\nthe MIT license",
        "under the MIT licenses",
    ]
    texts += [
        "Apache License, Version 20",
        f"{generate_text(1, 200_000, 'bb')} Apache License, Version 2.0",
    ]
    assert_base_license_positions(
        spark, write_data_dir(tmp_path, documents=documents(spark, texts))
    )


def test_fuzzy_matches_report_edit_distance_and_span(spark):
    notices = {
        "undr the MIT Licence": ("mit", 2),
        "Apachelicense, Versionn 2": ("apache-2", 2),
        "GNU Generál Public Lisense (version 3": ("gpl-3", 2),
        "All rights\nreserved": ("all-rights-reserved", 0),
    }
    results = to_dicts(
        find_license_notices(documents(spark, [f"Été 😀: {text}." for text in notices]))
    )
    for row, (text, (label, edits)) in zip(results, notices.items(), strict=True):
        (match,) = row["notices"]
        assert (match["label"], match["edits"], match["first_word"]) == (
            label,
            edits,
            2,
        )
        assert row["text"][match["start"] : match["end"]] == text


def test_labels_standard_headers_with_and_without_typos(spark):
    gpl_clause = "General Public License as published by the Free Software Foundation"
    gpl_clause += ", either version"
    headers = [
        ("gpl-3", f"the GNU {gpl_clause} 3 of the License", "Foundation", "Fundation"),
        ("lgpl", f"the GNU Lesser {gpl_clause} 3 of the License", "Public", "Publik"),
        (
            "mpl-2",
            "the terms of the Mozilla Public License, v. 2.0. If",
            "Mozilla",
            "Mozila",
        ),
        ("gpl-2", "// SPDX-License-Identifier: GPL-2.0-only", "License", "Licence"),
        ("bsd", "# SPDX-License-Identifier: BSD-3-Clause", "Identifier", "Identifer"),
        ("bsd", "License: BSD-3-Clause", "Clause", "Clauze"),
        ("cc-by", "Photo: CC BY 3.0", "BY", "BI"),
    ]
    texts = [
        text.replace(word, variant)
        for _, text, word, typo in headers
        for variant in (word, typo)
    ]
    results = to_dicts(find_license_notices(documents(spark, texts)))
    labels = [{notice["label"] for notice in row["notices"]} for row in results]
    assert labels == [{header[0]} for header in headers for _ in range(2)]


def test_min_edit_distance_matches_brute_force_over_word_ngrams(spark):
    rng = random.Random(0)
    phrase = "abab cab abc bca abca"
    texts = []
    for _ in range(300):
        chars = list(f"ab {phrase} ca")
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "b", "c", " "])
        texts.append("".join(chars))
    for row in to_dicts(
        find_license_notices(
            documents(spark, texts), [LicenseNotice("made-up", phrase)]
        )
    ):
        words = split_words(row["text"])
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        distances = [
            edit_distance(ngram, list(phrase))
            for ngram in ngrams
            if abs(len(ngram) - 21) <= 2
        ]
        min_edits = min((notice["edits"] for notice in row["notices"]), default=3)
        assert min_edits == min(*distances, 3, 3), row["text"]


def test_seed_filter_has_no_false_negatives_within_max_edits(spark):
    phrase = "abcdefg hijklm nopqrstu"

    def single_edit_variants(text: str) -> set[str]:
        splits = [(text[:pos], text[pos:]) for pos in range(len(text))]
        return {
            head + replacement + tail[skip:]
            for head, tail in splits
            for replacement, skip in [("z", 0), ("z", 1), ("", 1)]
        }

    texts = sorted(
        {
            two_edits
            for one_edit in single_edit_variants(phrase)
            for two_edits in single_edit_variants(one_edit)
        }
    )
    docs = documents(spark, [f"so {text} ends" for text in texts], clashing=False)
    assert (
        find_license_notices(docs, [LicenseNotice("made-up", phrase)])
        .filter("size(notices) != 1")
        .isEmpty()
    )


def test_ignores_similar_license_names_and_text_beyond_max_edits(spark):
    texts = [
        "Apache License, Version 1.1",
        "under the MS license",
        "undo a MIT lisence",
    ]
    results = to_dicts(
        find_license_notices(documents(spark, [*texts, (None, None), (None, None)]))
    )
    assert [row["notices"] for row in results] == [[]] * 5
    assert find_license_notices(documents(spark, [])).isEmpty()
