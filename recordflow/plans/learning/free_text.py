"""Resolve free-text citations, such as 'Doe J. Some Journal 1999;12:34-56.', to works.

Citations and works are both described by author, title, journal, year, volume and pages. Several
combinations of these fields serve as match keys, and a key that belongs to exactly one work makes
that work a candidate. The precision of each key type is estimated from the citations that also
have a DOI, and the candidate with the highest precision is selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import evaluate_once, first_item
from recordflow.functions.dates import utc_year
from recordflow.functions.text import MARKUP_PATTERN, null_if_empty, squeeze
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all
from recordflow.plans.learning.citation_cues import (
    parse_citation_fields,
    opening,
    phrases,
)
from recordflow.plans.learning.models import DECISION_THRESHOLD, is_held_out
from recordflow.scratch import checkpointed, materialize_to_parquet

# The fields of each match key type, mapped to its prior precision.
MATCH_KEY_PRIORS = {
    ("author", "journal", "year", "volume", "pages"): 0.99,
    ("author", "title", "year"): 0.98,
    ("journal", "year", "volume", "pages"): 0.95,
    ("author", "journal", "volume", "first_page"): 0.95,
    ("author", "journal", "year", "first_page"): 0.95,
    ("author", "year", "volume", "first_page"): 0.9,
    ("author", "title"): 0.9,
    ("title", "year"): 0.9,
    ("title",): 0.8,
    ("journal", "volume", "first_page"): 0.8,
    ("journal", "year", "pages"): 0.8,
    ("author", "year", "pages"): 0.8,
    ("author", "volume", "pages"): 0.8,
    ("author", "journal", "year", "volume"): 0.7,
    ("author", "journal", "year"): 0.6,
    ("year", "volume", "pages"): 0.4,
    ("author", "year", "volume"): 0.4,
}
# Pseudo-count: each prior carries the weight of this many labelled citations.
PRIOR_WEIGHT = 2
# Titles with fewer alphanumeric characters than this are too generic to match on.
MIN_TITLE_LENGTH = 15


def resolve_citations(registry_works: DataFrame, biomed_works: DataFrame) -> DataFrame:
    """Return each distinct citation text from both sources and the cited registry work, if any."""
    texts = checkpointed(_build_labelled_texts(registry_works, biomed_works))
    works = materialize_to_parquet(_extract_work_fields(registry_works))
    keys = _explode_match_keys(
        _build_candidate_parses(texts, works), "citation", "label"
    ).distinct()
    candidates = skew_join(keys, _get_unambiguous_keys(works), ["shape", "key"])

    # Keep only the strongest key type (`shape`) per candidate, so a weak key type is evaluated on
    # the hard cases that depend on it and not on those that a stronger one already resolves.
    best_key_types = candidates.groupBy("citation", "label", "doi").agg(
        F.min("shape").alias("shape")
    )
    best_key_types = checkpointed(best_key_types)
    precision = F.lit(_estimate_key_precisions(best_key_types))[F.col("shape")]
    best_match = F.max(
        F.struct(precision.alias("confidence"), F.col("doi").alias("cited_doi"))
    )
    best_matches = best_key_types.groupBy("citation").agg(best_match.alias("winner"))
    accepted = best_matches.filter(F.col("winner.confidence") >= DECISION_THRESHOLD)
    return texts.join(accepted, "citation", "left").select(
        F.col("text").alias("citation"),
        "held_out",
        "winner.cited_doi",
        "winner.confidence",
    )


def _build_labelled_texts(
    registry_works: DataFrame, biomed_works: DataFrame
) -> DataFrame:
    """Return each distinct `text`, keyed by its hash in `citation` to avoid copying long strings.

    `label` is the text's DOI in the biomedical references, if that is unique and not held out.
    """
    dois = F.filter("ids", lambda entry: entry["id_type"] == "doi")["id_value"]
    biomed_references = biomed_works.select(F.inline("references"))
    labelled = biomed_references.select("citation", F.explode_outer(dois).alias("doi"))
    unlabelled = registry_works.select(
        F.explode("references.unstructured").alias("citation")
    )
    references = union_all([labelled, unlabelled])
    held_out = is_held_out(F.col("citation"))
    doi = F.lower("doi")
    label = F.when(~held_out & (F.min(doi) == F.max(doi)), F.min(doi))
    texts = references.dropna(subset="citation").groupBy("citation")
    texts = texts.agg(held_out.alias("held_out"), label.alias("label"))
    return texts.withColumns(
        {"text": F.col("citation"), "citation": F.sha2("citation", 256)}
    )


def _extract_work_fields(works: DataFrame) -> DataFrame:
    first_author = first_item("authors")
    title = F.regexp_replace("title", MARKUP_PATTERN, "")
    fields = {
        "author": F.coalesce(first_author["family"], first_author["name"]),
        "year": utc_year(F.col("created_date")).cast("string"),
        "volume": F.col("volume"),
        "pages": F.col("page"),
    }
    normalized = works.select(
        F.lower("doi").alias("doi"),
        squeeze(F.col("source_name")).alias("journal"),
        squeeze(title).alias("title"),
        opening(F.col("source_name")).alias("journal_opening"),
        opening(title).alias("title_opening"),
        *_normalize_fields(fields),
    )
    return normalized.withColumn(
        "title", F.when(F.length("title") >= MIN_TITLE_LENGTH, F.col("title"))
    )


def _build_candidate_parses(texts: DataFrame, works: DataFrame) -> DataFrame:
    """Return each text's parsed fields, with one row per known journal or title it contains."""
    full_names = F.create_map(F.lit(True), "journal", F.lit(False), "title")
    prefix = F.when(F.col("is_journal"), F.col("journal_opening")).otherwise(
        F.col("title_opening")
    )
    names = works.select("*", F.explode(full_names).alias("is_journal", "name"))
    work_phrases = names.select(
        "is_journal", "name", F.explode(F.array("name", prefix)).alias("phrase")
    )
    text_phrases = texts.select(
        "citation", F.explode(phrases(F.col("text"))).alias("phrase")
    )
    matches = checkpointed(
        skew_join(text_phrases, work_phrases.dropna().distinct(), ["phrase"])
    )

    prefix_matches = skew_join(
        matches.filter("phrase != name"), texts.select("citation", "text"), ["citation"]
    )
    verified = prefix_matches.filter(
        squeeze(F.col("text")).contains(F.col("name"))
    ).drop("text")
    matched_names = union_all([matches.filter("phrase = name"), verified]).select(
        "citation",
        F.when(F.col("is_journal"), F.col("name")).alias("journal"),
        F.when(~F.col("is_journal"), F.col("name")).alias("title"),
    )
    parsed = texts.select(
        "citation", "label", *_normalize_fields(parse_citation_fields(F.col("text")))
    )
    return parsed.join(matched_names, "citation", "left")


def _normalize_fields(fields: dict[str, Column]) -> list[Column]:
    normalized = {
        name: null_if_empty(F.lower(F.trim(column))) for name, column in fields.items()
    }
    normalized["author"] = evaluate_once(fields["author"], squeeze)
    return [column.alias(name) for name, column in normalized.items()]


def _get_unambiguous_keys(works: DataFrame) -> DataFrame:
    unique_doi = F.when(F.min("doi") == F.max("doi"), F.min("doi")).alias("doi")
    return (
        _explode_match_keys(works, "doi")
        .groupBy("shape", "key")
        .agg(unique_doi)
        .dropna()
    )


def _explode_match_keys(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Emit a row per key type with no null fields, with its index (`shape`) and value (`key`)."""
    keys = (
        F.concat(*(F.concat(name, F.lit("|")) for name in fields))
        for fields in MATCH_KEY_PRIORS
    )
    return (
        df.withColumn("first_page", F.substring_index("pages", "-", 1))
        .select(*keep_columns, F.posexplode(F.array(*keys)).alias("shape", "key"))
        .dropna(subset="key")
    )


def _estimate_key_precisions(candidates: DataFrame) -> list[float]:
    """Return the smoothed precision of each key type, measured on the labelled texts."""
    correct_count = F.count_if(F.col("doi") == F.col("label"))
    counts = (
        candidates.groupBy("shape")
        .agg(correct_count, F.count("label"))
        .take(len(MATCH_KEY_PRIORS))
    )
    precisions = list(MATCH_KEY_PRIORS.values())
    for key_type, correct, total in counts:
        precisions[key_type] = (correct + PRIOR_WEIGHT * precisions[key_type]) / (
            total + PRIOR_WEIGHT
        )
    return precisions
