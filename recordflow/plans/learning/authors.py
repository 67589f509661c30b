"""Author disambiguation: cluster author mentions into people without pairwise comparisons.

1. A mention with an ORCID is identified by that ORCID.
2. Mentions with the same full name are one person if the name is rare. Mentions of a common name
   are clustered into connected components over shared co-authors, affiliations and initials.
3. A mention with only an initial is assigned to the person with that family name and initial who
   best matches its co-authors and affiliations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item, flat_map
from recordflow.functions.identifiers import bare_orcid
from recordflow.functions.text import squeeze
from recordflow.operators.graphs import add_component_id
from recordflow.operators.joins import skew_join
from recordflow.operators.sieve import HashPrefilter
from recordflow.operators.unions import union_all
from recordflow.plans.learning.models import (
    is_held_out,
    fit_decision_list,
    predict_by_vote,
)
from recordflow.plans.organisations.affiliations import SEGMENT_SEPARATORS
from recordflow.scratch import checkpointed, temporary_folder, materialize_to_parquet

# A full name is common if the expected number of other people sharing it exceeds this.
COMMON_NAME_THRESHOLD = 0.5
SIGNATURE_SIZE = 128
# A context is frequent if it occurs in more than this share of all works, plus an allowance for the
# works of a single research group.
WIDESPREAD_SHARE, CIRCLE_WORKS = 0.01, 20

_MENTION_KEYS = ["doi", "author_no"]
_RESOLVED_COLUMNS = [*_MENTION_KEYS, "family", "short_name", "context", "label"]


def disambiguate_authors(
    works: DataFrame, signature_size: int | None = SIGNATURE_SIZE
) -> DataFrame:
    """Assign a `person_id` to each author with a family name, treating held-out ORCIDs as missing.

    A list of n co-authors is represented by a MinHash signature of `signature_size` of them. Two
    works that share s co-authors are then linked with a probability of at least
    1 - (1 - signature_size / n) ** s. With None, all co-authors are used, at a cost that is
    quadratic in the length of each list.
    """
    mentions = materialize_to_parquet(_extract_mentions(works, signature_size))
    has_full_name = F.col("name").isNotNull()
    has_orcid = F.col("orcid").isNotNull()
    by_orcid = mentions.filter(~has_full_name & has_orcid).withColumn(
        "label", F.col("orcid")
    )
    with temporary_folder(works.sparkSession, "mentions") as temp_dir:
        by_name = _resolve_full_names(mentions.filter(has_full_name), temp_dir)
        resolved = materialize_to_parquet(
            union_all([by_name, by_orcid]).select(*_RESOLVED_COLUMNS)
        )

    # A mention with no given name can only match on family name, so train on both name keys.
    training_features = F.array_union(
        _extract_features(F.col("short_name")), _extract_features(F.col("family"))
    )
    examples = resolved.select(
        F.explode(training_features).alias("cue"), "label", F.lit(1.0).alias("weight")
    )
    unresolved = mentions.filter(~has_full_name & ~has_orcid)
    query_features = unresolved.select(
        *_MENTION_KEYS, F.explode(_extract_features(F.col("short_name"))).alias("cue")
    )
    # Most features are never queried. The prefilter keeps all or none of a feature's examples, so
    # predictions are unaffected.
    examples = HashPrefilter(query_features.select("cue")).suspects(
        examples, F.col("cue")
    )
    predicted = unresolved.join(
        predict_by_vote(query_features, _MENTION_KEYS, fit_decision_list(examples)),
        _MENTION_KEYS,
        "left",
    )
    person_id = F.coalesce("label", F.concat(F.lit("name:"), "short_name")).alias(
        "person_id"
    )
    return union_all([resolved, predicted]).select(*_MENTION_KEYS, person_id)


def _extract_mentions(works: DataFrame, signature_size: int | None) -> DataFrame:
    """Return one row per author mention, with its name keys and hashed `context`.

    The context consists of the work's signature excluding the mention's own name, every segment of
    its affiliations, and the initials of its given names if it has several.
    """
    signature = F.explode(F.array(_minhash_signature(signature_size))).alias(
        "signature"
    )
    with_signature = works.select("doi", "authors", signature)
    author_rows = with_signature.select(
        "doi", "signature", F.posexplode("authors").alias("index", "author")
    )
    author = F.col("author")
    orcid = bare_orcid(author["orcid"])
    orcid_suffix = F.upper(F.substring_index(author["orcid"], "/", -1))
    is_training_orcid = ~is_held_out(orcid) & ~is_held_out(orcid_suffix)
    affiliation_segments = flat_map(
        author["affiliations"], lambda text: F.split(text, SEGMENT_SEPARATORS)
    )
    given_names = F.regexp_extract_all(author["given"], F.lit(r"[\p{L}\p{M}-]+"), 0)
    normalized = author_rows.filter(author["family"].isNotNull()).select(
        "doi",
        "signature",
        (F.col("index") + 1).alias("author_no"),
        F.when(is_training_orcid, F.concat(F.lit("orcid:"), orcid)).alias("orcid"),
        F.coalesce(squeeze(author["family"]), author["family"]).alias("family"),
        _normalize_texts(given_names).alias("given_names"),
        _normalize_texts(affiliation_segments).alias("places"),
    )
    first_name = first_item("given_names")
    has_middle_name = F.array_size("given_names") > 1
    initials = F.array_join(
        F.transform("given_names", lambda name: F.substring(name, 1, 1)), ""
    )
    author_context = F.array_append(
        "places", F.when(has_middle_name, F.concat(F.lit("initials "), initials))
    )
    coauthor_hashes = F.array_remove("signature", F.xxhash64("family"))
    return normalized.select(
        *_MENTION_KEYS,
        "orcid",
        "family",
        first_name.alias("given"),
        F.when(has_middle_name, initials).alias("initials"),
        F.array_union(
            coauthor_hashes, _hash_texts(F.array_compact(author_context))
        ).alias("context"),
        F.when(F.length(first_name) > 1, F.concat_ws(" ", "family", first_name)).alias(
            "name"
        ),
        F.concat_ws(" ", "family", F.substring(first_name, 1, 1)).alias("short_name"),
    )


def _minhash_signature(size: int | None) -> Column:
    """Return the MinHash signature of a work's author list: its smallest family name hashes.

    For a typical work, the signature covers all names. For a consortium with thousands of authors,
    names are sampled uniformly regardless of position, and two of its works almost certainly share
    a signature hash, without generating millions of pairs.
    """
    hashes = F.array_sort(
        F.array_distinct(_hash_texts(_normalize_texts(F.col("authors.family"))))
    )
    return hashes if size is None else F.slice(hashes, 1, size)


def _normalize_texts(texts: Column) -> Column:
    return F.coalesce(F.array_compact(F.transform(texts, squeeze)), F.array())


def _hash_texts(texts: Column) -> Column:
    return F.transform(texts, lambda text: F.xxhash64(text))


def _find_frequent_contexts(mentions: DataFrame) -> DataFrame:
    """Return contexts, such as a country, too frequent to distinguish people with the same name."""
    work_contexts = mentions.select(
        "doi", F.explode("context").alias("context")
    ).distinct()
    max_works = (
        CIRCLE_WORKS + WIDESPREAD_SHARE * mentions.select("doi").distinct().count()
    )
    counts = work_contexts.groupBy(F.col("context").cast("string").alias("tie")).count()
    return counts.filter(F.col("count") > max_works)


def _resolve_full_names(mentions: DataFrame, temp_dir: str) -> DataFrame:
    """Add a person `label`: the ORCID of the mention or its cluster, or else the cluster id.

    Clusters are aggregated from names and ORCIDs only, so most contexts are shuffled just once.
    """
    common_names = materialize_to_parquet(_find_common_names(mentions), temp_dir)
    name_hash = F.xxhash64("name")
    prefilter = HashPrefilter(common_names.select(name_hash))
    candidates = skew_join(
        prefilter.suspects(mentions, name_hash), common_names, ["name"], "left"
    )
    flagged = union_all(
        [
            materialize_to_parquet(candidates, temp_dir),
            prefilter.cleared(mentions, name_hash),
        ]
    )
    name_key = F.concat(F.lit("name:"), "name")
    mention_key = F.concat_ws("|", name_key, "doi", "author_no")
    node_id = F.when(F.col("common"), mention_key).otherwise(name_key)
    flagged = flagged.withColumn("node", node_id)
    link_keys = F.array_append(F.col("context").cast("array<string>"), F.col("orcid"))
    links = flagged.filter(F.col("common")).select(
        "node", "name", F.explode(link_keys).alias("tie")
    )
    edges = skew_join(
        links, _find_frequent_contexts(mentions), ["tie"], "left_anti"
    ).select(
        F.col("node").alias("source"),
        F.concat("name", F.lit("|"), "tie").alias("target"),
    )
    nodes = flagged.groupBy("node").agg(
        F.min("orcid").alias("least"), F.max("orcid").alias("most")
    )
    clustered_nodes = materialize_to_parquet(
        add_component_id(nodes, "node", edges), temp_dir
    )
    unique_orcid = F.when(F.min("least") == F.max("most"), F.min("least"))
    component_labels = clustered_nodes.groupBy("component").agg(
        F.coalesce(unique_orcid, F.min("node")).alias("person")
    )
    node_labels = skew_join(clustered_nodes, component_labels, ["component"]).select(
        "node", "person"
    )
    labelled = skew_join(flagged, node_labels, ["node"])
    return labelled.select(
        *mentions.columns, F.coalesce("orcid", "person").alias("label")
    )


def _find_common_names(mentions: DataFrame) -> DataFrame:
    """Return full names with conflicting ORCIDs or middle initials, or with two frequent parts.

    If a family name occurs with f other given names, and the given name occurs in a fraction g of
    all other names, about f * g other people are expected to share the full name.
    """
    conflict_checks = [
        F.min(col_name) != F.max(col_name) for col_name in ("orcid", "initials")
    ]
    has_conflict = (conflict_checks[0] | conflict_checks[1]).alias("disputed")
    names = checkpointed(mentions.groupBy("name", "family", "given").agg(has_conflict))
    with_counts = names
    for name_part in ("family", "given"):
        part_counts = names.groupBy(name_part).agg(
            (F.count("*") - 1.0).alias(f"same_{name_part}")
        )
        with_counts = skew_join(with_counts, part_counts, [name_part])
    expected_collisions = (
        F.col("same_family") * F.col("same_given") / max(names.count(), 1)
    )
    common_names = with_counts.filter(
        F.col("disputed") | (expected_collisions > COMMON_NAME_THRESHOLD)
    )
    return common_names.select("name", F.lit(True).alias("common"))


def _extract_features(name: Column) -> Column:
    context_features = F.transform("context", lambda context: F.xxhash64(name, context))
    return F.array_append(context_features, F.xxhash64(name))
