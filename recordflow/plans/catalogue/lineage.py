"""Record-level lineage: the catalogue works each landed record maps to, or why it was dropped.

Only ids, keys and versions are shuffled. Per-key values are aggregated and joined back instead of
using a window, which copes with a hot key holding a third of all records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import work_key
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_with_label
from recordflow.plans.catalogue.merge import select_best_links, build_scored_keys
from recordflow.plans.catalogue.outline import build_slim_works
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.scratch import checkpointed


def trace(biomed_records: DataFrame, registry_records: DataFrame) -> DataFrame:
    """Return each record's `fate`, the `current_record_id` of its key, and its `work_keys`.

    `fate` is the first outcome that applies: 'no_key'; 'repeat', if a lower id has the same key and
    version; 'superseded', if another record is current; 'published', if its work is in a catalogue
    row; otherwise 'outranked'. `work_keys` covers all of its merge candidates, selected or not.
    """
    works = build_slim_works(biomed_records, registry_records)
    biomed, registry = map(checkpointed, build_scored_keys(*works))
    best_links = checkpointed(
        select_best_links(biomed, registry).select("pmid", "registry_doi")
    )
    key_mappings = {
        REGISTRY: registry.select(
            "registry_doi", F.array("registry_key").alias("work_keys")
        ),
        BIOMED: _map_pmids_to_work_keys(biomed, registry),
    }
    records = {REGISTRY: registry_records, BIOMED: biomed_records}
    outcomes = {
        feed.name: _classify_record_outcomes(
            feed, records[feed], key_mappings[feed], best_links
        )
        for feed in records
    }
    return union_with_label(outcomes, "source")


def _map_pmids_to_work_keys(biomed: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each pmid to its DOI, else to unmatched registry works with its title, else to itself."""
    biomed_dois = biomed.select(F.col("biomed_key").alias("registry_key")).distinct()
    biomed_titles = (
        biomed.select(F.col("biomed_title").alias("registry_title")).dropna().distinct()
    )
    unmatched_registry = skew_join(registry, biomed_dois, ["registry_key"], "left_anti")
    title_groups = skew_join(
        unmatched_registry, biomed_titles, ["registry_title"]
    ).groupBy("registry_title")
    keys_by_title = title_groups.agg(F.sort_array(F.collect_set("registry_key")))
    joined = skew_join(
        biomed, keys_by_title.toDF("biomed_title", "by_title"), ["biomed_title"], "left"
    )
    fallback_keys = F.array(work_key(F.col("biomed_key"), F.col("pmid")))
    return joined.select(
        "pmid", F.coalesce("by_title", fallback_keys).alias("work_keys")
    )


def _classify_record_outcomes(
    feed: Feed, records: DataFrame, key_mapping: DataFrame, best_links: DataFrame
) -> DataFrame:
    key_version = F.struct(
        feed.key().alias("key"), feed.version().alias("version")
    ).alias("pair")
    keyed_records = records.select("record_id", key_version, feed.key().alias("key"))
    versions = (
        keyed_records.dropna(subset="key")
        .groupBy("pair")
        .agg(F.min("record_id").alias("first"))
    )
    current_id = F.max(F.struct("pair.version", "first"))["first"].alias(
        "current_record_id"
    )
    published = (
        best_links.select(key_mapping.columns[0], F.lit(True))
        .toDF("key", "is_published")
        .distinct()
    )
    key_summary = (
        versions.groupBy("pair.key")
        .agg(current_id)
        .join(key_mapping.toDF("key", "work_keys"), "key")
    )

    enriched = skew_join(keyed_records, versions, ["pair"], "left")
    enriched = skew_join(
        enriched,
        key_summary.join(published, "key", "left"),
        ["key"],
        "left",
        ["record_id"],
    )
    outcome = (
        F.when(F.col("key").isNull(), "no_key")
        .when(F.col("record_id") != F.col("first"), "repeat")
        .when(F.col("record_id") != F.col("current_record_id"), "superseded")
        .when(F.col("is_published"), "published")
        .otherwise("outranked")
    )
    work_keys = F.coalesce("work_keys", F.array()).alias("work_keys")
    return enriched.select(
        "record_id", outcome.alias("fate"), "current_record_id", work_keys
    )
