"""DOI registry feed: one work per raw, case-sensitive DOI, versioned by last indexed time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item
from recordflow.functions.titles import normalize_title
from recordflow.operators.timeline import add_lag_lead_columns
from recordflow.operators.upsert import changed_fields
from recordflow.plans.works.feed import PROVENANCE, Feed, add_provenance_columns
from recordflow.sources.formats import REGISTRY_FORMAT

TRACKED_FIELDS = ("abstract", "author", "page", "reference", "title", "volume")


class Registry(Feed):
    name = "registry"
    files = REGISTRY_FORMAT
    key_name = "doi"
    key_rule_name = "valid_DOI"
    version_name = work_version_name = "indexed_date"

    def key(self) -> Column:
        return F.col("doi")

    def version(self) -> Column:
        return F.col("indexed.date_time")

    def lookup_key(self) -> str:
        return "lower(doi)"

    def title(self) -> Column:
        return first_item("title")

    def work_columns(self) -> list[Column | str]:
        date_fields = ("deposited", "indexed", "created")
        return [
            "doi",
            self.title().alias("title"),
            normalize_title(self.title()).alias("normalized_title"),
            "type",
            F.transform("author", _build_author_struct).alias("authors"),
            "publisher",
            first_item("container_title").alias("source_name"),
            F.col("issn").alias("source_issns"),
            "abstract",
            F.col("reference").alias("references"),
            "funder",
            "language",
            "issue",
            "page",
            "volume",
            *(
                F.col(field)["date_time"].alias(f"{field}_date")
                for field in date_fields
            ),
        ]


REGISTRY = Registry()


def build_version_history(records: DataFrame) -> DataFrame:
    """Return one row per DOI version (SCD Type 2), with its validity period and changed fields.

    Only a 64-bit hash of each tracked field is shuffled, not the value itself. The hash is
    computed over the field's JSON representation, so it is sensitive to nulls and array order.
    """
    field_hashes = (
        F.xxhash64(F.to_json(F.struct(name))).alias(name) for name in TRACKED_FIELDS
    )
    content = F.struct(*PROVENANCE, F.struct(*field_hashes).alias("fields"))
    versions = (
        add_provenance_columns(records)
        .select("doi", REGISTRY.version().alias("valid_from"), content.alias("content"))
        .dropna(subset=["doi", "valid_from"])
        .groupBy("doi", "valid_from")
        .agg(F.min("content").alias("content"))
        .select("doi", "valid_from", "content.*")
    )
    return add_lag_lead_columns(versions, ["doi"], "valid_from", "fields").select(
        "doi",
        "valid_from",
        F.col("next_time").alias("valid_to"),
        F.col("position").alias("version_no"),
        "record_id",
        changed_fields(F.col("previous"), F.col("fields"), TRACKED_FIELDS).alias(
            "changed_fields"
        ),
    )


def _build_author_struct(author: Column) -> Column:
    passthrough_cols = (
        author[name].alias(name) for name in ("given", "family", "name", "orcid")
    )
    return F.struct(
        *passthrough_cols, author["affiliation"]["name"].alias("affiliations")
    )
