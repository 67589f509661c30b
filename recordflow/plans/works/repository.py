"""Institutional repository feed: one work per record identifier, versioned by datestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item
from recordflow.functions.dates import year_or_day
from recordflow.functions.identifiers import first_marked_doi, repository_of
from recordflow.functions.titles import normalize_title
from recordflow.operators.linking import CompletenessScorer
from recordflow.plans.works.feed import Feed
from recordflow.sources.formats import REPOSITORY_FORMAT

COPY_COMPLETENESS = CompletenessScorer({"title": 1, "authors": 1, "published_date": 1})


class Repository(Feed):
    """Repository feed. Withdrawn records have no metadata and count as updates, not deletes."""

    name = "repository"
    files = REPOSITORY_FORMAT
    key_name = "identifier"
    key_rule_name = "valid_identifier"
    version_name = work_version_name = "updated_date"

    def key(self) -> Column:
        return F.col("header.identifier")

    def version(self) -> Column:
        return F.col("header.datestamp")

    def title(self) -> Column:
        return first_item("metadata.dc.title")

    def doi(self) -> Column:
        return first_marked_doi(F.col("metadata.dc.identifier"))

    def host(self) -> Column:
        return repository_of(self.key())

    def work_columns(self) -> list[Column | str]:
        metadata = F.col("metadata.dc")
        return [
            self.key().alias("identifier"),
            self.host().alias("repository"),
            self.title().alias("title"),
            normalize_title(self.title()).alias("normalized_title"),
            metadata["creator"].alias("authors"),
            metadata["identifier"].alias("identifiers"),
            F.struct(self.doi().alias("doi")).alias("ids"),
            *(
                metadata[name].alias(name)
                for name in ("publisher", "language", "type", "rights")
            ),
            year_or_day(first_item(metadata["date"])).alias("published_date"),
            self.version().alias("updated_date"),
        ]


REPOSITORY = Repository()


def select_best_copies(works: DataFrame) -> DataFrame:
    """Select the most complete copy per DOI, breaking ties by recency, then lowest identifier."""
    sort_key = F.struct(
        (-COPY_COMPLETENESS.of_row()).alias("gaps"),
        F.col("updated_date").isNull().alias("undated"),
        (-F.unix_micros("updated_date")).alias("age"),
        "identifier",
        "repository",
    )
    best_per_repository = (
        works.select("ids.doi", "repository", sort_key.alias("copy"))
        .filter(F.col("doi").isNotNull())
        .groupBy("doi", "repository")
        .agg(F.min("copy").alias("copy"), F.count("*").alias("copies"))
    )
    best_copy = F.min("copy")
    return best_per_repository.groupBy("doi").agg(
        best_copy["identifier"].alias("identifier"),
        best_copy["repository"].alias("repository"),
        (-best_copy["gaps"]).alias("completeness"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("repositories"),
    )
