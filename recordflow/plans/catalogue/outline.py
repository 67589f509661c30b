"""A slim catalogue for reports that do not need the contents of abstracts or author lists.

The merge only depends on whether these fields are null. Emptying them on read keeps their contents
out of every shuffle while preserving all links, scores and nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.plans.catalogue.merge import merge_works
from recordflow.plans.works import BIOMED, REGISTRY, Feed


def merge_slim_works(
    biomed_records: DataFrame, registry_records: DataFrame
) -> DataFrame:
    """Return the merged works, with abstracts replaced by '' and author lists by empty arrays."""
    return merge_works(*build_slim_works(biomed_records, registry_records))


def build_slim_works(
    biomed_records: DataFrame, registry_records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the biomedical and registry works with their abstracts and author lists emptied."""
    biomed = BIOMED.works(to_slim_records(BIOMED, biomed_records))
    return biomed, REGISTRY.works(to_slim_records(REGISTRY, registry_records))


def to_slim_records(feed: Feed, records: DataFrame) -> DataFrame:
    if feed is REGISTRY:
        emptied_cols = {
            "abstract": _empty_text(F.col("abstract")),
            "author": _empty_list("author"),
        }
        return records.withColumns(emptied_cols)
    abstract_path = "article.abstract.abstracttext"
    authors_path = "article.authorlist.author"
    citation = (
        F.col("medlinecitation")
        .withField(
            abstract_path, F.transform(f"medlinecitation.{abstract_path}", _empty_text)
        )
        .withField(authors_path, _empty_list(f"medlinecitation.{authors_path}"))
    )
    return records.withColumn("medlinecitation", citation)


def _empty_text(text: Column) -> Column:
    return F.when(text.isNotNull(), "")


def _empty_list(col_name: str) -> Column:
    return F.slice(col_name, 1, 0)
