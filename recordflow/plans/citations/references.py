"""Analysis of registry reference lists: missing DOIs, most cited DOIs and title matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import clean_doi
from recordflow.functions.titles import distinctive, title_key
from recordflow.operators.joins import skew_join
from recordflow.operators.sketches import find_heavy_hitters
from recordflow.scratch import checkpointed

HEAVILY_CITED_SHARE = 1 / 1000


def find_missing_dois(works: DataFrame) -> DataFrame:
    """Find cited DOIs that match no work after cleaning.

    Returns each DOI's mention count, number of citing works and first citation date.
    """
    cited_dois = F.array_compact(F.transform("references.doi", clean_doi))
    mentions = works.select(
        F.lower("doi").alias("citing"),
        "created_date",
        F.explode(cited_dois).alias("cited"),
    )
    doi_stats = mentions.groupBy(F.col("cited").alias("doi")).agg(
        F.count("*").alias("mentions"),
        F.count_distinct("citing").alias("citing_works"),
        F.min("created_date").alias("first_cited"),
    )
    return doi_stats.join(
        works.select(F.lower("doi").alias("doi")).distinct(), "doi", "left_anti"
    )


def estimate_most_cited(
    works: DataFrame, min_share: float = HEAVILY_CITED_SHARE
) -> DataFrame:
    """Find DOIs that make up at least `min_share` of all references, with approximate counts."""
    mentions = works.select(F.explode("references.doi").alias("doi")).select(
        F.lower("doi")
    )
    return find_heavy_hitters(mentions, min_share).toDF(
        "doi", "estimated_mentions", "total_mentions"
    )


def link_references_by_title(works: DataFrame) -> DataFrame:
    """Match references that have a title but no DOI to other works with that title.

    Returns the number of candidates per reference, and the cited DOI if there is exactly one.
    Each title is aggregated to its work count and its min and max DOI. That is enough to identify a
    single candidate besides the citing work, without joining references to every matching work.
    """
    work_titles = works.select(distinctive(F.col("normalized_title")), F.lower("doi"))
    title_dois = checkpointed(work_titles.toDF("title", "key").distinct()).dropna()
    title_stats = title_dois.groupBy("title").agg(
        F.count("*").alias("bearers"),
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
    )
    reference = F.col("entry")
    references = (
        works.select("doi", F.posexplode("references").alias("index", "entry"))
        .filter(reference["doi"].isNull() & reference["article_title"].isNotNull())
        .select("doi", "index", title_key(reference["article_title"]).alias("title"))
        .withColumn("key", F.lower("doi"))
    )
    self_match_flags = title_dois.withColumn("own", F.lit(1))
    references = skew_join(references, self_match_flags, ["title", "key"], "left")
    joined = skew_join(references, title_stats, ["title"], "left")

    candidate_count = F.coalesce("bearers", F.lit(0)) - F.coalesce("own", F.lit(0))
    candidate_doi = F.when(F.col("least") == F.col("key"), F.col("greatest")).otherwise(
        F.col("least")
    )
    return joined.select(
        F.col("doi").alias("citing_doi"),
        (F.col("index") + 1).alias("reference_no"),
        candidate_count.alias("candidates"),
        F.when(candidate_count == 1, candidate_doi).alias("cited_doi"),
    )
