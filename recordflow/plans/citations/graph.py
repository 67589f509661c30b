"""The citation graph over the works in either source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.identifiers import work_key
from recordflow.operators.graphs import page_rank
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all
from recordflow.plans.works.biomed import PMID_TYPE, extract_cited_id
from recordflow.scratch import checkpointed

RANK_ITERATIONS = 20
DAMPING = 0.85


@dataclass(frozen=True)
class CitationGraph:
    """Works from both sources, projected to their key, pmid and the lookup IDs they reference."""

    works: DataFrame

    @classmethod
    def of(cls, registry_works: DataFrame, biomed_works: DataFrame) -> "CitationGraph":
        registry = registry_works.select(
            F.lower("doi").alias("work_key"),
            F.transform(
                "references.doi", lambda doi: _key_lookup_id(F.lower(doi))
            ).alias("pointers"),
        )
        biomed = biomed_works.select(
            work_key(F.col("ids.doi"), F.col("pmid")).alias("work_key"),
            F.transform("references", _biomed_reference_lookup_id).alias("pointers"),
            "pmid",
        )
        distinct_cited_ids = F.array_distinct(F.array_compact("pointers"))
        works = union_all([registry, biomed]).withColumn("pointers", distinct_cited_ids)
        return cls(checkpointed(works))

    def nodes(self) -> DataFrame:
        return self.works.select("work_key").distinct()

    def edges(self) -> DataFrame:
        """Return distinct citations between different known works, flagged by source."""
        lookup_ids = F.array_compact(
            F.array(_key_lookup_id(F.col("work_key")), _pmid_lookup_id(F.col("pmid")))
        )
        id_mapping = self.works.select(F.explode(lookup_ids), "work_key").toDF(
            "pointer", "cited_key"
        )
        references = self.works.select(
            F.col("work_key").alias("citing_key"),
            F.col("pmid").isNull().alias("in_registry"),
            F.explode("pointers").alias("pointer"),
        )
        return (
            skew_join(references, id_mapping.distinct(), ["pointer"])
            .filter(F.col("citing_key") != F.col("cited_key"))
            .groupBy("citing_key", "cited_key")
            .agg(
                F.max("in_registry").alias("in_registry"),
                (~F.min("in_registry")).alias("in_biomed"),
            )
        )

    def counts(self) -> DataFrame:
        """Return the in-degree (`cited_by`) and out-degree (`cites`) of every work."""
        endpoints = F.posexplode(F.array("cited_key", "citing_key")).alias(
            "end", "work_key"
        )
        return (
            union_all([self.edges().select(endpoints), self.works.select("work_key")])
            .groupBy("work_key")
            .agg(
                F.count_if(F.col("end") == 0).alias("cited_by"),
                F.count_if(F.col("end") == 1).alias("cites"),
            )
        )

    def ranks(
        self, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
    ) -> DataFrame:
        """Compute the PageRank `score` of every work. Scores sum to 1."""
        edges = self.edges().select("citing_key", "cited_key").toDF("source", "target")
        scores = page_rank(self.nodes().toDF("node"), edges, iterations, damping)
        return scores.withColumnRenamed("node", "work_key")


def _key_lookup_id(key: Column) -> Column:
    return F.concat(F.lit("key "), key)


def _pmid_lookup_id(pmid: Column) -> Column:
    return F.concat(F.lit("pmid "), pmid.cast("string"))


def _biomed_reference_lookup_id(reference: Column) -> Column:
    doi = F.lower(extract_cited_id(reference, "doi"))
    return F.coalesce(
        _key_lookup_id(doi), _pmid_lookup_id(extract_cited_id(reference, PMID_TYPE))
    )
