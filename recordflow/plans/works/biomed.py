"""Biomedical index feed: one work per pmid, versioned by last revision date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.arrays import (
    clean_distinct,
    first_item,
    find_first,
    join_non_null,
)
from recordflow.functions.dates import date_from_parts, utc_midnight
from recordflow.functions.text import whole_number
from recordflow.functions.titles import normalize_title
from recordflow.plans.works.feed import Feed
from recordflow.sources.formats import BIOMED_FORMAT

# Maps each string identifier column to its ID type in the biomedical index.
TEXT_ID_TYPES = {"pmcid": "pmc", "pii": "pii", "mid": "mid", "doi": "doi"}
PMID_TYPE = "pubmed"


class BiomedFeed(Feed):
    name = "biomed"
    files = BIOMED_FORMAT
    key_name = "pmid"
    key_rule_name = "valid_pmid"
    version_name = "revised_date"
    work_version_name = "updated_date"

    def key(self) -> Column:
        return _citation_field("pmid._value")

    def version(self) -> Column:
        return date_from_parts(_citation_field("daterevised"))

    def version_time(self) -> Column:
        return utc_midnight(self.version())

    def title(self) -> Column:
        return _citation_field("article.articletitle")

    def article_ids(self, id_type: str) -> Column:
        """Return the record's own article IDs of the given type, in source order."""
        ids = F.col("pubmeddata.articleidlist.articleid")
        return F.filter(ids, lambda entry: entry["_idtype"] == id_type)["_value"]

    def doi(self) -> Column:
        return self._text_id("doi")

    def identifiers(self) -> list[Column]:
        """Return the record's first article ID of each type."""
        pmid = whole_number(first_item(self.article_ids(PMID_TYPE)))
        return [
            pmid.alias("pmid"),
            *(self._text_id(name).alias(name) for name in TEXT_ID_TYPES),
        ]

    def dates(self) -> list[Column]:
        pub_date = _citation_field("article.journal.journalissue.pubdate")
        return [
            date_from_parts(pub_date).alias("publication_date"),
            date_from_parts(_citation_field("datecompleted")).alias("created_date"),
            self.version().alias("updated_date"),
        ]

    def main_subject(self) -> Column:
        """Return the ID of the record's first MeSH heading flagged as a major topic."""
        headings = _citation_field("meshheadinglist.meshheading.descriptorname")
        return find_first(headings, lambda heading: heading["_majortopicyn"] == "Y")[
            "_ui"
        ]

    def work_columns(self) -> list[Column | str]:
        journal = _citation_field("article.journal")
        issns = F.array(
            journal["issn"]["_value"], _citation_field("medlinejournalinfo.issnlinking")
        )
        pub_types = _citation_field(
            "article.publicationtypelist.publicationtype._value"
        )
        return [
            self.key().alias("pmid"),
            F.struct(*self.identifiers()).alias("ids"),
            self.title().alias("title"),
            normalize_title(self.title()).alias("normalized_title"),
            join_non_null(_citation_field("article.abstract.abstracttext"), " ").alias(
                "abstract"
            ),
            first_item(pub_types).alias("type"),
            F.transform(
                _citation_field("article.authorlist.author"), _build_author_struct
            ).alias("authors"),
            journal["title"].alias("source_title"),
            clean_distinct(issns).alias("source_issns"),
            *(
                journal["journalissue"][name].alias(name)
                for name in ("volume", "issue")
            ),
            F.transform(
                "pubmeddata.referencelist.reference", _build_reference_struct
            ).alias("references"),
            *self.dates(),
        ]

    def _text_id(self, name: str) -> Column:
        return F.lower(first_item(self.article_ids(TEXT_ID_TYPES[name])))


BIOMED = BiomedFeed()


def extract_cited_id(reference: Column, id_type: str) -> Column:
    """Return the first ID of the given type from an element of a work's `references`."""
    return find_first(reference["ids"], lambda entry: entry["id_type"] == id_type)[
        "id_value"
    ]


def _citation_field(path: str) -> Column:
    return F.col(f"medlinecitation.{path}")


def _build_author_struct(author: Column) -> Column:
    affiliations = F.array_compact(author["affiliationinfo"]["affiliation"])
    return F.struct(
        author["forename"].alias("given"),
        author["lastname"].alias("family"),
        author["initials"].alias("initials"),
        F.coalesce(affiliations, F.array()).alias("affiliations"),
    )


def _build_reference_struct(reference: Column) -> Column:
    def build_id_struct(entry: Column) -> Column:
        return F.struct(
            entry["_idtype"].alias("id_type"), entry["_value"].alias("id_value")
        )

    ids = F.transform(reference["articleidlist"]["articleid"], build_id_struct)
    return F.struct(reference["citation"].alias("citation"), ids.alias("ids"))
