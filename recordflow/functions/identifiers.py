"""Parsing and normalisation of the DOIs, ORCIDs, repository identifiers and URLs in the feeds."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item, find_first
from recordflow.functions.text import null_if_empty

# DOI resolver hosts: the public resolver and a placeholder used in offline data.
RESOLVER_HOSTS = ("doi.org", "doi.example")
# DOIs extracted from repository identifiers are truncated to this many characters.
MAX_DOI_LENGTH = 1000

_RESOLVER_PATTERN = f"(?:{'|'.join(map(re.escape, RESOLVER_HOSTS))})/"
RESOLVER_URL_PATTERN = rf"\Ahttps://{_RESOLVER_PATTERN}"
_DOI_PREFIX_PATTERN = rf"(?i)\A(?:doi:|https://{_RESOLVER_PATTERN})"
_DOI_VARIANTS_PATTERN = rf"\A *(?:doi:|info:doi/|https?://(?:dx\.)?{_RESOLVER_PATTERN})? *(10\.\d{{4,9}}/\S+) *\z"


def clean_doi(text: Column) -> Column:
    """Extract the bare lower-case DOI from any common format, or null if the text is not a DOI."""
    return null_if_empty(F.regexp_extract(F.lower(text), _DOI_VARIANTS_PATTERN, 1))


def first_normalised_doi(identifiers: Column) -> Column:
    """Return the first identifier that is a DOI in any supported format, normalised."""
    return first_item(F.array_compact(F.transform(identifiers, clean_doi)))


def first_marked_doi(identifiers: Column) -> Column:
    """Return the first identifier with a 'doi:' or resolver prefix, unprefixed and lower-cased."""
    prefixed_doi = find_first(
        identifiers, lambda identifier: identifier.rlike(_DOI_PREFIX_PATTERN)
    )
    return F.lower(
        F.substring(
            F.regexp_replace(prefixed_doi, _DOI_PREFIX_PATTERN, ""), 1, MAX_DOI_LENGTH
        )
    )


def work_key(doi: Column, pmid: Column) -> Column:
    """Build a work's catalogue key: its lower-cased DOI, falling back to 'pmid:<pmid>'."""
    return F.coalesce(F.lower(doi), F.concat(F.lit("pmid:"), pmid.cast("string")))


def repository_of(identifier: Column) -> Column:
    """Extract the lower-cased host from 'oai:HOST:ID' or 'HOST:ID'."""
    return F.lower(F.regexp_extract(identifier, r"\A(?:oai:)?([^:]*)", 1))


def host_of(url: Column) -> Column:
    """Extract the lower-cased host from a URL, or null if it does not contain '://'."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))
    )


def bare_orcid(orcid: Column) -> Column:
    """Normalise a bare or URL-form ORCID to its upper-case id, or null if the result is empty."""
    return null_if_empty(F.upper(F.trim(F.substring_index(orcid, "/", -1))))
