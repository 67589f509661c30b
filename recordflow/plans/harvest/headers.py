"""Extract the response headers of fetched pages as typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECLARED_HEADERS = {
    "content-type": "string",
    "content-length": "bigint",
    "content-language": "string",
    "server": "string",
    "retry-after": "bigint",
}

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"


def extract_declared_headers(pages: DataFrame) -> DataFrame:
    """Select `doi` and one column per declared header."""
    return pages.select("doi", *map(declared_header, DECLARED_HEADERS))


def declared_header(name: str) -> Column:
    """Return a header cast to its declared type. Numeric headers are null unless plain digits."""
    value = F.col("headers")[name]
    data_type = DECLARED_HEADERS[name]
    if data_type != "string":
        value = F.when(value.rlike(_INTEGER_PATTERN), value).cast(data_type)
    return value.alias(name.replace("-", "_"))
