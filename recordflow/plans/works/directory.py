"""Open-access article directory: a full refresh from each dump, with flattening only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.scratch import temporary_folder
from recordflow.sources.deliveries import read_raw_files
from recordflow.sources.filesystem import Location, is_task_accessible
from recordflow.sources.formats import DIRECTORY_FORMAT, is_record
from recordflow.sources.listing import list_files
from recordflow.sources.splits import SPLIT_BYTES, extract_from_listed_files
from recordflow.sources.store import Table, Warehouse

ARTICLES_TABLE = "directory_articles"

# Maps each column of the articles table to its source field path.
ARTICLE_PATHS = {
    "article_id": "header.identifier",
    "datestamp": "header.datestamp",
    "categories": "header.setspec",
    "title": "metadata.dc.title",
    "identifiers": "metadata.dc.identifier",
    "publication_date": "metadata.dc.date",
    "related_links": "metadata.dc.relation",
    "description": "metadata.dc.description",
    "authors": "metadata.dc.creator",
    "publisher": "metadata.dc.publisher",
    "type": "metadata.dc.type",
    "subjects": "metadata.dc.subject",
    "languages": "metadata.dc.language",
    "source": "metadata.dc.source",
}


def articles(files: DataFrame) -> DataFrame:
    """Return one row per record in the dump, keeping duplicates and null identifiers."""
    return _parse_articles(DIRECTORY_FORMAT.cut(files))


def load_directory(
    input_dir: str, warehouse: Warehouse, split_bytes: int = SPLIT_BYTES
) -> Table:
    """Overwrite the articles table with the records from the XML files in `input_dir`.

    A dump may be a single very large file. If tasks can open the files directly, large files are
    split and read in parallel.
    """
    spark = warehouse.spark
    table = warehouse.table(ARTICLES_TABLE)
    dump = Location(spark, input_dir)
    with temporary_folder(spark, "dump") as temp_dir:
        if dump.size() > split_bytes and is_task_accessible(dump.uri):
            files = list_files(spark, input_dir, temp_dir)
            table.replace(
                _parse_articles(
                    extract_from_listed_files(
                        files, DIRECTORY_FORMAT, temp_dir, split_bytes
                    )
                )
            )
        else:
            table.replace(articles(read_raw_files(spark, input_dir)))
    return table


def _parse_articles(raw_records: DataFrame) -> DataFrame:
    columns = (F.col(path).alias(name) for name, path in ARTICLE_PATHS.items())
    return DIRECTORY_FORMAT.parsed(raw_records.filter(is_record())).select(*columns)
