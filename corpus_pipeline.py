"""Pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Stage output is materialized as Parquet, so losing an executor never recomputes an earlier stage.

Every stage processes texts in full, regardless of length, and returns no rows for empty input. All
stages except the last leave rows unmodified and pass through extra columns of any name.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import presets
from recordflow.llm.decontamination import decontaminate
from recordflow.llm.language import fit_language_model, filter_by_language_score
from recordflow.llm.near_duplicates import drop_near_duplicates
from recordflow.llm.token_store import stored_order
from recordflow.scratch import create_session_dir, materialize_to_parquet
from recordflow.session import spread
from recordflow.sources.filesystem import Location
from recordflow.sources.tables import read_table

logger = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the `lang` labels and drop texts that match none of the languages.

    Null texts, texts without letters and texts tied between two languages are dropped. Duplicates
    and rows with a null `lang` or id are scored like any other row. If no row has a `lang`, there
    is no training data, so all texts containing a letter are kept and a warning is logged.
    """
    model = fit_language_model(docs, presets.language_vocabulary())
    if model.languages:
        return filter_by_language_score(docs, model)
    logger.warning(
        "No document has a lang to learn from, so none is dropped for its language."
    )
    return docs.filter(F.col("text").rlike(r"\p{L}"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Rows sharing an id are kept once, and rows with a
    null id are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item, leaving the rest unchanged.

    The coverage threshold is zero because the text around a quoted question often contains its
    answer. Filtering depends only on the text, so duplicates get the same outcome. Null and empty
    texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Rows are interleaved so that every contiguous range has the target proportions. A null source
    counts as a separate source, and documents without words are dropped. Duplicate rows are
    sampled together, and ties are broken by row hash, so the result is deterministic.
    """
    return presets.plan_standard_mix(docs).take_in_order(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids and return its doc_id, start, n_tokens and ids_crc32.

    Rows keep their input file order, which is the mix order. Duplicates and rows with a null id are
    written like any other row. A null or empty text is encoded as just the end-of-text token.
    """
    return presets.write_and_read_back_tokens(
        docs.select("doc_id", "text", stored_order(docs)), "stored_order"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    If `work_dir` is given, each stage is checkpointed there under its name, and a rerun with the
    same directory resumes after the last completed stage. Use a new directory for new input.
    """
    work_dir = work_dir or create_session_dir(spark, "pipeline")
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        if success_markers := Location(spark, stage_dir).glob("*/_SUCCESS"):
            docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
        else:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), stage_dir)
    return docs
