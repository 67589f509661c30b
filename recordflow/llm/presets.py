"""Default operator settings shared by the queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.mixing import MixPlan, plan_mix
from recordflow.llm.segmentation import Vocabulary
from recordflow.llm.token_store import read_tokens, write_tokens
from recordflow.llm.tokenising import TextEncoder
from recordflow.scratch import create_session_dir

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE, MAX_EPOCHS = 1.5, 2.0

TOKEN_FOLDER_CONF_KEY = "spark.recordflow.tokens.folder"


def language_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_ranks(_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir))


def load_text_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    return TextEncoder(_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("source_rank") % len(SOURCE_WEIGHTS)]
    return plan_mix(docs, weight, BUDGET_SHARE, MAX_EPOCHS)


def write_and_read_back_tokens(docs: DataFrame, order: str = "doc_id") -> DataFrame:
    """Write token files, then read them back and return each document's location and checksum.

    Files are written to the directory configured in `spark.recordflow.tokens.folder`. If it is
    unset, they go to a shared directory that exists for the lifetime of the application.
    """
    spark = docs.sparkSession
    folder = spark.conf.get(TOKEN_FOLDER_CONF_KEY, None) or create_session_dir(
        spark, "corpus"
    )
    write_tokens(docs, folder, load_text_encoder(), order)
    return (
        read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _tokenizer_path(name: str, folder: str | None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)
