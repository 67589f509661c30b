"""Command-line interface: `python -m recordflow.llm JOB` applies one operator to a Parquet table.

Every job writes to a new directory and fails before doing any work if that directory exists.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import decontamination, language, licenses, presets, repeats
from recordflow.llm.chat_templates import TEMPLATES, Template
from recordflow.llm.chats import format_chats, merge_chat_parts
from recordflow.llm.main_text import extract_main_text
from recordflow.llm.manifest import HASHED_FIELDS, read_manifest, write_manifest
from recordflow.llm.mixing import plan_mix
from recordflow.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from recordflow.llm.personal_data import detect_pii
from recordflow.llm.token_store import write_tokens
from recordflow.llm.tokenising import TextEncoder
from recordflow.llm.vector_search import quantise, top_k
from recordflow.llm.whitening import Whitening, whiten
from recordflow.session import build_session, spread
from recordflow.sources.filesystem import Location


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _parser().parse_args(argv)
    spark = spark or build_session()
    if Location(spark, arguments.output).exists():
        raise FileExistsError(f"{arguments.output} already exists.")
    result = arguments.job(spark.read.parquet(arguments.input), arguments)
    if result is not None:
        result.write.parquet(arguments.output)


def _extract_text(pages: DataFrame, _arguments: Namespace) -> DataFrame:
    """Replace each page's HTML with its main article text."""
    return extract_main_text(spread(pages)).drop("html")


def _mask_pii(docs: DataFrame, _arguments: Namespace) -> DataFrame:
    """Replace PII in each text with placeholder tags and list the detected spans."""
    with_pii = detect_pii(spread(docs))
    return with_pii.withColumn("text", F.col("masked_text")).drop("masked_text")


def _detect_licenses(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Add the license notices detected in each text."""
    return licenses.find_license_notices(spread(docs), error_rate=arguments.error_rate)


def _train_language_model(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Fit and save a language identification model on the texts with a lang label."""
    vocabulary = presets.language_vocabulary()
    model = language.fit_language_model(docs, vocabulary, arguments.per_language)
    return model.as_rows(docs.sparkSession)


def _detect_languages(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Add each text's predicted language and its probability using a saved model."""
    model_df = docs.sparkSession.read.parquet(arguments.model)
    model = language.LanguageModel.from_rows(model_df, presets.language_vocabulary())
    return language.identify_language(spread(docs), model)


def _deduplicate(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(spread(docs), SimilarityConfig(arguments.threshold))


def _remove_repeated_passages(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return repeats.remove_repeated_passages(docs, arguments.window)


def _decontaminate(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Remove passages that match test items and drop heavily contaminated documents."""
    items = docs.sparkSession.read.parquet(arguments.items)
    return decontamination.decontaminate(
        docs, items, arguments.window, arguments.max_coverage
    )


def _mix_sources(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Mix sources by weight and assign each sampled document occurrence a position in the mix."""
    weight = F.lit(arguments.other_weight)
    for source, value in arguments.weight:
        weight = F.when(F.col("source") == source, value).otherwise(weight)
    mix = plan_mix(
        docs, weight, arguments.budget_share, arguments.max_epochs, seed=arguments.seed
    )
    return mix.take(docs, "position")


def _write_token_files(docs: DataFrame, arguments: Namespace) -> None:
    """Write the texts as compressed files of token ids."""
    encoder = TextEncoder(arguments.tokenizer, arguments.end_id)
    write_tokens(docs, arguments.output, encoder, arguments.order)


def _search_embeddings(candidates: DataFrame, arguments: Namespace) -> DataFrame:
    """Find the embeddings with the highest inner product for each query."""
    queries = candidates.sparkSession.read.parquet(arguments.queries)
    columns = "vec_id", quantise(F.col("embedding"), arguments.scale).alias("vector")
    return top_k(
        queries.select(*columns), candidates.select(*columns), arguments.matches
    )


def _create_manifest(docs: DataFrame, arguments: Namespace) -> None:
    """Write a Merkle manifest of the documents and print its root hash."""
    print(write_manifest(docs, arguments.output, arguments.fields).root)


def _audit(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """List the documents that were changed, removed or added since a manifest was created."""
    manifest = read_manifest(docs.sparkSession, arguments.manifest)
    unverified_by_id = (
        manifest.audit(docs).filter("NOT verified").groupBy(F.col("doc_id").alias("id"))
    )
    version_roots = unverified_by_id.agg(F.min("version_root").alias("version_root"))
    join_condition = F.col("doc_id").eqNullSafe(F.col("id"))
    return (
        manifest.differences(docs)
        .join(version_roots, join_condition, "left")
        .drop("id")
    )


def _format_conversations(turns: DataFrame, arguments: Namespace) -> DataFrame:
    """Format conversations as text segments with loss flags and validate their turn order."""
    name_or_path = arguments.template
    chats = format_chats(
        turns,
        TEMPLATES.get(name_or_path)
        or Template.from_json(Path(name_or_path).read_text()),
    )
    return chats if arguments.in_parts else merge_chat_parts(chats)


def _whiten(rows: DataFrame, arguments: Namespace) -> DataFrame:
    """Whiten embeddings with a saved model, fitting and saving one first if none exists."""
    spark = rows.sparkSession
    if Location(spark, arguments.model).exists():
        return Whitening.from_rows(spark.read.parquet(arguments.model)).apply(rows)
    model, whitened = whiten(rows, components=arguments.components)
    model.as_rows(spark).write.parquet(arguments.model)
    return whitened


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="recordflow.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument("--output", required=True, help="new folder to write")
        return subparser.add_argument

    add_job("extract", _extract_text)
    add_job("mask", _mask_pii)

    add_arg = add_job("licenses", _detect_licenses)
    add_arg(
        "--error-rate",
        type=float,
        default=licenses.MAX_ERROR_RATE,
        help="edits per character",
    )

    add_arg = add_job("learn-languages", _train_language_model)
    add_arg(
        "--per-language",
        type=int,
        default=language.DOCUMENTS_PER_LANGUAGE,
        help="most texts",
    )

    add_arg = add_job("languages", _detect_languages)
    add_arg("--model", required=True, help="output of learn-languages")

    add_arg = add_job("deduplicate", _deduplicate)
    add_arg(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="least similarity of copies",
    )

    add_arg = add_job("repeats", _remove_repeated_passages)
    add_arg(
        "--window",
        type=int,
        default=repeats.WINDOW_BYTES,
        help="bytes in the shortest repeat",
    )

    add_arg = add_job("decontaminate", _decontaminate)
    add_arg("--items", required=True, help="Parquet table of item_id and text")
    add_arg(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="words in the shortest quote",
    )
    add_arg(
        "--max-coverage",
        type=float,
        default=0.5,
        help="drop texts with a larger share quoted",
    )

    add_arg = add_job("mix", _mix_sources)
    add_arg(
        "--weight",
        type=_parse_source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    add_arg(
        "--other-weight",
        type=float,
        default=1.0,
        help="weight of each source that is not named",
    )
    add_arg(
        "--budget-share",
        type=float,
        default=1.0,
        help="size of the mix, as a share of the input",
    )
    add_arg(
        "--max-epochs", type=float, default=1.0, help="how often a source may be used"
    )
    add_arg("--seed", type=int, default=0, help="seed of the shuffle")

    add_arg = add_job("tokens", _write_token_files)
    add_arg("--tokenizer", required=True, help="JSON file of the tokenizers library")
    add_arg("--end-id", type=int, required=True, help="id that follows each document")
    add_arg(
        "--order", default="doc_id", help="column to sort by, such as a mix's position"
    )

    add_arg = add_job("search", _search_embeddings)
    add_arg(
        "--queries",
        required=True,
        help="Parquet table of vec_id and embedding, like the input",
    )
    add_arg("--matches", type=int, default=20, help="results for each query")
    add_arg(
        "--scale",
        type=float,
        default=64.0,
        help="factor before components are rounded down",
    )

    add_arg = add_job("manifest", _create_manifest)
    add_arg(
        "--fields", nargs="+", default=HASHED_FIELDS, help="columns that a leaf covers"
    )

    add_arg = add_job("audit", _audit)
    add_arg("--manifest", required=True, help="output of manifest")

    add_arg = add_job("chats", _format_conversations)
    add_arg(
        "--template",
        default="instructions",
        help=f"{', '.join(TEMPLATES)} or a local JSON file",
    )
    add_arg(
        "--in-parts",
        action="store_true",
        help="leave very long conversations as several rows",
    )

    add_arg = add_job("whiten", _whiten)
    add_arg("--model", required=True, help="folder of the model to use, or to store")
    add_arg(
        "--components",
        type=int,
        help="leading components that a new model keeps; default: all",
    )
    return parser
