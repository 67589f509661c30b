"""Write a corpus as binary files of token ids, and read it back.

Tasks write files in the `plane_format` format directly to the target directory, then Spark commits
a Parquet `manifest` listing them. Only files in the manifest are read, and each task attempt uses
unique file names, so a failed or retried task can leave orphan files but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.arrays import lengths_to_offsets, pack_binary, find_run_offsets
from recordflow.llm.plane_format import BLOCK_SIZE, Layout, PlaneReader, PlaneWriter
from recordflow.llm.texts import broadcast_with_code, iter_slices, sanitise_text
from recordflow.llm.tokenising import TextEncoder
from recordflow.operators.totals import add_prefix_sums
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.session import get_target_parallelism
from recordflow.sources.filesystem import Location, create_file, open_file

MANIFEST_NAME = "manifest"
TOKENS_PER_FILE = 2**27

_SLICE_BYTES = 2**22
_TOKENS_PER_BATCH = 2**20


def write_tokens(
    docs_df: DataFrame,
    path: str,
    encoder: TextEncoder,
    order_by: str = "doc_id",
    block_size: int = BLOCK_SIZE,
    plane_bits: int = 8,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise each `text` in full and write a new corpus to `path`, ascending by `order_by`.

    Files roll over at a document boundary once they hold `file_tokens` ids. The manifest lists each
    `file`, its `n_tokens` and its `start` offset in the global token sequence.

    A null or empty text is stored as just the end id. Every row is written, including duplicates.
    Ties in `order_by` are broken by a hash of id and text, and nulls sort last. An empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    corpus_uri = Location(spark, path).uri
    layout = Layout(block_size, encoder.id_bits, plane_bits)
    if Location(spark, f"{corpus_uri}/{MANIFEST_NAME}").exists():
        raise FileExistsError(f"{path} already holds a corpus.")
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_chunks = (
            (
                batch["doc_id"][chunk],
                *broadcast_encoder.value.encode(batch["text"][chunk]),
            )
            for batch in batches
            for chunk in iter_slices(batch["text"], min(_SLICE_BYTES, file_tokens))
        )
        return _write_files(encoded_chunks, corpus_uri, layout, file_tokens)

    texts_df = docs_df.select(
        F.col(order_by).alias("place"),
        F.col("doc_id").cast("long"),
        sanitise_text().alias("text"),
    )
    sort_keys = F.asc_nulls_last("place"), "tie"
    partitioned_df = texts_df.withColumn(
        "tie", F.xxhash64("doc_id", "text")
    ).repartitionByRange(*sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    with temporary_folder(spark, "tokens") as scratch_dir:
        files_df = materialize_to_parquet(
            sorted_df.mapInArrow(write_partition, "file string, n_tokens long"),
            scratch_dir,
        )
        manifest_df = add_prefix_sums(
            files_df, ["file"], {"start": F.col("n_tokens")}, scratch_dir
        )
        manifest_df.write.parquet(f"{corpus_uri}/{MANIFEST_NAME}")


def stored_order(df: DataFrame) -> Column:
    """Return a `stored_order` column that sorts rows by their position in the source Parquet files.

    Spark writes a sorted table to files in order, but reads the largest files first. Rows from any
    other source keep their partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        sort_key = F.struct(
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        )
        df.select(sort_key)
    except AnalysisException:
        sort_key = F.monotonically_increasing_id()
    return sort_key.alias("stored_order")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    `ids` is a single binary value of little-endian unsigned 32-bit integers.
    """
    corpus_uri = Location(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{corpus_uri}/{entry['file']}") as file:
                    yield from _documents(PlaneReader(file), entry["start"])

    manifest_df = spark.read.parquet(f"{corpus_uri}/{MANIFEST_NAME}").repartition(
        get_target_parallelism(spark)
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_files(
    chunks: Iterator[tuple], corpus_uri: str, layout: Layout, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    for file_idx, first_chunk in enumerate(chunks):
        file_name = f"{TaskContext.get().partitionId():010d}-{file_idx:06d}-{uuid.uuid4().hex}.planes"
        with create_file(f"{corpus_uri}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                writer.add(*chunk)
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
        yield pa.record_batch({"file": [file_name], "n_tokens": [writer.n_tokens]})


def _documents(reader: PlaneReader, file_start: int) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(reader.documents["n_tokens"].to_numpy())
    for start, end in pairwise(find_run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)):
        ids = pack_binary(
            reader.read(offsets[start], offsets[end]),
            offsets[start : end + 1] - offsets[start],
        )
        doc_metadata = reader.documents[start:end].add_column(
            1, "start", [file_start + offsets[start:end]]
        )
        yield from doc_metadata.append_column("ids", ids).to_batches()
