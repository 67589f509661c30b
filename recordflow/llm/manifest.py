"""Merkle manifest of a dataset: a root hash over all rows, plus an inclusion proof for each row.

Each source has a Merkle tree over its rows, and a top-level tree combines the sources' subroots.
Trees are built bottom-up in tiers of aligned blocks, so no task holds more than one block, even for
the largest source. A top-down pass then gives each leaf block the sibling hashes up to the root.

The manifest is a persistent data structure. Each changed leaf creates its own version by path
copying: its ancestors are copied and all other nodes are shared. This happens first within the
leaf's block, then per row along the block's path. Each version has a root, but versions are never
collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from recordflow.llm.hash_blocks import PROOF_STEP_TYPE, MerkleBlock, TreeShape
from recordflow.operators.joins import skew_join, anti_join
from recordflow.operators.totals import add_prefix_sums
from recordflow.scratch import temporary_folder, materialize_to_parquet

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK_KEY_COLUMNS = ["tree", "block"]
_PROOF_COLUMNS_SCHEMA = pa.schema(
    {"proof": pa.list_(PROOF_STEP_TYPE), "copies": pa.list_(pa.string())}
)


def leaf_digest(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof, which is all it takes to verify a row."""
    return F.aggregate(proof, leaf, _apply_proof_step)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: its `root` hash, `leaves`, and proof `paths` from leaf blocks to the root."""

    root: str | None
    fields: tuple[str, ...]
    shape: TreeShape
    leaves: DataFrame
    paths: DataFrame

    def proofs(self) -> DataFrame:
        """Return each leaf's `doc_id`, `source`, `position`, `leaf`, `subroot`, `root` and `proof`.

        A proof has one step per tree level, holding the `left` and `right` sibling hashes.
        """
        unchanged_leaves = self.leaves.withColumn("found", F.col("digest"))
        return self._opened(unchanged_leaves).drop("found", "copies")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each leaf against a later snapshot of the dataset, adding the results to `proofs`.

        `found` is the digest of the row with the leaf's id. If it differs from the leaf, `copies`
        lists the nodes recomputed for that single change, from the leaf up; otherwise it is empty.
        `version_root` is that version's root, and `verified` is true if it matches the manifest's.

        For duplicate ids, including null, an unchanged row is preferred, then the row with the
        smallest digest. If no row matches, `found` and `version_root` are null and `verified` is false.
        """
        proofs_df = self._opened(self._found_in(docs))
        copies = F.col("copies")
        extended_copies = F.aggregate(
            F.slice("proof", F.size(copies), F.size("proof")),
            copies,
            lambda acc, step: F.array_append(
                acc, _apply_proof_step(F.element_at(acc, -1), step)
            ),
        )
        copies_to_root = F.when(F.size(copies) > 0, extended_copies).otherwise(copies)
        unchanged_root = F.when(F.col("found").isNotNull(), F.col("root"))
        root = F.coalesce(F.try_element_at(copies, F.lit(-1)), unchanged_root)
        audit_columns = {
            "version_root": root,
            "verified": root.eqNullSafe(F.col("root")),
        }
        return proofs_df.withColumn("copies", copies_to_root).withColumns(audit_columns)

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct `doc_id` and `digest` of added or changed rows, which match no leaf."""
        digests = docs.select(
            "doc_id", leaf_digest(self.fields).alias("digest")
        ).distinct()
        return anti_join(digests, self.leaves.select("digest").distinct(), ["digest"])

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id`, including null, whose rows in a later snapshot differ from its leaves.

        `missing` counts leaves without a row, and `extra` counts rows without a leaf. `fault` is
        'removed', 'added', or 'changed' if both occur. Rows are compared as multisets, which detects
        a tampered row sharing its id with an intact one, as well as an added or removed duplicate.
        The result is empty if and only if the snapshot holds exactly the rows the root covers.
        """
        current_digests = docs.select("doc_id", leaf_digest(self.fields), F.lit(1))
        signed_counts = self.leaves.select(
            "doc_id", "digest", F.lit(-1).alias("surplus")
        ).union(current_digests)
        net_counts = signed_counts.groupBy("doc_id", "digest").agg(
            F.sum("surplus").alias("surplus")
        )
        surplus, zero = F.col("surplus"), F.lit(0)
        missing, extra = (
            F.sum(F.greatest(delta, zero)) for delta in (-surplus, surplus)
        )
        change_type = (
            F.when(extra == 0, "removed")
            .when(missing == 0, "added")
            .otherwise("changed")
        )
        mismatches_by_id = net_counts.where(surplus != 0).groupBy("doc_id")
        return mismatches_by_id.agg(
            change_type.alias("fault"), missing.alias("missing"), extra.alias("extra")
        )

    def _found_in(self, docs: DataFrame) -> DataFrame:
        join_key = F.struct("doc_id").alias("id")
        digest = leaf_digest(self.fields).alias("digest")
        current_digests = materialize_to_parquet(
            docs.select(join_key, digest).distinct()
        )
        min_digests = current_digests.groupBy("id").agg(F.min("digest").alias("least"))
        exact_lookup = current_digests.withColumn("same", F.col("digest"))
        leaves = skew_join(
            self.leaves.select("*", join_key), exact_lookup, ["id", "digest"], "left"
        )
        leaves = skew_join(leaves, min_digests, ["id"], "left")
        return leaves.withColumn("found", F.coalesce("same", "least"))

    def _opened(self, leaves: DataFrame) -> DataFrame:
        blocks = _blocks(leaves, self.shape, "doc_id", "found").join(
            self.paths, _BLOCK_KEY_COLUMNS
        )
        return _open(blocks, self.shape).select(
            "doc_id",
            "tree.source",
            "position",
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            "found",
            "copies",
        )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = HASHED_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash the `fields` of every row and write a manifest to `folder`, which must not contain one.

    Each source's leaves are sorted by `doc_id`. Until one node remains, each group of `arity`
    consecutive nodes (the last may be smaller) gets a parent: the SHA-256 of their concatenated hex
    digests. The subroots, in byte order of their sources, are combined into the root the same way.

    Null sources and ids sort first, and null hashes differently from any string. Rows with the same
    id are sorted by digest, and each duplicate row gets its own leaf. Texts are read once, in full.
    An empty table has no root. Other columns are ignored, and no digest depends on `shape.height`.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, "manifest") as scratch_dir:
        # The serial number breaks ties, so even identical rows can be sorted across several tasks.
        hashed = docs.select(
            F.struct(F.col("source").cast("string").alias("source")).alias("tree"),
            "doc_id",
            leaf_digest(fields).alias("digest"),
            F.monotonically_increasing_id().alias("serial"),
        )
        sort_keys = ["doc_id", "digest", "serial"]
        leaves = _placed(
            materialize_to_parquet(hashed, scratch_dir), sort_keys, scratch_dir
        ).drop("serial")
        leaves.write.parquet(f"{folder}/leaves")
        stored_leaves = spark.read.schema(leaves.schema).parquet(f"{folder}/leaves")
        lower_tiers, subroots = _build_tiers(stored_leaves, shape, scratch_dir)

        sources = subroots.select(
            F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest"
        )
        sources = materialize_to_parquet(
            _placed(sources, ["source"], scratch_dir), scratch_dir
        )
        upper_tiers, roots = _build_tiers(sources, shape, scratch_dir)

        empty_proof = F.array().cast(
            from_arrow_schema(_PROOF_COLUMNS_SCHEMA)["proof"].dataType
        )
        root_proofs = roots.select("tree", "position", empty_proof.alias("proof"))
        source_proofs = _propagate_proofs(root_proofs, upper_tiers, shape).join(
            sources, ["tree", "position"]
        )
        subroot_proofs = source_proofs.selectExpr(
            "source AS tree", "0L AS position", "proof", "digest AS subroot"
        )
        paths = _propagate_proofs(subroot_proofs, lower_tiers[1:], shape)
        paths.withColumnRenamed("position", "block").write.parquet(f"{folder}/paths")

        # Write the summary last as a commit marker, so any readable manifest is complete.
        roots.agg(
            F.max("digest").alias("root"),
            F.lit(list(fields)).alias("fields"),
            F.lit(shape.arity).alias("arity"),
            F.lit(shape.height).alias("height"),
        ).write.parquet(f"{folder}/summary")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    root, fields, arity, height = spark.read.parquet(f"{folder}/summary").first()
    leaves, paths = (
        spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "paths")
    )
    return Manifest(root, tuple(fields), TreeShape(arity, height), leaves, paths)


def _apply_proof_step(digest: Column, step: Column) -> Column:
    return F.sha2(F.concat(step["left"], digest, step["right"]), 256)


def _placed(nodes: DataFrame, sort_keys: list[str], scratch_dir: str) -> DataFrame:
    """Add each node's `position` within its tree, and that tree's node count as `width`."""
    ranked = add_prefix_sums(
        nodes, ["tree", *sort_keys], {"rank": F.lit(1)}, scratch_dir
    )
    tree_stats = ranked.groupBy("tree").agg(
        F.min("rank").alias("first"), F.count("*").alias("width")
    )
    joined = skew_join(ranked, tree_stats, ["tree"])
    return joined.withColumn("position", F.col("rank") - F.col("first")).drop(
        "rank", "first"
    )


def _blocks(nodes: DataFrame, shape: TreeShape, *extra_columns: str) -> DataFrame:
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("position", "digest", *extra_columns))
    )
    block = F.expr(f"position div {shape.span}").alias("block")
    return nodes.groupBy("tree", block).agg(
        F.max("width").alias("width"), sorted_nodes.alias("nodes")
    )


def _build_tiers(
    nodes: DataFrame, shape: TreeShape, scratch_dir: str
) -> tuple[list[DataFrame], DataFrame]:
    """Build tiers of blocks over the nodes. Return the tiers, lowest first, and each tree's root."""

    @F.arrow_udf("string")
    def hash_blocks(digests: pa.Array, widths: pa.Array) -> pa.Array:
        blocks = (
            MerkleBlock(hashes.as_py(), width.as_py(), shape)
            for hashes, width in zip(digests, widths)
        )
        return pa.array([block.top.digest for block in blocks], pa.string())

    tiers = []
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    while not tiers or shape.span ** len(tiers) < max_width:
        blocks = _blocks(nodes, shape).withColumn(
            "top", hash_blocks("nodes.digest", "width")
        )
        tiers.append(materialize_to_parquet(blocks, scratch_dir))
        width_expr = f"(width - 1) div {shape.span} + 1 AS width"
        nodes = tiers[-1].selectExpr(
            "tree", "block AS position", width_expr, "top AS digest"
        )
    return [tier.drop("top") for tier in tiers], nodes


def _propagate_proofs(
    paths: DataFrame, tiers: list[DataFrame], shape: TreeShape
) -> DataFrame:
    """Propagate proofs from the highest tier's block roots down to the lowest tier's nodes."""
    for tier in reversed(tiers):
        blocks = tier.join(
            paths.withColumnRenamed("position", "block"), _BLOCK_KEY_COLUMNS
        )
        paths = _open(blocks, shape).select(paths.columns)
    return paths


def _open(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Explode blocks that have a `proof` into one row per node, with its proof and in-block `copies`."""
    block_schema = blocks.drop("nodes", "proof").schema
    node_schema = blocks.schema["nodes"].dataType.elementType
    schema = StructType(
        [*block_schema, *node_schema, *from_arrow_schema(_PROOF_COLUMNS_SCHEMA)]
    )
    return blocks.mapInArrow(partial(_explode_blocks, shape), schema)


def _explode_blocks(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_columns = batch.drop_columns(["nodes", "proof"])
        for row, width in enumerate(batch["width"].to_pylist()):
            nodes = pa.RecordBatch.from_struct_array(batch["nodes"][row].values)
            digests = nodes["digest"].to_pylist()
            block = MerkleBlock(digests, width, shape)
            current_digests = (
                nodes["found"].to_pylist() if "found" in nodes.schema.names else digests
            )
            copies = [
                (
                    []
                    if new in (old, None)
                    else [node.digest for node in block.version(index, new)]
                )
                for index, (old, new) in enumerate(zip(digests, current_digests))
            ]
            proof_columns = block.proofs(batch["proof"][row].values), pa.array(
                copies, _PROOF_COLUMNS_SCHEMA.types[1]
            )
            columns = [
                *block_columns.take([row] * len(nodes)).columns,
                *nodes.columns,
                *proof_columns,
            ]
            yield pa.record_batch(
                columns,
                block_columns.schema.names
                + nodes.schema.names
                + _PROOF_COLUMNS_SCHEMA.names,
            )
