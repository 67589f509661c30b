"""Tests for the Merkle tree manifest. The documents and their modifications are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recordflow.llm.hash_blocks import MerkleBlock, TreeShape
from recordflow.llm.manifest import (
    HASHED_FIELDS,
    compute_root_from_proof,
    read_manifest,
    write_manifest,
)
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, to_dicts


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row[name] for name in HASHED_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree bottom-up and return its root and each input node's inclusion proof."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            left = nodes[start:position]
            right = nodes[position + 1 : start + arity]
            proof.append({"left": "".join(left), "right": "".join(right)})
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_merkle_proofs(rows: list[dict], arity: int = 3) -> list[dict]:
    sources = {row["source"] for row in rows}
    sources = sorted(
        sources, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = []
    for source in sources:
        leaves = [
            (row["doc_id"], hash_leaf(row)) for row in rows if row["source"] == source
        ]
        leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        subtrees.append(
            (source, leaves, *build_merkle_tree([leaf for _, leaf in leaves], arity))
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, _, subroot, _ in subtrees], arity
    )
    columns = ("doc_id", "source", "position", "leaf", "subroot", "root", "proof")
    return [
        dict(
            zip(
                columns,
                (
                    doc_id,
                    source,
                    position,
                    leaf,
                    subroot,
                    root,
                    leaf_proofs[position] + subroot_proof,
                ),
            )
        )
        for (source, leaves, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(leaves)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    source_counts = {
        "hot": 82,
        None: 10,
        "": 9,
        "lone": 1,
        "￿": 2,
        "😀": 3,
        "é": 4,
        "Z": 28,
    }
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        (i * 7 % 139 - 9, generate_text(i, 5), "aa", source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "-"),
        (203, generate_text(0, 200_000)),
        (None, "a"),
        (None, "b"),
    ]
    return documents(
        spark, [*rows, *edge_cases, (204, "twice"), (204, "twice"), (204, "other")]
    )


@pytest.fixture(scope="module")
def manifest(docs, tmp_path_factory):
    return write_manifest(
        docs, str(tmp_path_factory.mktemp("manifest")), shape=TreeShape(3, 2)
    )


def test_proofs_match_reference_tree_and_verify_against_root(docs, manifest):
    proofs_df = manifest.proofs()
    assert_same_rows(proofs_df, build_merkle_proofs(to_dicts(docs)))
    roots_df = proofs_df.select(
        compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).distinct()
    assert roots_df.collect() == [(manifest.root,)]


def test_binary_tree_manifest_round_trips(spark, docs, tmp_path):
    write_manifest(docs, str(tmp_path), shape=TreeShape(arity=2))
    assert_same_rows(
        read_manifest(spark, str(tmp_path)).proofs(),
        build_merkle_proofs(to_dicts(docs), 2),
    )


def test_version_root_matches_tree_rebuilt_with_single_change(docs, manifest):
    is_changed = (F.col("doc_id") % 10 == 1).eqNullSafe(True)
    tampered_df = docs.withColumn(
        "text", F.when(is_changed, "forged").otherwise(F.col("text"))
    )
    current_df = tampered_df.filter(~F.col("doc_id").eqNullSafe(5))
    rows = to_dicts(docs)
    audit_rows = to_dicts(manifest.audit(current_df))
    assert len(audit_rows) == len(rows)
    for leaf in audit_rows:
        if leaf["doc_id"] == 5:
            assert (leaf["found"], leaf["version_root"], leaf["verified"]) == (
                None,
                None,
                False,
            )
        elif leaf["doc_id"] in range(1, 300, 10):
            overrides = {leaf["doc_id"]: {"text": "forged"}}
            rebuilt = build_merkle_proofs(
                [row | overrides.get(row["doc_id"], {}) for row in rows]
            )
            assert (leaf["version_root"], leaf["verified"]) == (
                rebuilt[0]["root"],
                False,
            )
            assert len(leaf["copies"]) == len(leaf["proof"]) + 1
        else:
            assert (
                leaf["verified"]
                and not leaf["copies"]
                and leaf["version_root"] == manifest.root
            )
    unlisted_ids = {row.doc_id for row in manifest.unlisted(current_df).collect()}
    assert unlisted_ids == {leaf["doc_id"] for leaf in audit_rows if leaf["copies"]}


def test_differences_include_rows_sharing_an_id_with_an_unchanged_row(
    spark, docs, manifest
):
    assert manifest.differences(docs).isEmpty()
    retained_df = docs.filter("doc_id IS NULL OR doc_id NOT IN (201, 202, 204)")
    added_rows = [
        (200, "forged"),
        (202, "edited"),
        (204, "twice"),
        (204, "other"),
        (None, "a"),
    ]
    current_df = retained_df.unionByName(
        documents(spark, [*added_rows, (300, "new"), (300, "new")])
    )
    assert set(manifest.differences(current_df).collect()) == {
        (200, "added", 0, 1),
        (201, "removed", 1, 0),
        (202, "changed", 1, 1),
        (204, "removed", 1, 0),
        (None, "added", 0, 1),
        (300, "added", 0, 2),
    }


def test_new_version_copies_only_the_leaf_to_root_path():
    def subtree_node_ids(node):
        return {id(node)}.union(*map(subtree_node_ids, node.children))

    block = MerkleBlock(map(str, range(25)), 25, TreeShape())
    original_digest = block.top.digest
    version = block.version(13, "new")
    assert subtree_node_ids(version[-1]) - subtree_node_ids(block.top) == set(
        map(id, version)
    )
    assert (
        len(version) == 4 and block.top.digest == original_digest != version[-1].digest
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path):
    original_df = documents(spark, ["only"])
    tampered_df = documents(spark, ["forged"])
    (leaf,) = to_dicts(
        write_manifest(original_df, str(tmp_path / "one")).audit(tampered_df)
    )
    assert (
        leaf["root"] == leaf["subroot"] == hash_leaf(to_dicts(original_df)[0])
        and leaf["proof"] == []
    )
    assert leaf["version_root"] == hash_leaf(to_dicts(tampered_df)[0])
    empty_manifest = write_manifest(documents(spark, []), str(tmp_path / "none"))
    assert empty_manifest.root is None and empty_manifest.audit(original_df).isEmpty()
