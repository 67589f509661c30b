"""Aligned Merkle tree blocks, each held by one task as a persistent tree (Driscoll et al. 1989).

A block covers `arity ** height` consecutive nodes of one level, so it forms a whole subtree. Nodes
are immutable. Replacing a leaf copies its ancestors and shares all other nodes (path copying).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# One level of a Merkle proof: the concatenated digests of a node's left and right siblings.
PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


class MerkleNode(NamedTuple):
    digest: str
    children: tuple = ()


@dataclass(frozen=True)
class TreeShape:
    """Each node has up to `arity` children, and a task builds `height` levels at a time."""

    arity: int = 3
    height: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.height < 1:
            raise ValueError(
                f"The arity must be at least 2 and the height at least 1: {self}"
            )

    @property
    def span(self) -> int:
        return self.arity**self.height

    def levels_over(self, width: int) -> int:
        """Return the number of levels each block builds above a level of `width` total nodes."""
        return next(
            (
                n_levels
                for n_levels in range(self.height)
                if self.arity**n_levels >= width
            ),
            self.height,
        )


class MerkleBlock:
    """The subtree built over `digests`, a slice of a level with `width` nodes."""

    def __init__(self, digests: Iterable[str], width: int, shape: TreeShape):
        self.arity = shape.arity
        self.levels = [list(map(MerkleNode, digests))]
        for _ in range(shape.levels_over(width)):
            children = self.levels[-1]
            sibling_groups = (
                children[start : start + self.arity]
                for start in range(0, len(children), self.arity)
            )
            self.levels.append(list(map(_build_parent_node, sibling_groups)))
        (self.top,) = self.levels[-1]

    def version(self, index: int, digest: str) -> list[MerkleNode]:
        """Return the new leaf-to-root path for a version of the block with `digest` at `index`."""
        path = [MerkleNode(digest)]
        for level in self.levels[1:]:
            index, child_index = divmod(index, self.arity)
            children = level[index].children
            path.append(
                _build_parent_node(
                    (*children[:child_index], path[-1], *children[child_index + 1 :])
                )
            )
        return path

    def proofs(self, upper_steps: pa.Array) -> pa.Array:
        """Return each leaf's Merkle proof: its steps to the block root, then `upper_steps`."""
        leaf_indices, steps, step_indices = np.arange(len(self.levels[0])), [], []
        for height, level in enumerate(self.levels[1:]):
            step_indices.append(len(steps) + leaf_indices // self.arity**height)
            for parent in level:
                digests = [child.digest for child in parent.children]
                steps += [
                    ("".join(digests[:i]), "".join(digests[i + 1 :]))
                    for i in range(len(digests))
                ]
        step_indices += [
            np.full_like(leaf_indices, len(steps) + i) for i in range(len(upper_steps))
        ]
        all_steps = pa.concat_arrays(
            [pa.array(steps, PROOF_STEP_TYPE), upper_steps.cast(PROOF_STEP_TYPE)]
        )
        proof_steps = all_steps.take(np.array(step_indices, np.int64).T.ravel())
        return pa.ListArray.from_arrays(
            np.arange(len(leaf_indices) + 1) * len(step_indices), proof_steps
        )


def _build_parent_node(children: Sequence[MerkleNode]) -> MerkleNode:
    child_digests = "".join(child.digest for child in children)
    return MerkleNode(sha256(child_digests.encode()).hexdigest(), tuple(children))
