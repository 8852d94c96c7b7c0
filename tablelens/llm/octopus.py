"""Merkle multiproofs for batches of leaves (the Octopus algorithm of Aumasson and Endignoux, 2018).

The paths of adjacent leaves merge quickly, and most siblings along one path lie on another. A batch
therefore requests only the siblings that are on none of its paths. From those and its own leaves it
computes each shared internal node once, then extracts an individual proof for every leaf.
"""

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelens.llm.arrays import lengths_to_offsets

# Source trees are numbered from 0. A source's subroot is addressed only as a leaf of the top tree.
TOP_TREE = -1
PROOFS_SCHEMA = (
    "subroot string, root string, proof array<struct<left: string, right: string>>"
)


class Node(NamedTuple):
    tree: int
    level: int
    index: int


NODE_KEY_COLUMNS = Node._fields


@dataclass(frozen=True)
class MerklePaths:
    """The union of the paths from a set of leaves to the root. ``children`` is in bottom-up topological order."""

    leaves: list[Node]
    children: dict[Node, list[Node]]

    @property
    def missing(self) -> list[Node]:
        on_path = {*self.leaves, *self.children}
        return [
            child
            for siblings in self.children.values()
            for child in siblings
            if child not in on_path
        ]


@dataclass(frozen=True)
class Octopus:
    arity: int
    n_sources: int

    def missing(self, batch: pa.Table) -> pa.Table:
        """Return the keys of the nodes that a batch of entries needs but cannot compute from its own leaves."""
        nodes = (
            np.array(self.paths(batch).missing, np.int64)
            .reshape(-1, len(NODE_KEY_COLUMNS))
            .T
        )
        batch_ids = np.full(nodes.shape[1], batch["lot"][0].as_py())
        return pa.table(
            [batch_ids, nodes[0], nodes[1].astype(np.int32), nodes[2]],
            ["lot", *NODE_KEY_COLUMNS],
        )

    def expand(self, batch: pa.Table, fetched_nodes: pa.Table) -> pa.Table:
        """Append the `PROOFS_SCHEMA` columns to a batch, given each `missing` ``node`` and its ``digest``."""
        paths = self.paths(batch)
        digests = {
            Node(*node): digest
            for node, digest in _rows(fetched_nodes, "node", "digest")
        }
        digests |= zip(paths.leaves, batch["leaf"].to_pylist())
        for parent, children in paths.children.items():
            digests[parent] = hashlib.sha256(
                "".join(digests[child] for child in children).encode()
            ).hexdigest()

        # Build proofs top-down: a node's proof is its own step followed by its parent's proof.
        root = next(reversed(paths.children), paths.leaves[0])
        steps, proofs = [], {root: []}
        for parent, children in reversed(paths.children.items()):
            child_digests = [digests[child] for child in children]
            for position, child in enumerate(children):
                proofs[child] = [len(steps), *proofs[parent]]
                steps.append(
                    (
                        "".join(child_digests[:position]),
                        "".join(child_digests[position + 1 :]),
                    )
                )

        step_indices = pa.array(
            [step for leaf in paths.leaves for step in proofs[leaf]], pa.int32()
        )
        offsets = lengths_to_offsets(
            [len(proofs[leaf]) for leaf in paths.leaves]
        ).astype(np.int32)
        steps = pa.array(steps, pa.struct({"left": pa.string(), "right": pa.string()}))
        subroots = [
            digests[Node(TOP_TREE, 0, tree)] for tree in batch["tree"].to_pylist()
        ]
        proof_columns = [
            subroots,
            [digests[root]] * len(batch),
            pa.ListArray.from_arrays(offsets, steps.take(step_indices)),
        ]
        return pa.table(
            [*batch.columns, *proof_columns],
            [*batch.column_names, "subroot", "root", "proof"],
        )

    def paths(self, batch: pa.Table) -> MerklePaths:
        """Traverse each source tree upwards from the batch's leaves, then the top tree from those subroots."""
        entries = list(_rows(batch, "tree", "width", "index"))
        indices_by_tree = {}
        children = {}
        for tree, width, index in entries:
            indices_by_tree.setdefault((tree, width), set()).add(index)
        indices_by_tree[TOP_TREE, self.n_sources] = {
            tree for tree, _ in indices_by_tree
        }
        for (tree, width), frontier in indices_by_tree.items():
            level = 0
            while width > 1:
                frontier, parent_width = {index // self.arity for index in frontier}, -(
                    -width // self.arity
                )
                for index in sorted(frontier):
                    child_indices = range(
                        index * self.arity, min((index + 1) * self.arity, width)
                    )
                    children[_resolve_node(tree, level + 1, index, parent_width)] = [
                        Node(tree, level, child) for child in child_indices
                    ]
                level, width = level + 1, parent_width
        return MerklePaths(
            [_resolve_node(tree, 0, index, width) for tree, width, index in entries],
            children,
        )


def _resolve_node(tree: int, level: int, index: int, width: int) -> Node:
    return (
        Node(TOP_TREE, 0, tree)
        if width == 1 and tree != TOP_TREE
        else Node(tree, level, index)
    )


def _rows(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[name].to_pylist() for name in columns))
