"""A Merkle manifest: a single digest that commits to a whole corpus, with per-document inclusion proofs.

Every document is a leaf. Each source's leaves, ordered by id, form a tree with a *subroot*, and the
subroots, ordered by source, form a top tree with the *root*. A parent is the SHA-256 of the hex
digests of up to ``arity`` consecutive nodes. Given the root, a document can be verified from its
proof alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tablelens.llm.frames import quoted_col
from tablelens.llm.octopus import NODE_KEY_COLUMNS, PROOFS_SCHEMA, TOP_TREE, Octopus
from tablelens.operators.joins import join_lookup, join_null_safe
from tablelens.operators.ranking import with_global_row_number, with_rank_in_group
from tablelens.runtime import materialize
from tablelens.sources.store import Store
from tablelens.sources.tables import create_literal_df

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES_PER_TILE = 10_000
LEAVES_PER_LOT = 4096


@dataclass(frozen=True)
class Manifest:
    """A corpus's Merkle tree. ``entries`` holds each document's position and ``nodes`` each node's digest.

    A null source is treated as a separate source and sorts first. Null ids sort last, and rows with
    the same id are ordered by leaf digest, so duplicate rows become adjacent leaves. Null hashes
    differently from every other value, including the empty string, and texts are never truncated.
    Columns outside ``fields`` are ignored, whatever their names. Empty input has no nodes and no ``root``.
    """

    entries: DataFrame
    nodes: DataFrame
    root: str | None
    n_sources: int
    arity: int
    fields: Sequence[str]

    @classmethod
    def build(
        cls, docs: DataFrame, arity: int = 3, fields: Sequence[str] = FIELDS
    ) -> Self:
        """Build the manifest in one scan. Only ids and digests are shuffled, and large sources are split across tasks."""
        if arity < 2:
            raise ValueError("arity must be at least 2")
        sort_keys = ["source", asc_nulls_last("doc_id"), "leaf"]
        leaves = with_global_row_number(_build_leaves(docs, fields), sort_keys)
        sources = leaves.groupBy("source").agg(
            F.min("position").alias("first"), F.count("*").alias("width")
        )
        sources = with_global_row_number(sources, ["first"], "tree").withColumn(
            "tree", col("tree") - 1
        )
        n_sources, max_width = sources.agg(F.count("*"), F.max("width")).first()
        entries = join_lookup(leaves, sources, ["source"], "inner")
        entries = materialize(
            entries.withColumn("index", col("position") - col("first")).drop("first")
        )

        source_trees = _build_trees(
            entries.selectExpr("tree", "index", "width", "leaf AS digest"),
            max_width or 0,
            arity,
        )
        top_cols = lit(TOP_TREE).cast("long").alias("tree"), lit(n_sources).cast(
            "long"
        ).alias("width")
        top_tree = _build_trees(
            source_trees.filter("width = 1").select(
                col("tree").alias("index"), *top_cols, "digest"
            ),
            n_sources,
            arity,
        )
        nodes = (
            source_trees.filter("width > 1")
            .unionByName(top_tree)
            .select(*NODE_KEY_COLUMNS, "digest")
        )
        root = top_tree.filter("width = 1").agg(F.max("digest")).first()[0]
        return cls(entries, nodes, root, n_sources, arity, tuple(fields))

    def multiproofs(
        self, entries: DataFrame, lot_size: int = LEAVES_PER_LOT
    ) -> DataFrame:
        """Return the minimal set of nodes needed to prove each batch (``lot``) of the given `entries`."""
        return self._fetch(_assign_batches(entries, lot_size))

    def prove(self, entries: DataFrame, lot_size: int = LEAVES_PER_LOT) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to some or all `entries`.

        A proof has one step per level, from the leaf up, holding the concatenated sibling digests to
        the ``left`` and ``right`` of the path. A batch has at most ``lot_size`` adjacent leaves. Proofs
        are built in their batch's partition and are never shuffled.
        """
        batches = _assign_batches(entries, lot_size)
        prover = self._octopus
        siblings = self._fetch(batches).selectExpr(
            "lot AS addressee", "array(tree, level, index) AS node", "digest"
        )
        schema = f"{batches.schema.toNullable().toDDL()}, {PROOFS_SCHEMA}"
        cogrouped = batches.groupBy("lot").cogroup(siblings.groupBy("addressee"))
        return cogrouped.applyInArrow(
            lambda batch, nodes: prover.expand(batch, nodes), schema
        ).drop("lot")

    def audit(self, docs: DataFrame, lot_size: int = LEAVES_PER_LOT) -> DataFrame:
        """Verify a full or partial copy of the corpus against the root, returning one row per input document.

        ``leaf``, ``subroot``, ``root`` and ``proof`` come from the entry with the document's id.
        ``folded_root`` is the root recomputed from that proof and the document's current content, and
        ``verified`` is true if it matches the manifest root. Rows with duplicate or null ids are matched
        to that id's entries in order of source and leaf. Unmatched rows get nulls and are not verified.
        """
        join_keys = ["doc_id", "copy"]
        actual = with_rank_in_group(
            _build_leaves(docs, self.fields), ["doc_id"], ["source", "leaf"], "copy"
        )
        expected = with_rank_in_group(self.entries, ["doc_id"], ["position"], "copy")
        joined = materialize(
            join_null_safe(
                actual.selectExpr(*join_keys, "leaf AS found"),
                expected,
                join_keys,
                "left",
            )
        )
        with_proofs = self.prove(joined.filter(isnotnull("leaf")), lot_size)
        with_proofs = with_proofs.withColumn(
            "folded_root", fold(col("found"), col("proof"))
        )
        results = with_proofs.unionByName(
            joined.filter(isnull("leaf")), allowMissingColumns=True
        )
        verified = coalesce(col("folded_root") == lit(self.root), lit(False)).alias(
            "verified"
        )
        return results.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def save(self, store: Store) -> None:
        """Write the manifest to ``store``. The summary is written last, so it acts as a commit marker."""
        store.write_all({"entries": self.entries, "nodes": self.nodes})
        summary = [(self.root, self.n_sources, self.arity, self.fields)]
        schema = "root string, n_sources long, arity int, fields array<string>"
        store.write("summary", create_literal_df(store.spark, summary, schema))

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls(
            store.read("entries"), store.read("nodes"), *store.read("summary").first()
        )

    @property
    def _octopus(self) -> Octopus:
        return Octopus(self.arity, self.n_sources)

    def _fetch(self, batches: DataFrame) -> DataFrame:
        """Fetch the sibling nodes for all batches in a single join.

        Every batch requests the nodes near the root, which skews the keys, so the requests are the lookup side.
        """
        prover = self._octopus
        by_batch = batches.select("lot", "tree", "index", "width").groupBy("lot")
        requests = by_batch.applyInArrow(
            lambda batch: prover.missing(batch),
            "lot long, tree long, level int, index long",
        )
        return materialize(
            join_lookup(self.nodes, requests, NODE_KEY_COLUMNS, "inner").select(
                "lot", *self.nodes.columns
            )
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = [quoted_col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all digests in a proof, concatenated from the leaf up and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id", col("source").cast("string"), leaf_digest(fields).alias("leaf")
        )
    )


def _assign_batches(entries: DataFrame, lot_size: int) -> DataFrame:
    return entries.withColumn("lot", expr(f"(position - 1) DIV {lot_size}"))


def _build_trees(leaves: DataFrame, max_width: int, arity: int) -> DataFrame:
    """Return all nodes of the trees built over ``leaves``, each with the ``width`` of its level (1 for a root).

    Nodes are grouped into tiles, each a complete subtree of bounded size, so one shuffle computes several levels.
    """
    tile_height = next(
        height for height in count(1) if arity ** (height + 1) > NODES_PER_TILE
    )
    layers, height = [leaves.withColumn("level", lit(0))], 0
    while arity**height < max_width:
        children = layers[-1].filter(f"level = {height} AND width > 1")
        tiles = children.groupBy(
            "tree", "width", expr(f"index DIV {arity**tile_height}").alias("tile")
        )
        tiles = tiles.agg(
            sort_array(collect_list(struct("index", "digest")))["digest"].alias("up_0")
        )
        for step in range(tile_height):
            tiles = tiles.withColumn(
                f"up_{step + 1}", _parent_digests(col(f"up_{step}"), arity)
            )
        exploded = tiles.select(
            "*",
            posexplode(array(*tiles.columns[-tile_height:])).alias("step", "digests"),
        )
        exploded = exploded.withColumn(
            "span",
            lit([arity ** (step + 1) for step in range(tile_height)])[col("step")],
        )
        exploded = exploded.filter(f"width * {arity} > span").select(
            "*", posexplode("digests").alias("place", "digest")
        )
        ancestors = exploded.selectExpr(
            "tree",
            f"tile * ({arity**tile_height} DIV span) + place AS index",
            "(width + span - 1) DIV span AS width",
            "digest",
            f"{height + 1} + step AS level",
        )
        layers.append(materialize(ancestors))
        height += tile_height
    return reduce(DataFrame.unionByName, layers)


def _parent_digests(digests: Column, arity: int) -> Column:
    starts = sequence(lit(1), size(digests), lit(arity))
    return transform(
        starts, lambda start: sha2(array_join(F.slice(digests, start, arity), ""), 256)
    )
