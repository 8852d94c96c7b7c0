"""Exact Jaccard self-join of word shingles, by partitioning the token universe.

Uses the filter from Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins": similar sets must match in some segment, or differ there by a single token.

1. Exact duplicates of a text are collapsed into one *node*.
2. Segments are counted across the corpus. A set with enough unique segments has no match and is pruned.
3. The remaining sets index their segments and one-deletion neighbourhoods, look up the lengths of the
   inverted lists, and allocate their probes to the shortest.
4. Lists are never expanded into pairs. Each probed list is keyed by its smallest node, its *leader*,
   and then re-keyed by that node's own smallest leader. This merges the many lists of a cluster of
   near-duplicates into one or a few *candidate groups* of probing and indexed (``listed``) nodes.
5. Candidate groups are verified on the actual words, in tiles of bounded size. A tile returns one row
   per node, with its link count and a spanning edge, and the edges define the connected components.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tablelens.functions.columns import nulls_last_key
from tablelens.llm import blocks
from tablelens.llm.arrays import (
    GOLDEN_GAMMA,
    MAX_ID,
    group_min,
    group_rows,
    list_array,
    mix64,
    parent_indices,
)
from tablelens.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    ShuffleRequest,
    ShardReducer,
)
from tablelens.llm.components import connected_components, find_local_roots
from tablelens.llm.frames import join_salted
from tablelens.llm.shingles import (
    SetSegments,
    PackedSets,
    exact_shingles,
    hashed_shingles,
    to_lowercase_texts,
)
from tablelens.operators.joins import join_lookup
from tablelens.runtime import materialize

TILE_BYTES = 2**20
TILE_NODES = 1024
MAX_TILE_SPLITS = 8
TOKEN_BATCH_SIZE = 2048

CANDIDATES_SCHEMA = (
    "block long, row long, doc_id long, node long, copies long, n_shingles long, "
    "text string, probing array<long>, listed array<long>"
)


@dataclass(frozen=True)
class _BlockState:
    """Per-block state kept between shuffles: each row's duplicate info and set size, and the rows still ``active``.

    The probe stage adds the ``doc``, role (``is_probe``) and reply ``group`` of each entry that it sends.
    """

    copies: np.ndarray
    sizes: np.ndarray
    active: np.ndarray
    doc: np.ndarray | None = None
    is_probe: np.ndarray | None = None
    group: np.ndarray | None = None


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than ``width`` words is
    a single shingle. A null text or one without words has no shingles and never links, even to another
    such text. Texts are never truncated. Each row is a document, so duplicate rows link to each other.
    Ids are only used to label components: they need not be unique, and nulls sort last. Other columns
    are ignored, regardless of name, and an empty input gives an empty result.
    """

    width: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    tile_bytes: int = TILE_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        candidates = self._candidates(
            BlockedCorpus.of(docs.select("doc_id", "text"), self.block_bytes)
        )
        nodes = _with_component_representative(
            candidates, self._connect(self._seats(candidates))
        )
        rows = join_salted(
            candidates.select("row", "doc_id", "node"), nodes, "node", "row"
        )
        return rows.select("doc_id", "n_shingles", _component_id())

    def link(self, docs: DataFrame) -> DataFrame:
        """Return the output of `components` plus each row's ``n_links``.

        Counting links requires comparing all distinct texts in a cluster of near-duplicates, tile by tile,
        which the other methods avoid.
        """
        candidates = self._candidates(
            BlockedCorpus.of(docs.select("doc_id", "text"), self.block_bytes)
        )
        edges = materialize(self._compare(self._all_tiles(self._seats(candidates))))
        link_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        nodes = _with_component_representative(
            candidates, connected_components(edges)
        ).join(link_counts, "node", "left")
        has_shingles = col("n_shingles") > 0
        return join_salted(
            candidates.select("row", "doc_id", "node", "copies"), nodes, "node", "row"
        ).select(
            "doc_id",
            "n_shingles",
            _component_id(),
            when(has_shingles, col("copies") - 1 + coalesce("partners", lit(0)))
            .otherwise(0)
            .alias("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, with all its columns. If ids tie, keep one such row."""
        corpus = BlockedCorpus.of(docs, self.block_bytes)
        candidates = self._candidates(corpus)
        nodes = _with_component_representative(
            candidates, self._connect(self._seats(candidates))
        )
        rows = join_salted(
            candidates.select("row", "block", "node"), nodes, "node", "row"
        )
        return corpus.without(
            rows.filter("n_shingles > 0 AND row != first.row").select("block", "row")
        )

    def _candidates(self, corpus: BlockedCorpus) -> DataFrame:
        """Map each row to its node.

        A node's representative row also has its set size, its candidate groups and, if it is in any, its text.
        """
        return materialize(
            corpus.exchange(_request_duplicates, blocks.COPY_FINDING)
            .exchange(self._send_subsets, blocks.make_count_reducer())
            .exchange(self._send_neighbourhoods, blocks.make_count_reducer(kinds=2))
            .exchange(self._send_probes, LEADER_REDUCER)
            .exchange(_request_leaders, LEADER_REDUCER)
            .map(_build_candidate_columns, CANDIDATES_SCHEMA)
        )

    def _sets(self, block: Block, row_idx: np.ndarray) -> PackedSets:
        return hashed_shingles(
            to_lowercase_texts(block.table["text"].take(row_idx)), self.width
        )

    def _send_subsets(self, block: Block) -> ShuffleRequest:
        duplicates = blocks.read_duplicates(block)
        active_idx = np.flatnonzero(duplicates["first"] == block.rows)
        sets = self._sets(block, active_idx)
        sizes = np.zeros(len(duplicates), np.int64)
        sizes[active_idx] = sets.sizes
        # A repeated hash may be a collision, so recount those sets from the actual words.
        recount_idx = active_idx[sets.repeats > 0]
        sizes[recount_idx] = exact_shingles(
            to_lowercase_texts(block.table["text"].take(recount_idx)), self.width
        ).sizes
        return blocks.request_counts(
            SetSegments(sets, self.ratio).subset_keys(),
            memo=_BlockState(duplicates, sizes, active_idx),
        )

    def _send_neighbourhoods(self, block: Block) -> ShuffleRequest:
        """Request subset and deletion counts for the sets that have too few unique segments to be pruned."""
        state = block.recall(_BlockState)
        sets = self._sets(block, state.active)
        segments = SetSegments(sets, self.ratio)
        (counts,) = blocks.read_counts(block, segments.subset_keys())
        n_unique = np.bincount(segments.division_of, counts[:, 0] == 1)
        candidate_idx = np.unique(segments.set_of[n_unique < segments.need])
        segments = SetSegments(sets.take(candidate_idx), self.ratio)
        state = replace(state, active=state.active[candidate_idx])
        return blocks.request_counts(
            segments.subset_keys(), segments.deletion_keys(), memo=state
        )

    def _send_probes(self, block: Block) -> ShuffleRequest:
        """Send the probes that will match another set, and the index entries that another set could probe."""
        state = block.recall(_BlockState)
        segments = SetSegments(self._sets(block, state.active), self.ratio)
        subsets = segments.subset_keys()
        deletions = segments.deletion_keys()
        subset_counts, deletion_counts = blocks.read_counts(block, subsets, deletions)
        n_equal = subset_counts[:, 0] - 1
        n_larger = subset_counts[:, 1]
        n_smaller = deletion_counts[:, 0]
        level = segments.allocate(
            n_equal,
            n_larger + np.bincount(segments.segment_of, n_smaller, len(subsets)),
        )

        # The subset and deletion indexes share one key space, with deletion keys offset by a constant.
        segment_doc = state.active[segments.set_of[segments.division_of]]
        segment_idx = segments.segment_of
        entries = [
            (subsets, segment_doc, n_equal + n_larger > 0, False),
            (deletions + GOLDEN_GAMMA, segment_doc[segment_idx], n_smaller > 0, False),
            (subsets, segment_doc, (level >= 1) & (n_equal > 0), True),
            (subsets + GOLDEN_GAMMA, segment_doc, (level == 2) & (n_larger > 0), True),
            (
                deletions,
                segment_doc[segment_idx],
                (level[segment_idx] == 2) & (n_smaller > 0),
                True,
            ),
        ]
        selected = [
            (keys[mask], docs[mask], np.full(mask.sum(), probe_flag))
            for keys, docs, mask, probe_flag in entries
        ]
        keys, doc, is_probe = map(np.concatenate, zip(*selected))
        first_idx, group = group_rows(keys)
        records = {
            "key": keys[first_idx],
            "leader": group_min(
                group, np.where(is_probe, MAX_ID, block.first_row + doc)
            ),
            "probed": np.bincount(group, is_probe) > 0,
        }
        return ShuffleRequest(
            keys[first_idx],
            records,
            replace(state, doc=doc, is_probe=is_probe, group=group),
        )

    def _seats(self, candidates: DataFrame) -> DataFrame:
        """Return one row per node and candidate group, with the node's roles there and in groups with smaller leaders."""
        tile_fraction = octet_length("text") / self.tile_bytes
        return candidates.select(
            "*", explode(array_union("probing", "listed")).alias("leader")
        ).select(
            "leader",
            "node",
            "copies",
            "text",
            least(greatest(tile_fraction, lit(1 / TILE_NODES)), lit(1.0)).alias(
                "share"
            ),
            array_contains("probing", col("leader")).alias("probes"),
            array_contains("listed", col("leader")).alias("is_listed"),
            F.filter("probing", lambda other: other < col("leader")).alias(
                "probed_before"
            ),
            F.filter("listed", lambda other: other < col("leader")).alias(
                "listed_before"
            ),
        )

    def _all_tiles(self, memberships: DataFrame) -> DataFrame:
        """Split each candidate group into a grid of tiles, hashing probing nodes to rows and indexed nodes to columns."""
        grid_size = math.isqrt(_get_shuffle_partitions(memberships))

        def count_buckets(role: str) -> Column:
            """Return the bucket count needed to bound memory, raised if that helps give every task a tile."""
            total_share = F.sum(col("share") * col(role).cast("int"))
            return ceil(
                greatest(
                    total_share, least(total_share * MAX_TILE_SPLITS, lit(grid_size))
                )
            )

        grids = memberships.groupBy("leader").agg(
            count_buckets("probes").alias("n_rows"),
            count_buckets("is_listed").alias("n_columns"),
        )
        memberships = join_lookup(
            memberships, grids.filter("n_rows * n_columns != 1"), ["leader"]
        )
        memberships = memberships.fillna(1, ["n_rows", "n_columns"]).filter(
            "n_rows * n_columns > 0"
        )
        memberships = memberships.withColumns(
            {"row": _bucket_id("n_rows"), "column": _bucket_id("n_columns")}
        )
        row_tiles = (
            "if(probes, sequence(row * n_columns, (row + 1) * n_columns - 1), array())"
        )
        column_tiles = "if(is_listed, sequence(column, n_rows * n_columns - 1, n_columns), array())"
        roles = {
            "probes": expr("probes AND tile DIV n_columns = row"),
            "is_listed": expr("is_listed AND tile % n_columns = column"),
        }
        return memberships.selectExpr(
            "*", f"explode(array_union({row_tiles}, {column_tiles})) AS tile"
        ).withColumns(roles)

    def _connect(self, memberships: DataFrame) -> DataFrame:
        """Compute connected components without comparing nodes that are already known to be connected.

        A large candidate group is first split into buckets that are compared only internally and with the
        leader, which connects most of the group. The filter finds every link from both endpoints, so after
        that a node only needs to probe the groups that index a larger component than its own.
        """
        bucket_counts = (
            memberships.groupBy("leader")
            .agg(ceil(F.sum("share") * MAX_TILE_SPLITS).alias("n_lots"))
            .filter("n_lots > 1")
        )
        memberships = join_lookup(memberships, bucket_counts, ["leader"]).fillna(
            1, ["n_lots"]
        )
        tiles = when(expr("node = leader"), expr("sequence(0, n_lots - 1)")).otherwise(
            array(_bucket_id("n_lots"))
        )
        components = connected_components(
            self._compare(memberships.withColumn("tile", explode(tiles)))
        )
        if bucket_counts.isEmpty():
            return components

        sizes = components.groupBy("root").agg(count("*").alias("size"))
        large_groups = memberships.filter("n_lots > 1").join(
            join_salted(components, sizes, "root", "node"), "node", "left"
        )
        rank = struct(coalesce("size", lit(0)), coalesce("root", "node"))
        large_groups = materialize(large_groups.withColumn("rank", rank))
        max_ranks = (
            large_groups.filter("is_listed")
            .groupBy("leader")
            .agg(F.max("rank").alias("top"))
        )
        second_pass = join_lookup(large_groups, max_ranks, ["leader"]).withColumn(
            "probes", expr("probes AND rank < top")
        )
        return connected_components(
            components.unionByName(
                self._compare(self._all_tiles(second_pass)).drop("partners")
            )
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        columns = [
            "leader",
            "tile",
            "node",
            "copies",
            "text",
            "probes",
            "is_listed",
            "probed_before",
            "listed_before",
        ]
        # Assign a group's tiles to tasks round-robin; hash partitioning would give some tasks several tiles.
        task = (
            pmod(F.hash("leader") + col("tile"), lit(_get_shuffle_partitions(tiles)))
            .cast("int")
            .alias("task")
        )
        partitioned = tiles.select(task, *columns).repartitionById(
            _get_shuffle_partitions(tiles), col("task")
        )
        by_tile = partitioned.groupBy("task", "leader", "tile")
        return by_tile.applyInArrow(
            lambda tile: self._verify(tile), "node long, root long, partners long"
        )

    def _verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs and return the local root and link count of its linked nodes.

        A pair that appears in several candidate groups is counted only in the one with the smallest leader.
        """
        tile, (numerator, denominator) = (
            tile.sort_by("node"),
            self.ratio.as_integer_ratio(),
        )
        nodes = tile["node"].to_numpy()
        sets = exact_shingles(to_lowercase_texts(tile["text"]), self.width)
        probe_idx, listed_idx = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("probes", "is_listed")
        )
        intersection_sizes = _intersection_sizes(
            sets.take(probe_idx), sets.take(listed_idx)
        )
        union_sizes = (
            sets.sizes[probe_idx, None] + sets.sizes[listed_idx] - intersection_sizes
        )
        is_link = (intersection_sizes * denominator >= union_sizes * numerator) & (
            probe_idx[:, None] != listed_idx
        )

        n_earlier_groups = _intersection_sizes(
            _as_sets(tile["probed_before"]).take(probe_idx),
            _as_sets(tile["listed_before"]).take(listed_idx),
        )
        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[probe_idx] = (is_link & (n_earlier_groups == 0)) @ tile[
            "copies"
        ].to_numpy()[listed_idx]
        row, column = np.nonzero(is_link)
        roots = nodes[find_local_roots(len(nodes), probe_idx[row], listed_idx[column])]
        should_emit = (roots != nodes) | (link_counts > 0)
        return pa.table(
            {
                "node": nodes[should_emit],
                "root": roots[should_emit],
                "partners": link_counts[should_emit],
            }
        )


def _request_duplicates(block: Block) -> ShuffleRequest:
    return blocks.request_duplicates(
        to_lowercase_texts(block.table["text"]), block.rows
    )


def _choose_leaders(records: np.ndarray) -> np.ndarray:
    _, group = group_rows(records["key"])
    is_probed = np.bincount(group, records["probed"]) > 0
    return np.where(is_probed, group_min(group, records["leader"]), MAX_ID)[group]


LEADER_REDUCER = ShardReducer(
    np.dtype([("key", "u8"), ("leader", "i8"), ("probed", "?")]),
    np.dtype("i8"),
    _choose_leaders,
)


def _read_memberships(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (doc, leader, is_probe) entries in the `LEADER_REDUCER` replies, in sorted order."""
    state = block.recall(_BlockState)
    entries = state.doc, block.replies[state.group], state.is_probe
    entries = [column[entries[1] != MAX_ID] for column in entries]
    first_idx, _ = group_rows(*entries)
    return tuple(column[first_idx] for column in entries)


def _request_leaders(block: Block) -> ShuffleRequest:
    """Request each leader's own smallest leader, and publish the smallest leader of each node in this block."""
    doc, leader, is_probe = _read_memberships(block)
    keys = mix64(np.append(leader, block.first_row + doc).astype(np.uint64))
    first_idx, group = group_rows(keys)
    records = {
        "key": keys[first_idx],
        "leader": group_min(group, np.tile(leader, 2)),
        "probed": True,
    }
    state = replace(
        block.recall(_BlockState), doc=doc, is_probe=is_probe, group=group[: len(doc)]
    )
    return ShuffleRequest(keys[first_idx], records, state)


def _build_candidate_columns(block: Block) -> list:
    state = block.recall(_BlockState)
    n_rows = len(block.table)
    doc, leader, is_probe = _read_memberships(block)
    leader_columns = [
        list_array(doc[has_role], n_rows, leader[has_role])
        for has_role in (is_probe, ~is_probe)
    ]
    text = pc.if_else(np.bincount(doc, minlength=n_rows) > 0, block.table["text"], None)
    id_columns = [np.full(n_rows, block.first_row), block.rows, block.table["doc_id"]]
    return [
        *id_columns,
        state.copies["first"],
        state.copies["copies"],
        state.sizes,
        text,
        *leader_columns,
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucket_id(n_buckets_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), col(n_buckets_col))


def _as_sets(lists: pa.ChunkedArray) -> PackedSets:
    return PackedSets(
        pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
    )


def _intersection_sizes(left: PackedSets, right: PackedSets) -> np.ndarray:
    """Compute the pairwise intersection sizes of two lists of sets by multiplying their incidence matrices."""
    common_tokens = np.intersect1d(left.tokens, right.tokens)
    sizes = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(common_tokens), TOKEN_BATCH_SIZE):
        tokens = common_tokens[start : start + TOKEN_BATCH_SIZE]
        sizes += (
            _incidence_matrix(left, tokens) @ _incidence_matrix(right, tokens).T
        ).astype(np.int64)
    return sizes


def _incidence_matrix(sets: PackedSets, tokens: np.ndarray) -> np.ndarray:
    in_range_idx = np.flatnonzero(
        (sets.tokens >= tokens[0]) & (sets.tokens <= tokens[-1])
    )
    column = np.searchsorted(tokens, sets.tokens[in_range_idx])
    is_match = tokens[column] == sets.tokens[in_range_idx]
    matrix = np.zeros((len(sets.sizes), len(tokens)), np.float32)
    matrix[parent_indices(sets.sizes)[in_range_idx[is_match]], column[is_match]] = 1
    return matrix


def _component_id() -> Column:
    return (
        when(col("n_shingles") > 0, col("first.doc_id"))
        .otherwise(col("doc_id"))
        .alias("component_id")
    )


def _with_component_representative(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each ``node``, its ``n_shingles``, and the ``doc_id`` and ``row`` of its component's ``first`` document."""
    representative = min_by("first", nulls_last_key("first.doc_id", "first.row")).alias(
        "first"
    )
    rows = candidates.select(
        "node", "n_shingles", struct("doc_id", "row").alias("first")
    )
    nodes = rows.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), representative
    )
    nodes = materialize(
        nodes.join(components, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    return join_salted(
        nodes.drop("first"), nodes.groupBy("root").agg(representative), "root", "node"
    ).drop("root")
