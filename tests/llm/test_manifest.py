import hashlib
import random
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.sql.functions import lit

from tablelens.llm import manifest
from tablelens.llm.manifest import FIELDS, Manifest
from tablelens.operators import joins
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(node: str, proof) -> str:
    for left, right in proof:
        node = digest(left + node + right)
    return node


def compute_root_and_proofs(nodes: list[str], arity: int):
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for proof, position in zip(proofs, positions):
            siblings = sibling_groups[position // arity]
            proof.append(
                (
                    "".join(siblings[: position % arity]),
                    "".join(siblings[position % arity + 1 :]),
                )
            )
        nodes, positions = [digest("".join(siblings)) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def build_reference_merkle_tree(rows, arity: int):
    """Build the full Merkle tree in memory and return (row, leaf, subroot, root, proof) tuples in leaf order."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, compute_leaf_hash(row))
    ):
        rows_by_source[row[1]].append(row)
    groups = [
        rows_by_source[source]
        for source in sorted(
            rows_by_source,
            key=lambda source: (source is not None, (source or "").encode()),
        )
    ]
    subtrees = [
        compute_root_and_proofs([compute_leaf_hash(row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = compute_root_and_proofs(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, compute_leaf_hash(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def generate_corpus():
    """Generate rows with one skewed source, sources of every small size, and source names that sort differently in UTF-16."""
    rng = random.Random(1)
    source_sizes = {"hot": 250, None: 4, "": 1, "～": 27, "😀": 28, "B": 9, "a": 10} | {
        f"s{n}": n for n in range(1, 9)
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(sources))
    rows = [
        (id_, source, rng.choice(["en", None]), id_ % 7 or None, f"é\n{id_}")
        for id_, source in zip(ids, sources)
    ]
    return (
        rows
        + [(doc_id, "odd", "", 0, text) for doc_id, text in EDGE_CASE_ROWS]
        + [(9999, "a", "-", 1, "long " * 400_000)]
    )


def collect_proofs(built: Manifest, entries, **options):
    proof_rows = built.prove(entries, **options).orderBy("position").collect()
    return [
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            [tuple(step) for step in row.proof],
        )
        for row in proof_rows
    ]


@pytest.fixture(scope="module")
def built(spark):
    return Manifest.build(spark.createDataFrame(generate_corpus(), SCHEMA))


@pytest.mark.parametrize(
    ("arity", "tile", "lot_size"), [(3, 10_000, 4096), (3, 9, 7), (2, 8, 1), (5, 5, 64)]
)
def test_proofs_match_reference_merkle_tree(spark, monkeypatch, arity, tile, lot_size):
    monkeypatch.setattr(manifest, "NODES_PER_TILE", tile)
    extra_columns = [
        lit(1).alias(name)
        for name in [
            *CONFLICTING_COLUMN_NAMES,
            "leaf",
            "position",
            "tree",
            "lot",
            "proof",
        ]
    ]
    built = Manifest.build(
        spark.createDataFrame(generate_corpus(), SCHEMA).select("*", *extra_columns),
        arity,
    )
    expected = [
        (row[0], *rest)
        for row, *rest in build_reference_merkle_tree(generate_corpus(), arity)
    ]
    assert collect_proofs(built, built.entries, lot_size=lot_size) == expected
    assert built.root == expected[0][3]


def test_saved_manifest_proves_sparse_leaves_without_broadcast(
    built, store, monkeypatch
):
    built.save(store)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    loaded = Manifest.load(store)
    expected = [
        (row[0], *rest)
        for row, *rest in build_reference_merkle_tree(generate_corpus(), 3)
    ]
    assert (
        collect_proofs(loaded, loaded.entries.filter("position % 17 = 1"), lot_size=100)
        == expected[::17]
    )


def test_multiproof_contains_only_off_path_siblings(built):
    siblings, path_nodes = set(), set()
    for _, leaf, _, _, proof in build_reference_merkle_tree(generate_corpus(), 3)[
        40:140:2
    ]:
        siblings |= {
            "".join(digits) for step in proof for digits in batched("".join(step), 64)
        }
        path_nodes |= {
            compute_root_from_proof(leaf, proof[:height])
            for height in range(len(proof))
        }
    multiproof_rows = built.multiproofs(
        built.entries.filter("position BETWEEN 41 AND 140 AND position % 2 = 1")
    ).collect()
    assert sorted(row.digest for row in multiproof_rows) == sorted(
        siblings - path_nodes
    )
    assert built.multiproofs(built.entries).isEmpty()


def test_audit_flags_modified_and_unknown_rows(spark, built):
    rows = generate_corpus()
    assert {
        row.verified
        for row in built.audit(spark.createDataFrame(rows, SCHEMA)).collect()
    } == {True}

    # Simulate tampering: a changed text, a changed source, an unknown id, and an extra duplicate.
    tampered_rows = [
        (*rows[0][:4], "other"),
        (rows[1][0], "moved", *rows[1][2:]),
        (777_777, *rows[2][1:]),
        rows[3],
    ]
    audit_rows = built.audit(
        spark.createDataFrame(tampered_rows + rows[3:40], SCHEMA), lot_size=10
    ).collect()
    failures = {row.doc_id: row for row in audit_rows if not row.verified}
    assert len(audit_rows) == 41 and set(failures) == {row[0] for row in tampered_rows}
    assert failures[rows[0][0]].folded_root == compute_root_from_proof(
        compute_leaf_hash(tampered_rows[0]), failures[rows[0][0]].proof
    )
    assert failures[777_777].leaf is None and failures[rows[3][0]].folded_root is None


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_table(spark):
    row = (None,) * 5
    single_row_df = spark.createDataFrame([row], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert Manifest.build(single_row_df).audit(single_row_df).collect() == [
        (None, *[compute_leaf_hash(row)] * 3, [], compute_leaf_hash(row), True)
    ]
    empty_manifest = Manifest.build(empty_df)
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(empty_df).isEmpty()
        and not empty_manifest.audit(single_row_df).first().verified
    )
