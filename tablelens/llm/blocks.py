"""Corpus-wide aggregation of keys too numerous to be individual Spark rows: one per word or per few bytes.

Documents are stored in blocks of a few megabytes. Each block pre-aggregates its keys and packs them
into one binary packet per shard. Spark groups the packets by shard, reduces records with equal keys,
and cogroups the replies with the blocks. Blocks are split by size and emit each key only once, so
neither a frequent passage nor a frequent id causes task skew.

The shard count grows with the corpus, so a large corpus would have only a record or two per packet.
Above `FAN_OUT` shards, packets are therefore routed through relays, which merge the packets of many
blocks for a range of shards. Replies return along the same path.
"""

import hashlib
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.llm.arrays import (
    TextBuffer,
    run_start_mask,
    group_min,
    group_rows,
    lengths_to_offsets,
)
from tablelens.llm.frames import BYTES_PER_ROW, bounded_slices
from tablelens.runtime import materialize

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_SHARD = 4
MAX_SHARD_TASKS = 2**17
FAN_OUT = 2048

# Packet schema. ``stop`` is the destination: one shard or a shard range. For a range, ``shards`` holds each record's shard.
PARCELS = "stop long, sender long, records binary, shards binary, memo binary"

# Quantization levels for one-byte counts: exact for small counts, within 5% for larger ones.
COUNT_STEPS = np.append(np.arange(128), np.geomspace(128, 2**16, 128).round())

Memo = TypeVar("Memo")


@dataclass(frozen=True)
class Block:
    """A batch of documents, with the replies to its last shuffle request and the state saved with that request."""

    first_row: int
    table: pa.Table
    replies: np.ndarray | None = None
    memo: dict | None = None

    def recall(self, kind: type[Memo]) -> Memo:
        return kind(**self.memo)

    @property
    def texts(self) -> TextBuffer:
        return TextBuffer.of(self.table["text"])

    @property
    def rows(self) -> np.ndarray:
        """Row ids that are unique across the corpus, even for duplicate rows."""
        return self.first_row + np.arange(len(self.table))


@dataclass(frozen=True)
class ShuffleRequest:
    """The records that a block emits, partitioned into shards by ``route``, a 64-bit hash sorted ascending.

    ``memo`` is a dataclass of state that the block can restore with `Block.recall` when processing the replies.
    """

    route: np.ndarray
    records: dict[str, np.ndarray]
    memo: object = None


@dataclass(frozen=True)
class ShardReducer:
    """A per-shard reducer. ``reduce`` takes all records of a shard and returns one reply per record."""

    record: np.dtype
    reply: np.dtype
    reduce: Callable[[np.ndarray], np.ndarray]

    def answer(self, parcels: pa.Table) -> pa.Table:
        packed = TextBuffer.of(parcels["records"])
        replies = self.reduce(packed.data.view(self.record)).astype(
            self.reply.base, order="C"
        )
        offsets = packed.offsets // self.record.itemsize * self.reply.itemsize
        return parcels.set_column(2, "records", _to_binary_array(replies, offsets))


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus checkpointed as blocks, with the replies from its latest exchange."""

    stored: DataFrame
    schema: StructType
    n_shards: int
    replies: DataFrame | None = None
    reply_type: np.dtype | None = None

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        """Pack documents into blocks and checkpoint them.

        A task needs about 50 times ``block_bytes`` of memory. Larger blocks produce fewer, larger packets.
        """

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in bounded_slices(batch["text"], block_bytes):
                    chunk = batch[row_slice]
                    size = len(TextBuffer.of(chunk["text"]).data) + BYTES_PER_ROW * len(
                        chunk
                    )
                    body = _serialize(chunk.remove_column(0))
                    yield pa.record_batch(
                        {"block": chunk.column(0)[:1], "size": [size], "body": [body]}
                    )

        docs = docs.withColumn("text", col("text").cast("string"))
        names = [name.lower() for name in docs.columns]
        safe_names = [
            name if name in ("doc_id", "text") else f"other_{index}"
            for index, name in enumerate(names)
        ]
        indexed_df = docs.toDF(*safe_names).select(
            monotonically_increasing_id().alias("row"), "*"
        )
        blocks_df = materialize(
            indexed_df.mapInArrow(pack_blocks, "block long, size long, body binary")
        )
        total_bytes = blocks_df.agg(F.sum("size")).first()[0] or 0
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return cls(
            blocks_df.drop("size"),
            docs.schema,
            max(cores, math.ceil(total_bytes / block_bytes / BLOCKS_PER_SHARD)),
        )

    def map(self, step: Callable[[Block], list], schema: StructType | str) -> DataFrame:
        """Apply ``step``, which returns a list of columns, to each block and return the resulting rows."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        reply_type = self.reply_type

        def run(block_row: pa.Table | pa.RecordBatch, *block_args) -> pa.Table:
            return pa.table(
                step(_load_block(block_row, *block_args)), arrow_schema.names
            ).cast(arrow_schema)

        def run_without_replies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from run(batch.slice(index, 1)).to_batches()

        def run_with_replies(block_row: pa.Table, parcels: pa.Table) -> pa.Table:
            replies = np.frombuffer(
                TextBuffer.of(parcels.sort_by("stop")["records"]).data.tobytes(),
                reply_type,
            )
            return run(
                block_row,
                replies,
                _deserialize_state(parcels["memo"].drop_null()[0].as_buffer()),
            )

        if self.replies is None:
            return self.stored.mapInArrow(run_without_replies, schema)
        return self._cogroup(self.replies).applyInArrow(run_with_replies, schema)

    def exchange(
        self, step: Callable[[Block], ShuffleRequest], reduction: ShardReducer
    ) -> Self:
        """Shuffle and reduce the records that ``step`` emits per block. The next step gets the replies in record order."""
        hops = max(1, math.ceil(math.log(self.n_shards, FAN_OUT)))
        fan = math.ceil(self.n_shards ** (1 / hops))

        def emit_packets(block: Block) -> list:
            request = step(block)
            records = np.empty(len(request.route), reduction.record)
            for name, values in request.records.items():
                records[name] = values
            shards = ((request.route >> 32) * np.uint64(fan**hops) >> 32).astype(
                np.uint32
            )
            memo = vars(request.memo) if request.memo else {}
            return _build_packets(
                block.first_row, records, shards, fan ** (hops - 1), range(fan), memo
            ).columns

        replies = _deliver(
            self.map(emit_packets, PARCELS),
            reduction,
            fan,
            fan ** (hops - 1),
            min(fan**hops, MAX_SHARD_TASKS),
        )
        return replace(self, replies=replies, reply_type=reduction.reply)

    def annotate(self, step: Callable[[Block], list], schema: str) -> DataFrame:
        """Return the documents with the columns that ``step`` computes for each block appended."""
        added_schema = StructType.fromDDL(schema)
        passthrough_indices = [
            index
            for index, name in enumerate(self.schema.names)
            if name.lower() not in added_schema.names
        ]
        output_schema = StructType(
            [self.schema[index] for index in passthrough_indices] + added_schema.fields
        ).toNullable()
        return self.map(
            lambda block: [
                *block.table.select(passthrough_indices).columns,
                *step(block),
            ],
            output_schema,
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the documents, excluding those whose ``block`` and ``row`` ids appear in ``rows``."""

        def drop_rows(block_row: pa.Table, excluded: pa.Table) -> pa.Table:
            block = _load_block(block_row)
            return block.table.filter(
                ~np.isin(block.rows, excluded["row"].to_numpy())
            ).rename_columns(names)

        names = self.schema.names
        return self._cogroup(rows.selectExpr("block AS sender", "row")).applyInArrow(
            drop_rows, self.schema
        )

    def _cogroup(self, rows: DataFrame):
        """Cogroup each block with the rows that have it as ``sender``. The partition count scales with corpus size."""
        n_partitions = min(self.n_shards, MAX_SHARD_TASKS)
        by_sender = rows.repartition(n_partitions, "sender").groupBy("sender")
        return (
            self.stored.repartition(n_partitions, "block")
            .groupBy("block")
            .cogroup(by_sender)
        )


def _load_block(block_row: pa.Table | pa.RecordBatch, *block_args) -> Block:
    return Block(
        block_row["block"][0].as_py(),
        pa.ipc.open_stream(block_row["body"][0].as_buffer()).read_all(),
        *block_args,
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _serialize_state(memo: dict) -> bytes:
    return pa.compress(pickle.dumps(memo), "zstd", asbytes=True)


def _deserialize_state(buffer: pa.Buffer) -> dict:
    return pickle.loads(pa.input_stream(buffer, compression="zstd").read())


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        TextBuffer(values.ravel().view(np.uint8), offsets).to_arrow().cast(pa.binary())
    )


def _build_packets(
    sender: int,
    records: np.ndarray,
    shards: np.ndarray,
    span: int,
    destinations: range,
    memo: dict,
) -> pa.Table:
    """Build one packet per non-empty range of ``span`` shards, plus one carrying ``memo`` to an arbitrary destination."""
    dest_ids = shards.astype(np.int64) // span
    starts = np.flatnonzero(run_start_mask(dest_ids))
    bounds = np.append(starts, [len(records)] * 2)
    state_dest = destinations[
        int.from_bytes(hashlib.sha256(str(sender).encode()).digest())
        % len(destinations)
    ]
    return pa.table(
        {
            "stop": np.append(dest_ids[starts], state_dest),
            "sender": np.full(len(starts) + 1, sender),
            "records": _to_binary_array(records, bounds * records.itemsize),
            "shards": (
                _to_binary_array(shards, bounds * shards.itemsize)
                if span > 1
                else pa.nulls(len(starts) + 1, pa.binary())
            ),
            "memo": pa.concat_arrays(
                [pa.nulls(len(starts), pa.binary()), pa.array([_serialize_state(memo)])]
            ),
        }
    )


def _deliver(
    parcels: DataFrame, reduction: ShardReducer, fan: int, span: int, tasks: int
) -> DataFrame:
    """Route packets to their shards and replace their records with replies. A multi-shard range uses ``span`` relays."""

    def apply_by_group(
        rows: DataFrame, group_key: Column, handler: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        def run(key: tuple, arrived: pa.Table) -> pa.Table:
            return handler(key[0].as_py(), arrived.drop_columns("group"))

        partitioned_df = rows.withColumn(
            "group", group_key.cast("int")
        ).repartitionById(tasks, col("group"))
        return partitioned_df.groupBy("group").applyInArrow(run, PARCELS)

    if span == 1:
        return apply_by_group(
            parcels, col("stop"), lambda _, arrived: reduction.answer(arrived)
        )
    relay = col("stop") * span + pmod(xxhash64("sender"), lit(span))
    forwarded_df = apply_by_group(
        parcels,
        relay,
        partial(_forward_packets, record=reduction.record, fan=fan, span=span),
    )
    replies_df = _deliver(forwarded_df, reduction, fan, span // fan, tasks)
    return apply_by_group(
        replies_df,
        col("sender"),
        lambda _, arrived: _route_replies(arrived, reduction.reply),
    )


def _forward_packets(
    relay: int, arrived: pa.Table, record: np.dtype, fan: int, span: int
) -> pa.Table:
    """Merge packets and split them into ``fan`` subranges, saving the incoming packet metadata as the relay's state."""
    records = TextBuffer.of(arrived["records"]).data.view(record)
    shards = TextBuffer.of(arrived["shards"]).data.view(np.uint32)
    order = np.argsort(shards, kind="stable")
    first_dest = relay // span * fan
    memo = arrived.drop_columns("records").to_pydict()
    return _build_packets(
        relay,
        records[order],
        shards[order],
        span // fan,
        range(first_dest, first_dest + fan),
        memo,
    )


def _route_replies(reply_packets: pa.Table, reply_type: np.dtype) -> pa.Table:
    metadata = pa.table(
        _deserialize_state(reply_packets["memo"].drop_null()[0].as_buffer())
    )
    shards = TextBuffer.of(metadata["shards"])
    replies = TextBuffer.of(reply_packets.sort_by("stop")["records"]).data
    reordered = np.empty(
        (len(replies) // reply_type.itemsize, reply_type.itemsize), np.uint8
    )
    reordered[np.argsort(shards.data.view(np.uint32), kind="stable")] = replies.reshape(
        reordered.shape
    )
    records = _to_binary_array(reordered, shards.offsets // 4 * reply_type.itemsize)
    columns = [
        metadata["stop"],
        metadata["sender"],
        records,
        pa.nulls(len(metadata)),
        metadata["memo"],
    ]
    return pa.table(columns, reply_packets.column_names).cast(reply_packets.schema)


def make_count_reducer(kinds: int = 1) -> ShardReducer:
    """Build a reducer that sums the counts emitted by `request_counts`.

    Keys are truncated to 32 bits within a shard, and per-block counts are quantized to `COUNT_STEPS`.
    Totals are therefore approximate, but equal keys get equal totals and no duplicate is ever missed.
    """

    def sum_counts(records: np.ndarray) -> np.ndarray:
        _, group_ids = group_rows(records["key"])
        totals = np.column_stack(
            [
                np.bincount(group_ids, COUNT_STEPS[levels])
                for levels in records["counts"].T
            ]
        )
        return np.minimum(totals, 2**16 - 1).astype(np.uint16)[group_ids]

    return ShardReducer(
        np.dtype([("key", "u4"), ("counts", "u1", (kinds,))]),
        np.dtype(("u2", (kinds,))),
        sum_counts,
    )


def request_counts(*kinds: np.ndarray, memo: object = None) -> ShuffleRequest:
    """Request the corpus-wide frequency of each 64-bit key, counted separately for each array in ``kinds``."""
    keys = np.concatenate(kinds)
    unique_indices, group_ids = group_rows(keys)
    ids_by_kind = np.split(
        group_ids, lengths_to_offsets([len(kind) for kind in kinds])[1:-1]
    )
    counts = np.column_stack(
        [np.bincount(ids, minlength=len(unique_indices)) for ids in ids_by_kind]
    )
    levels = np.searchsorted(COUNT_STEPS, counts, "right") - 1
    return ShuffleRequest(
        keys[unique_indices], {"key": keys[unique_indices], "counts": levels}, memo
    )


def read_counts(block: Block, *kinds: np.ndarray) -> list[np.ndarray]:
    """Return one row of totals per key. The keys must match those passed to `request_counts`."""
    totals = block.replies[group_rows(np.concatenate(kinds))[1]].astype(np.int32)
    return np.split(totals, lengths_to_offsets([len(kind) for kind in kinds])[1:-1])


def _reduce_duplicates(records: np.ndarray) -> np.ndarray:
    _, group_ids = group_rows(*records["digest"].T)
    return np.rec.fromarrays(
        [
            group_min(group_ids, records["first"]),
            np.bincount(group_ids, records["copies"]),
        ]
    )[group_ids]


COPY_FINDING = ShardReducer(
    np.dtype([("digest", "u8", (4,)), ("first", "i8"), ("copies", "i8")]),
    np.dtype([("first", "i8"), ("copies", "i8")]),
    _reduce_duplicates,
)


@dataclass(frozen=True)
class _DigestState:
    """Maps each row to the index of the digest record for its text."""

    group: np.ndarray


def request_duplicates(texts: TextBuffer, ranks: np.ndarray) -> ShuffleRequest:
    """Build a `COPY_FINDING` request for the row count and minimum rank of each distinct text."""
    digests = b"".join(
        hashlib.sha256(text).digest()
        for text in np.split(texts.data, texts.offsets[1:-1])
    )
    digests = np.frombuffer(digests, np.uint64).reshape(-1, 4)
    unique_indices, group_ids = group_rows(*digests.T)
    records = {
        "digest": digests[unique_indices],
        "first": group_min(group_ids, ranks),
        "copies": np.bincount(group_ids),
    }
    return ShuffleRequest(digests[unique_indices, 0], records, _DigestState(group_ids))


def read_duplicates(block: Block) -> np.ndarray:
    """Return the minimum rank (``first``) and row count (``copies``) for each row's text."""
    return block.replies[block.recall(_DigestState).group]
