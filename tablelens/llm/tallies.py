"""Aggregate counts over short, high-cardinality and mostly rare keys, such as phrases.

Stored as a Spark row, such a count takes several times the space of its key. Tasks therefore
pre-aggregate their counts and emit one compressed payload per hash bucket. No task splits its counts
more than `FAN_OUT` ways: larger jobs add shuffle stages, each merging a few payloads and repartitioning
the sums into finer buckets. This keeps payloads large and group sizes bounded at any scale.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tablelens.llm.arrays import TextBuffer, run_start_mask, hash_spans, mix64

KEYS_AT_ONCE = 500_000
KEYS_PER_GROUP = 1_000_000
FAN_OUT = 1024
MAX_TASKS = 2**17
PARCELS = "bucket long, keys binary, counts binary"


def aggregate_counts(
    rows: DataFrame,
    count: Callable[[pa.RecordBatch], Iterator[pa.Table]],
    expected_keys: int,
) -> DataFrame:
    """Apply ``count`` to each batch of ``rows`` and return one row per ``key`` with its total ``n``.

    Keys must be non-empty UTF-8 bytes with no line feed. ``expected_keys`` estimates how many keys will
    be shuffled and is used only to size the shuffle. Frequent keys do not cause skew, because a task
    emits each key only once per buffer flush.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    target_groups = max(
        1,
        expected_keys / KEYS_PER_GROUP,
        min(parallelism, expected_keys * parallelism / KEYS_PER_GROUP),
    )
    n_stages = max(1, math.ceil(math.log(target_groups, FAN_OUT)))
    fan_out = math.ceil(target_groups ** (1 / n_stages))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for table in (
            table for batch in batches for table in count(batch) if len(table)
        ):
            buffer.append(table)
            if sum(map(len, buffer)) >= KEYS_AT_ONCE or len(buffer) >= FAN_OUT:
                yield from _partition_counts(
                    _sum_by_key(pa.concat_tables(buffer)), fan_out
                ).to_batches()
                buffer = []
        if buffer:
            yield from _partition_counts(
                _sum_by_key(pa.concat_tables(buffer)), fan_out
            ).to_batches()

    def shuffle_and_sum(
        payloads: DataFrame,
        stage: int,
        finalize: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Sum payloads by group, salting each bucket into as many groups as it will eventually be split into."""
        n_salts = fan_out ** (n_stages - stage)
        group = col("bucket") * n_salts + (
            pmod(xxhash64("keys", "counts"), lit(n_salts)) if n_salts > 1 else 0
        )
        n_tasks = min(fan_out**n_stages, MAX_TASKS)
        salted = payloads.withColumns(
            {"group": group, "task": (group % n_tasks).cast("int")}
        )
        grouped = salted.repartitionById(n_tasks, col("task")).groupBy("task", "group")
        return grouped.applyInArrow(
            lambda table: finalize(_sum_by_key(_unpack_counts(table))), schema
        )

    payloads = rows.mapInArrow(pre_aggregate, PARCELS)
    for stage in range(1, n_stages):
        payloads = shuffle_and_sum(
            payloads,
            stage,
            lambda totals, n_buckets=fan_out ** (stage + 1): _partition_counts(
                totals, n_buckets
            ),
            PARCELS,
        )
    totals = shuffle_and_sum(
        payloads, n_stages, lambda totals: totals, "key binary, n long"
    )
    return totals.withColumn("key", col("key").cast("string"))


def _sum_by_key(counts: pa.Table) -> pa.Table:
    summed = counts.group_by("key", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"key": summed["key"], "n": summed["n_sum"]})


def _partition_counts(counts: pa.Table, n_buckets: int) -> pa.Table:
    """Hash-partition counts into one payload per bucket, preserving key order so that shared prefixes compress well."""
    keys = TextBuffer.of(counts["key"])
    bucket = (
        mix64(hash_spans(keys.data, keys.offsets[:-1], keys.offsets[1:]))
        % np.uint64(n_buckets)
    ).view(np.int64)
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket = bucket[order]
    count_values = counts["n"].to_numpy()[order].astype("<i8")
    key_lines = TextBuffer.of(
        pc.binary_join_element_wise(counts["key"].take(order), b"", b"\n")
    )
    bucket_starts = np.flatnonzero(run_start_mask(bucket))
    payloads = {"bucket": bucket[bucket_starts], "keys": [], "counts": []}
    for start, end in pairwise([*bucket_starts.tolist(), len(bucket)]):
        payloads["keys"].append(
            _compress(
                key_lines.data[key_lines.offsets[start] : key_lines.offsets[end] - 1]
            )
        )
        payloads["counts"].append(
            _compress(count_values[start:end].view(np.uint8).reshape(-1, 8).T)
        )
    return pa.table(payloads)


def _unpack_counts(payloads: pa.Table) -> pa.Table:
    key_buffers, count_buffers = (
        [_decompress(value.as_buffer()) for value in payloads[name]]
        for name in ("keys", "counts")
    )
    count_bytes = np.concatenate(
        [
            np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T
            for byte_planes in count_buffers
        ]
    )
    keys = pc.split_pattern(pa.array(key_buffers), "\n").flatten()
    return pa.table(
        {"key": keys, "n": np.ascontiguousarray(count_bytes).view("<i8").ravel()}
    )


def _compress(values: np.ndarray) -> bytes:
    return pa.Codec("zstd", 3).compress(values.tobytes(), asbytes=True)


def _decompress(compressed: pa.Buffer) -> bytes:
    return pa.input_stream(compressed, compression="zstd").read()
