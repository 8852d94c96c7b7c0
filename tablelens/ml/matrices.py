"""Array columns as numpy matrices inside a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists without nulls as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def group_into_lists(owners: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
    """One list per row from values that are sorted by the row that owns them."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )


def sum_batch_statistics(
    rows: DataFrame, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Add up a small matrix over all batches of rows with ``features`` and ``label``; empty without rows.

    ``statistic`` gets a batch's features behind a column of ones, and its labels.
    """

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = statistic(
                np.insert(to_matrix(batch["features"]), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            total = part if total is None else total + part
        if total is not None:
            row, column = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch(
                {"row": row, "column": column, "value": total.ravel()}
            )

    partial = rows.select("features", "label").mapInArrow(
        partial_sum, "row bigint, column bigint, value double"
    )
    cells = sorted(partial.groupBy("row", "column").sum("value").collect())
    return (
        np.reshape([value for _, _, value in cells], (cells[-1].row + 1, -1))
        if cells
        else np.empty((0, 0))
    )
