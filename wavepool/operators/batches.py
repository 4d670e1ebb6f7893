"""Helpers for vectorized processing of Arrow batches within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def group_rows_by_cell(batch: pa.RecordBatch, by: Sequence[str]) -> list[np.ndarray]:
    """Return the row indices of each ``by`` group in the batch. Null is treated as a regular key value."""
    row_indices = np.arange(batch.num_rows)
    if not by:
        return [row_indices]
    key_table = pa.Table.from_batches(
        [batch.select(list(by)).append_column("_row", pa.array(row_indices))]
    )
    grouped = key_table.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )
    index_lists = grouped["_row_list"].combine_chunks()
    return np.split(index_lists.values.to_numpy(), index_lists.offsets.to_numpy()[1:-1])


def with_cell_keys(
    batch: pa.RecordBatch,
    by: Sequence[str],
    row_indices: np.ndarray,
    columns: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Build a batch from the result ``columns`` and the grouping keys of the input rows at ``row_indices``."""
    return pa.record_batch({key: batch[key].take(row_indices) for key in by} | columns)
