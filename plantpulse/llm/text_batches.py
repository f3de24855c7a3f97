"""Small Arrow batches of texts, so that a task holds few texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text in a slice; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``SLICE_BYTES`` of text, without copying or dropping rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="int64") // SLICE_BYTES)) + 1
        for first, last in zip([0, *ends.tolist()], [*ends.tolist(), batch.num_rows]):
            if last > first:
                yield batch.slice(first, last - first)
