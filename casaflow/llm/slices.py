"""Cutting Arrow batches of texts into pieces that fit a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters handled at once; the arrays made for them take some 50 bytes each.
CHARS_AT_ONCE = 600_000


def by_size(
    batch: pa.RecordBatch, text_col: str, limit: int = CHARS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``limit`` bytes of text each.

    A text longer than the limit is a slice of its own; no text is cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0)
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, text_col: str) -> list[str]:
    """The batch's texts, null as the empty text."""
    return [t or "" for t in batch.column(text_col).to_pylist()]
