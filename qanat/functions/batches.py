"""Parts of Arrow batches, so that Python workers hold little at a time.

A batch can have thousands of long texts, and as Python objects these take
several times their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters or list elements that are held as Python objects at once.
AT_ONCE = 1 << 20


def in_parts(batches: Iterator[pa.RecordBatch], column: str, at_once: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts that have ``at_once`` bytes or elements in ``column`` at most, or a single row."""
    for batch in batches:
        values = batch[column]
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + at_once, "right")))
            yield batch.slice(at, upto - at)
            at = upto
