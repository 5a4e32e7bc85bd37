"""Arrow batches cut at group boundaries, for tasks that work on whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.RecordBatch]:
    """Join batches sorted by the integer column ``key`` into ones of about ``size`` bytes that
    hold all rows of each of their keys."""
    waiting, held = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        held += batch.nbytes
        if held > size:
            table = pa.Table.from_batches(waiting)
            keys = table.column(key).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if whole:
                yield table.slice(0, whole).combine_chunks().to_batches()[0]
                table = table.slice(whole)
            waiting, held = table.to_batches(), table.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
