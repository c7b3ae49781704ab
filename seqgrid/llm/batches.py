"""Arrow rebatching helpers that keep a task's memory usage independent of its partition size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from seqgrid.plans.shapes import register_pickle_by_value

register_pickle_by_value(__name__)

# Sized so that a chunk's per-character numeric arrays fit in the CPU cache.
_CHUNK_CHARS = 1 << 17


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield small chunks of consecutive texts without splitting any text. Nulls become empty strings."""
    chunk, n_chars = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        n_chars += len(chunk[-1]) + 1
        if n_chars >= _CHUNK_CHARS:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def rebatch_by_group(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by the numeric ``key`` column so that no group is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
