"""Rebatch a task's Arrow record batches so that memory usage is independent of partition size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

WINDOW_BYTES = 32 << 20


def windows(
    batches: Iterable[pa.RecordBatch], max_rows: int, flush_bytes: int = WINDOW_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, flushing whenever the buffer reaches ``max_rows`` rows or at least ``flush_bytes``."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            chunk = batch[: max_rows - buffered_rows]
            batch = batch[max_rows - buffered_rows :]
            buffer.append(chunk)
            buffered_rows = buffered_rows + len(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            if buffered_rows == max_rows or buffered_bytes >= flush_bytes:
                output_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_rows = 0
                buffered_bytes = 0
                yield output_batch
    if buffer:
        yield pa.concat_batches(buffer)
