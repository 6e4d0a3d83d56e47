"""Passing texts through Arrow batches in bounded pieces."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Characters of text handled at once; one longer text is a group of its own.
GROUP_CHARS = 1_000_000


def memory_returned(run: Task) -> Task:
    """``run``, giving free memory back to the system once a task is over.

    Spark reuses its Python workers, and what a task has freed would
    otherwise stay with the worker, on top of what the next jobs need.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return whole


def text_groups(
    batches: Iterable[pa.RecordBatch], chars: int = GROUP_CHARS
) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts (first two columns) in groups of about ``chars``.

    A null text becomes an empty one.
    """
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py() or ""
            ids.append(key.as_py())
            texts.append(text)
            size += len(text) + 1
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of at most ``size`` rows."""

    def batch(held: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*held), schema.types)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch(held)
            held = []
    if held:
        yield batch(held)
