"""Cutting spans of bytes out of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrip.llm.batches import memory_returned
from velotrip.llm.packed import packed_by_document


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they overlap or touch, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def without_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """``data`` without the given spans, which are in order and apart."""
    edges = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def cut_spans(docs: DataFrame, spans: DataFrame, least_bytes: int = 1) -> DataFrame:
    """Each text without its spans.

    ``spans`` has ``doc_id``, ``start`` and ``end`` in bytes of the text in
    UTF-8; they may overlap, and joined spans shorter than ``least_bytes``
    stay.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the bytes left), ``text`` (those bytes as text,
    without what is left of a character that was cut) and ``row`` (the row of
    ``docs`` as it was, but for its text).
    """

    def pack(starts: np.ndarray, ends: np.ndarray) -> bytes:
        starts, ends = merged(starts, ends)
        long = ends - starts >= least_bytes
        return np.stack([starts[long], ends[long]]).astype("<i4").tobytes()

    def cut(text: str, spans: bytes | None) -> tuple[int, int, int, str, str]:
        data = text.encode()
        starts, ends = np.frombuffer(spans or b"", "<i4").reshape(2, -1)
        kept = without_spans(data, starts, ends)
        return len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        for batch in batches:
            if batch.num_rows:
                found = [cut(t.as_py() or "", s.as_py()) for t, s in zip(batch["text"], batch["spans"], strict=True)]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, batch["row"]], names)

    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    row = F.struct(*others).alias("row")
    joined = docs.select("doc_id", "text", row).join(packed_by_document(spans, pack, "spans"), "doc_id", "left")
    schema = (
        T.StructType()
        .add("doc_id", "long")
        .add("n_bytes", "long")
        .add("n_removed", "long")
        .add("n_spans", "long")
        .add("kept_sha256", "string")
        .add("text", "string")
        .add(joined.schema["row"])
    )
    names = schema.names
    return joined.select("doc_id", "text", "spans", "row").mapInArrow(memory_returned(run), schema)
