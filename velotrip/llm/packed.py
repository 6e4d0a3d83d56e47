"""Small tables of findings that go back to the documents they are about."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.llm.batches import memory_returned
from velotrip.session import stored

# Most bytes of a table that is broadcast; a larger one is joined by shuffling.
BROADCAST_BYTES = 32_000_000

# What a broadcast row takes besides its packed bytes.
ROW_BYTES = 64


def packed_by_document(rows: DataFrame, pack: Callable[..., bytes], name: str) -> DataFrame:
    """One row for each ``doc_id`` of ``rows``, with the others packed.

    ``pack`` gets the other columns of a document's rows as arrays, in any
    order of rows, and its bytes become the column ``name``.  The table is
    marked for broadcast if its measured size allows.
    """
    others = [column for column in rows.columns if column != "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch[column] for column in others]
            packed = [pack(*(np.asarray(x[i].values) for x in lists)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", name])

    lists = rows.groupBy("doc_id").agg(
        F.collect_list(F.struct(*others)).alias("rows")
    ).select("doc_id", *(F.col(f"rows.{column}").alias(column) for column in others))
    packed = stored(lists.mapInArrow(memory_returned(run), f"doc_id long, {name} binary"), f"packed-{name}")
    size = packed.agg(F.sum(F.octet_length(name) + ROW_BYTES)).first()[0] or 0
    return F.broadcast(packed) if size <= BROADCAST_BYTES else packed
