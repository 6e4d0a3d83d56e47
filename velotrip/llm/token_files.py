"""Token-id files: documents as one long array of ids, with their borders.

A set of token files holds all documents in ascending ``doc_id`` order, cut
into shards by ranges of ids.  Each shard has two files:

* ``shard-N.ids``: the ids of its documents, one after another, each as a
  little-endian unsigned integer of two bytes, or four if the vocabulary
  needs them;
* ``shard-N.index``: the width of an id, then the documents' ids and the
  positions at which they start and end, both Elias-Fano coded.  A document
  is found without reading a table of 64-bit offsets.

A table of the shards, with the number of ids in front of each, is kept
beside them.  Files are written under a name of their own and then renamed,
so a task that runs again leaves the same files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velotrip.llm.batches import record_batches, text_groups
from velotrip.llm.elias_fano import EliasFano
from velotrip.llm.word_ids import WordEncoder

SHARDS = "shard int, n_docs long, n_ids long"

# Characters of text encoded at once; the more, the fewer words are looked up twice.
ENCODE_CHARS = 8_000_000

# Ids read from a shard's file at once.
READ_IDS = 4_000_000


class ByteEncoder:
    """Encodes with a byte-level tokenizer given as its JSON text."""

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        size = self._tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self._dtype = f"<u{self.width}"
        # Bytes of text behind each id: a piece has a letter for each of them.
        added = {i: token.content.encode() for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._lengths = np.array([len(added.get(i) or self._tokenizer.id_to_token(i) or "") for i in range(size)])
        self._words = WordEncoder(self._encode_words, self._ids, self._dtype)

    def _ids(self, text: str) -> list[int]:
        # The fast call leaves out the offsets, which nothing here needs.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Many words in one text, cut where the bytes of a word end."""
        found: list[bytes] = []
        for start in range(0, len(words), 1000):
            some = words[start : start + 1000]
            ids = np.array(self._ids("".join(some)), self._dtype)
            ends = np.cumsum(self._lengths[ids])
            borders = np.cumsum([len(word.encode()) for word in some])
            if np.isin(borders, ends).all():
                packed = ids.tobytes()
                cuts = [0, *((np.searchsorted(ends, borders) + 1) * self.width).tolist()]
                found += [packed[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                found += [np.array(self._ids(word), self._dtype).tobytes() for word in some]
        return found

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        return self._words.encode(texts)


@lru_cache(maxsize=1)
def byte_encoder(tokenizer: str) -> ByteEncoder:
    """The encoder of this Python worker, which knows the words of its last tasks."""
    return ByteEncoder(tokenizer)


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


def write_token_files(docs: DataFrame, tokenizer: str, uri: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into token files at ``uri``.

    ``uri`` is a folder that every executor can reach.  Each document's ids
    are followed by ``end_id``.  A null text is an empty one.  Documents
    without a ``doc_id`` have no place in the order and are left out; rows
    that share one follow each other.  Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        end = end_id.to_bytes(encoder.width, "little")
        shard = TaskContext.get().partitionId()
        store, folder = _folder(uri)
        store.create_dir(folder)
        own = f"{folder}/.{uuid.uuid4().hex}"
        doc_ids, ends = [], [0]
        with store.open_output_stream(f"{own}.ids") as out:
            for keys, texts in text_groups(batches, ENCODE_CHARS):
                for key, ids in zip(keys, encoder.encode(texts), strict=True):
                    out.write(ids.tobytes() + end)
                    doc_ids.append(key)
                    ends.append(ends[-1] + len(ids) + 1)
        with store.open_output_stream(f"{own}.index") as out:
            out.write(bytes([encoder.width]))
            out.write(EliasFano.encode(np.array(doc_ids, np.int64)).to_bytes())
            out.write(EliasFano.encode(np.array(ends, np.int64)).to_bytes())
        for kind in ("ids", "index"):
            store.move(f"{own}.{kind}", f"{folder}/shard-{shard:06d}.{kind}")
        schema = pa.schema({"shard": pa.int32(), "n_docs": pa.int64(), "n_ids": pa.int64()})
        yield from record_batches([(shard, len(doc_ids), ends[-1])], schema)

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select("doc_id", "text")
        .where("doc_id IS NOT NULL")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, SHARDS)
        .write.parquet(f"{uri}/shards")
    )


def read_token_files(spark: SparkSession, uri: str) -> DataFrame:
    """The documents of the token files at ``uri``.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (its ids, with the end id) and ``ids_crc32`` (of those ids
    as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _folder(uri)

        def rows():
            for batch in batches:
                for shard, before in zip(batch["shard"].to_pylist(), batch["before"].to_pylist()):
                    path = f"{folder}/shard-{shard:06d}"
                    with store.open_input_stream(f"{path}.index") as file:
                        index = file.read()
                    doc_ids, at = EliasFano.from_bytes(index, 1)
                    borders, _ = EliasFano.from_bytes(index, at)
                    ends, width, first = borders.values, index[0], 0
                    with store.open_input_stream(f"{path}.ids") as file:
                        while first < doc_ids.n:
                            last = max(first + 1, int(np.searchsorted(ends, ends[first] + READ_IDS, "right")) - 1)
                            ids = np.frombuffer(file.read(int(ends[last] - ends[first]) * width), f"<u{width}")
                            ids = ids.astype("<u4")
                            for i in range(first, last):
                                own = ids[ends[i] - ends[first] : ends[i + 1] - ends[first]]
                                yield int(doc_ids.values[i]), before + int(ends[i]), len(own), zlib.crc32(own.tobytes())
                            first = last

        schema = pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
        )
        yield from record_batches(rows(), schema, 10_000)

    # One row per shard, however many documents there are.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(SHARDS).parquet(f"{uri}/shards").select(
        "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(parts, "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
