"""Piece encoding that keeps offsets, and decoding.

Every text is encoded with a piece model, and every piece is projected to
the bytes of the original text it stands for: the model's character map
records where each normalised byte came from, so the running length of the
pieces gives their spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from velotrip.llm.batches import memory_returned, record_batches, text_groups
from velotrip.llm.character_map import CharacterMap


class PieceCodec:
    """Encodes and decodes with a serialised piece model."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._map = CharacterMap.of_model(model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._lengths = np.array(
            [
                0 if self._model.is_control(i) else 1 if self._model.is_byte(i) else len(piece.encode())
                for i, piece in enumerate(pieces)
            ]
        )
        self.end_id = self._model.eos_id()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text, without an end id."""
        return (np.array(self._model.encode(text), np.int32) for text in texts)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and byte after the last of each id in the original."""
        aligned = self._map.align(text.encode())
        unknown = self._model.unk_id()
        lengths = self._lengths[ids]
        if unknown >= 0 and (ids == unknown).any():
            lengths = np.array([len(piece.encode()) for piece in self._model.encode(text, out_type=str)])
        ends = np.cumsum(lengths)
        if ids.size and ends[-1] != len(aligned) - 1:
            raise ValueError("the pieces do not add up to the normalised text")
        return aligned[ends - lengths], aligned[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


def _encoded(codec: PieceCodec, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, np.ndarray]]:
    for doc_ids, texts in text_groups(batches):
        yield from zip(doc_ids, texts, codec.encode(texts), strict=True)


def encode_pieces(docs: DataFrame, model: bytes, columns: tuple[str, ...] = ("ids", "starts", "ends", "decoded")) -> DataFrame:
    """``doc_id`` and the given ``columns`` for each text.

    ``ids`` close with the end id, whose span is empty and lies at the end of
    the text.  ``starts`` and ``ends`` are the pieces' spans in bytes of the
    original text in UTF-8; ``decoded`` is what the model makes of the ids.
    A null text is an empty one.  Rows are handled one by one, so repeated
    and null ids are kept as they are; other columns are ignored.
    """
    kinds = {name: pa.string() if name == "decoded" else pa.list_(pa.int32()) for name in columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)

        def rows():
            for doc_id, text, ids in _encoded(codec, batches):
                closed = np.append(ids, codec.end_id).astype(np.int32)
                made = {"ids": closed}
                if "starts" in kinds or "ends" in kinds:
                    size = len(text.encode())
                    made["starts"], made["ends"] = (np.append(x, size).astype(np.int32) for x in codec.spans(text, ids))
                if "decoded" in kinds:
                    made["decoded"] = codec.decode(closed)
                yield doc_id, *(made[name] for name in columns)

        yield from record_batches(rows(), pa.schema({"doc_id": pa.int64(), **kinds}), 100)

    types = [f"{name} {'string' if name == 'decoded' else 'array<int>'}" for name in columns]
    return docs.select("doc_id", "text").mapInArrow(memory_returned(run), ", ".join(["doc_id long", *types]))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """What ``encode_pieces`` gives, as counts and digests.

    Returns ``doc_id``, ``n_tokens`` (with the end id), ``ids_sha256`` (of
    the decimal ids joined by spaces), ``decoded_sha256`` (of the decoded
    text in UTF-8) and ``n_bytes`` (bytes of the original that the pieces'
    spans cover).  The digests are taken where the ids are made, so that no
    id leaves its task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)

        def rows():
            for doc_id, text, ids in _encoded(codec, batches):
                starts, ends = codec.spans(text, ids)
                covered = int(ends[-1] - starts[0]) if ids.size else 0
                closed = np.append(ids, codec.end_id)
                numbers = closed.tolist()
                yield (
                    doc_id,
                    len(numbers),
                    hashlib.sha256(" ".join(map(str, numbers)).encode()).hexdigest(),
                    hashlib.sha256(codec.decode(closed).encode()).hexdigest(),
                    covered,
                )

        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "n_tokens": pa.int64(),
                "ids_sha256": pa.string(),
                "decoded_sha256": pa.string(),
                "n_bytes": pa.int64(),
            }
        )
        yield from record_batches(rows(), schema)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long"
    return docs.select("doc_id", "text").mapInArrow(memory_returned(run), schema)
