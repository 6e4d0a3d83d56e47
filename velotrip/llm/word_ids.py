"""Encoding texts word by word with a tokenizer whose ids don't cross words.

Subword vocabularies split a text in front of white space before they merge
anything, so a word's ids, with those of the white space before it, depend on
nothing else.  Words repeat far more often than texts, so their ids are looked
up in a table that grows as words turn up.  Texts are cut, and words looked up
and replaced by their ids, many at once in Arrow arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words remembered at once, at some 100 bytes each; beyond them the half not met for longest is forgotten.
MAX_WORDS = 1_000_000

WHITE_SPACE = " \t\n\v\f\r"


class WordEncoder:
    """Ids of whole texts as arrays of ``dtype``.

    A word holds the white space before it.  ``encode_words`` gives the ids,
    packed as ``dtype``, of words that open with white space and don't end
    with it.  ``encode_text`` encodes a whole text and decides in every other
    case.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[bytes]],
        encode_text: Callable[[str], Sequence[int]],
        dtype: str,
    ):
        self._encode_words = encode_words
        self._encode_text = encode_text
        self._dtype = np.dtype(dtype)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        # When each word was last met, in calls of ``encode``.
        self._met = np.empty(0, np.int64)
        self._calls = 0

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Ids of each text; the texts are held together, so give some MB."""
        words, borders = _split(texts)
        coded = words.dictionary_encode()
        ids = self._ids_of(coded.dictionary).take(coded.indices)
        unknown = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        whole = set((np.searchsorted(borders, unknown, "right") - 1).tolist())
        _, offsets, packed = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[borders] // self._dtype.itemsize if len(ids) else borders
        every = np.frombuffer(packed, self._dtype, ends[-1]) if ends[-1] else np.empty(0, self._dtype)
        for i, text in enumerate(texts):
            if i in whole:
                yield np.array(self._encode_text(text), self._dtype)
            else:
                yield every[ends[i] : ends[i + 1]]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Packed ids of different words; null for those whose text has to be encoded as a whole."""
        found = pc.index_in(words, value_set=self._words)
        new = words.filter(found.is_null())
        at = found.fill_null(-1).to_numpy().copy()
        at[at < 0] = np.arange(len(new)) + len(self._words)
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, pa.array(self._learn(new.to_pylist()), pa.large_binary())])
        self._calls += 1
        self._met = np.concatenate([self._met, np.zeros(len(new), np.int64)])
        self._met[at] = self._calls
        ids = self._ids.take(pa.array(at))
        if len(self._words) > MAX_WORDS:
            kept = np.sort(np.argsort(self._met, kind="stable")[-(MAX_WORDS // 2) :])
            self._words, self._ids, self._met = self._words.take(kept), self._ids.take(kept), self._met[kept]
        return ids

    def _learn(self, words: list[str]) -> list[bytes | None]:
        ids: list[bytes | None] = [None] * len(words)
        inner = []
        for i, word in enumerate(words):
            if word[0] in WHITE_SPACE and not word[-1].isspace():
                inner.append(i)
            elif not word[-1].isspace() or not word.strip(WHITE_SPACE):  # opens or ends a text
                ids[i] = np.array(self._encode_text(word), self._dtype).tobytes()
        for i, packed in zip(inner, self._encode_words([words[i] for i in inner]), strict=True):
            ids[i] = packed
        return ids


def _split(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the places among them at which texts start and end."""
    encoded = [text.encode() for text in texts]
    starts = np.cumsum([0, *map(len, encoded)])
    data = b"".join(encoded)
    letters = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    white = np.isin(letters, np.frombuffer(WHITE_SPACE.encode(), np.uint8))
    cut = np.zeros(len(letters) + 1, bool)
    cut[1:-1] = white[1:] & ~white[:-1]
    cut[starts] = True
    cuts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return words, np.searchsorted(cuts, starts)
