"""The compiled character map of a piece model, with source alignment.

A piece model normalises text before it cuts it into pieces: at each place
the longest prefix that its character map knows is replaced, white space is
written as a visible mark, and a mark may be put in front.  The map is
stored as a double-array trie followed by the replacement strings.
``CharacterMap.align`` gives, for every byte of the normalised text, the
byte of the original text it came from, which is what turns lengths of
pieces into spans of the original.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

MARK = "▁".encode()


def _fields(message: bytes):
    """(number, value) of each field of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        kind = tag & 7
        if kind == 0:
            value, at = varint(at)
        elif kind == 2:
            size, at = varint(at)
            value, at = message[at : at + size], at + size
        else:
            size = 8 if kind == 1 else 4
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


@dataclass(frozen=True)
class CharacterMap:
    """How a model normalises: its trie, replacements and white space rules."""

    units: np.ndarray
    replacements: bytes
    dummy_prefix: bool = True
    trims_spaces: bool = True
    marks_spaces: bool = True

    @classmethod
    def of_model(cls, model: bytes) -> CharacterMap:
        """The map of a serialised piece model."""
        # Numbers of the message's fields: normalizer settings in the model;
        # in them the compiled map and the three white space rules.
        settings = next((dict(_fields(v)) for n, v in _fields(model) if n == 3), {})
        compiled = settings.get(2, b"")
        units, replacements = np.zeros(0, np.uint32), b""
        if compiled:
            (size,) = struct.unpack_from("<I", compiled)
            units = np.frombuffer(compiled[4 : 4 + size], "<u4")
            replacements = compiled[4 + size :]
        return cls(units, replacements, *(bool(settings.get(n, 1)) for n in (3, 4, 5)))

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix at ``at`` and its replacement."""
        found = None
        node = self._child_base(0)
        for end in range(at, len(data)):
            node ^= data[end]
            unit = int(self.units[node])
            if unit & 0x800000FF != data[end]:
                break
            has_value = unit >> 8 & 1
            node ^= self._offset(unit)
            if has_value:
                place = int(self.units[node]) & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[place : self.replacements.index(b"\0", place)]
        return found

    def _child_base(self, node: int) -> int:
        return node ^ self._offset(int(self.units[node]))

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def align(self, text: bytes) -> np.ndarray:
        """Source byte of each normalised byte, and ``len(text)`` at the end."""
        if not text:
            return np.zeros(1, np.int64)
        if self.units.size:
            source, out = self._replaced(text)
        else:
            source, out = np.arange(len(text)), np.frombuffer(text, np.uint8)
        space = out == 32
        if self.trims_spaces:
            keep = ~space
            keep[1:] |= ~space[:-1]
            keep[np.flatnonzero(~space)[-1] + 1 if (~space).any() else 0 :] = False
            if space.any() and not (~space).any():
                return np.array([len(text)])
            keep[: np.flatnonzero(~space)[0]] = False
            source, space = source[keep], space[keep]
        width = np.where(space, len(MARK) if self.marks_spaces else 1, 1)
        aligned = np.repeat(source, width)
        front = (len(MARK) if self.marks_spaces else 1) if self.dummy_prefix else 0
        return np.concatenate([np.full(front, aligned[0] if aligned.size else 0), aligned, [len(text)]])

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        source, out, at = [], bytearray(), 0
        while at < len(text):
            known = self.longest_prefix(text, at)
            if known:
                size, new = known
            else:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at : at + size]
            # An unchanged character keeps its own bytes; a changed one is
            # traced to the first byte it came from.
            source.extend(range(at, at + size) if new == text[at : at + size] else [at] * len(new))
            out += new
            at += size
        return np.array(source, np.int64), np.frombuffer(bytes(out), np.uint8)
