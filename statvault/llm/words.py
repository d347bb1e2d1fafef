"""Words of a text as positions and 64-bit hashes, found on its UTF-8 bytes with numpy.

Texts are taken in blocks of about BLOCK_BYTES, each a few array passes without a Python
object per word, which is what lets the joins and classifiers of this package read whole
corpora. A longer text is a block of its own.
Letters A-Z count as a-z; no other character changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
# ASCII white space separates words; every other character belongs to one.
NON_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# Digits, letters and everything beyond ASCII belong to words.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20) >= 0x61) & (
    (_BYTES | 0x20) <= 0x7A) | (_BYTES >= 0x80)

BLOCK_BYTES = 1 << 18

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


class _Powers:
    """Powers of the hash step and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << n.bit_length()
            for name, base in (("up", _STEP), ("down", _STEP_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))


_POWERS = _Powers()


@dataclass
class Block:
    """The words of some consecutive texts; texts without words (null, empty) count too."""

    first: int  # index of the first text in its column
    raw: np.ndarray  # UTF-8 bytes of all texts
    text_starts: np.ndarray  # first byte of each text
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # the byte after each word
    bounds: np.ndarray  # text i has the words from bounds[i] to bounds[i + 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """A hash of each word; equal words hash alike wherever they are."""
        return hash_spans(self.raw, self.starts, self.ends)

    def words(self, a: int, b: int) -> list[str]:
        """Words ``a`` to ``b``, in lower case."""
        return [self.raw[i:j].tobytes().decode("utf-8", "replace").translate(_LOWER)
                for i, j in zip(self.starts[a:b], self.ends[a:b], strict=True)]


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def blocks(column: pa.Array, in_word: np.ndarray) -> Iterator[Block]:
    """Cut the texts of an Arrow string column into words.

    ``in_word`` says for each byte value whether words have it.
    """
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES)) - 1)
        own = offsets[first:last + 1] - offsets[first]
        text = raw[offsets[first]:offsets[last]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = in_word[text]
        after, before = inside[1:], inside[:-1]
        cut = np.zeros(len(text) + 1, bool)
        cut[own] = True  # a word never goes on in the next text
        starts, ends = np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))
        yield Block(first, text, own[:-1], starts, ends, np.searchsorted(starts, own))
        first = last


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    _POWERS.reach(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _POWERS.up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def hash_runs(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words of one text.

    Returns the hashes and the index of each run's first word.
    """
    count = max(0, len(hashes) - length + 1)
    runs = hashes[:count] + np.uint64(length)
    for i in range(1, length):
        runs = mix(runs) + hashes[i:i + count]
    ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    at = np.flatnonzero(np.arange(length, length + count) <= ends)
    return mix(runs[at]), at
