"""Words of whole Arrow text columns as numpy arrays.

Texts are handled as the UTF-8 bytes that Arrow already holds: word borders
are ASCII in every rule used here, so no text is decoded. A batch is walked in
pieces of about ``PIECE`` bytes, each holding whole texts; memory follows the
piece (or the longest single text), not the batch.

Word hashes are 64-bit polynomials over randomised byte codes, finished by an
avalanche step, so equal words have equal hashes in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The arrays made for a piece take up to a hundred times its size.
PIECE = 1 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U64)
    out[0] = 1
    return np.cumprod(out, dtype=_U64)


_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS, _INVERSES = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)
_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
CODES_EXACT, CODES_LOWER = _CODES, _CODES[_LOWER]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and everything beyond ASCII.
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Piece:
    """Some whole texts of a batch: rows ``first`` up to ``first + len(borders) - 1``."""

    first: int
    data: np.ndarray  # their bytes
    borders: np.ndarray  # where each text begins, and the end of the last

    @property
    def rows(self) -> int:
        return len(self.borders) - 1


@dataclass
class Words:
    """Words of a piece in reading order."""

    text: np.ndarray  # row within the piece
    start: np.ndarray  # byte offsets within the piece
    end: np.ndarray
    hash: np.ndarray

    def borders(self, rows: int) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.text, np.arange(rows + 1))


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE) -> Iterator[Piece]:
    """The texts of a string column, null as empty, in pieces of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, where, raw = column.buffers()
    where = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    where = where.astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(where, where[a] + size, side="right")) - 1)
        yield Piece(a, data[where[a] : where[b]], where[a : b + 1] - where[a])
        a = b


def find_words(piece: Piece, inside: np.ndarray, codes: np.ndarray = CODES_EXACT) -> Words:
    """Maximal runs of the bytes in ``inside``; a word never spans two texts."""
    here = inside[piece.data]
    full = piece.borders[:-1] < piece.borders[1:]
    first, last = here.copy(), here.copy()
    first[1:] &= ~here[:-1]
    last[:-1] &= ~here[1:]
    begins, ends = piece.borders[:-1][full], piece.borders[1:][full] - 1
    first[begins], last[ends] = here[begins], here[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(piece.borders, start, side="right") - 1
    return Words(text, start, end, hash_spans(piece.data, start, end, codes))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that are sorted and don't overlap."""
    at_start, at_end = np.zeros(len(start), _U64), np.zeros(len(end), _U64)
    carry, scale = 0, 1
    for a in range(0, len(data), _BLOCK):
        part = data[a : a + _BLOCK]
        sums = np.cumsum(codes[part] * _POWERS[: len(part)], dtype=_U64) * _U64(scale) + _U64(carry)
        for offsets, out in ((start, at_start), (end, at_end)):
            low, high = np.searchsorted(offsets, (a + 1, a + len(part) + 1))
            out[low:high] = sums[offsets[low:high] - a - 1]
        carry, scale = int(sums[-1]), scale * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
    back = _INVERSES[start % _BLOCK]
    for k in range(1, int(start[-1]) // _BLOCK + 1 if len(start) else 0):
        low, high = np.searchsorted(start, (k * _BLOCK, (k + 1) * _BLOCK))
        back[low:high] *= _U64(pow(_INVERSE, k * _BLOCK, 1 << 64))
    return mix((at_end - at_start) * back + (end - start).astype(_U64))


def runs_of_words(words: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word index of each run of ``k`` words within one text."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[k - 1 :] == text[:n])
    h = np.full(len(at), k, _U64)
    for j in range(k):
        h = h * _U64(_BASE) + words[at + j]
    return mix(h), at


def hash_stretches(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words ``first`` up to ``end`` (exclusive) of each stretch; stretches may overlap."""
    if not len(words):
        return np.zeros(0, _U64)
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(words * _powers(_BASE, len(words)), dtype=_U64)])
    return mix((sums[end] - sums[first]) * _powers(_INVERSE, len(words))[first] + (end - first).astype(_U64))


def as_long(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))
