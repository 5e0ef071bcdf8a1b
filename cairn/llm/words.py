"""Words of whole texts as arrays of 64-bit hashes, computed over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A`` to ``Z`` count as ``a`` to ``z`` unless asked
otherwise.  Texts are handled in chunks of whole texts, so memory follows the
longest text and never the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_draw = np.random.default_rng(20240229)
_EXACT_VALUES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(WHITE_SPACE)] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer chunk comes."""

    up = _powers(_BASE, CHUNK_BYTES + 1)
    down = _powers(_INVERSE, CHUNK_BYTES + 1)

    @classmethod
    def least(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together and the n + 1 offsets; a null has no bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw, at


def chunks(at: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, last
        first = last


def spans(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, which also end at the ``cuts`` between texts."""
    n = len(inside)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = cuts[(cuts > 0) & (cuts < n)]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, exact: bool = False) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes, with ``A`` to ``Z`` as ``a`` to ``z`` unless ``exact``.

    Spans are in order and do not overlap.  They are hashed piece by piece, so
    that a long text needs little more than its hashes.
    """
    values, out, first = _EXACT_VALUES if exact else _BYTE_VALUES, np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(stops, starts[first] + CHUNK_BYTES, side="right")))
        begin = starts[first]
        out[first:last] = sequence_hashes(values[data[begin:stops[last - 1]]], starts[first:last] - begin, stops[first:last] - begin)
        first = last
    return out


def sequence_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of ``values``; spans may overlap."""
    up, down = _Powers.least(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return (total[stops] - total[starts]) * down[starts]


def word_spans(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk: first and last text, its bytes, where its texts are cut, and the starts and stops of its words."""
    raw, at = text_bytes(texts)
    for first, last in chunks(at):
        data, cuts = raw[at[first]:at[last]], at[first:last + 1] - at[first]
        yield first, last, data, cuts, *spans(_IN_WORD[data], cuts)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each chunk: first and last text, the hashes of its words, and each text's number of words."""
    for first, last, data, cuts, starts, stops in word_spans(texts):
        yield first, last, mix(span_hashes(data, starts, stops)), np.diff(np.searchsorted(starts, cuts))


def joined_words(data: np.ndarray, cuts: np.ndarray, starts: np.ndarray, stops: np.ndarray, kept: np.ndarray) -> Iterator[bytes]:
    """For each text the words marked in ``kept``, joined by one space."""
    # A word is copied with the white space behind it, which the last word of a text may lack.
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    last_byte = cuts[np.searchsorted(cuts, starts[kept], side="right")]
    edges[starts[kept]] = 1
    edges[np.minimum(stops[kept] + 1, last_byte)] -= 1
    copied = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    plain = np.where(_IN_WORD[data], data, np.uint8(ord(" ")))
    for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield plain[a:z][copied[a:z]].tobytes().rstrip(b" ")
