"""Hashes of words and of runs of words, for whole batches of texts at once.

Words are what stands between ASCII white space.  Hashes are polynomials over
random 64-bit values modulo 2**64, so those of all words, and of all windows
over them, come from running sums in a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z like a-z
_BASE = 0x9E3779B97F4A7C15 - 2  # 3 modulo 8: its powers differ in all but a few low bits
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of text that are hashed at once.
PIECE_BYTES = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES), _powers(_INVERSE, PIECE_BYTES)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit of 64-bit values over all bits (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, text: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows with about ``most_bytes`` of text in column ``text``."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes, prepend=0))
    for at, to in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if to > at:
            yield batch.slice(at, to - at)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (with a last end); null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def span_hashes(data: np.ndarray, begins: np.ndarray, stops: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of spans of bytes, which lie in order and don't overlap."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    hashes, at = np.empty(len(begins), np.uint64), 0
    while at < len(begins):
        low = begins[at]
        to = max(at + 1, int(np.searchsorted(stops, low + PIECE_BYTES, "right")))
        part = data[low:stops[to - 1]]
        up, down = (_UP, _DOWN) if len(part) <= PIECE_BYTES else (_powers(_BASE, len(part)), _powers(_INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[:len(part)], out=sums[1:])
        hashes[at:to] = (sums[stops[at:to] - low] - sums[begins[at:to] - low]) * down[begins[at:to] - low]
        at = to
    return mixed(hashes)


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words in a row, and where each text's words begin (with a last end).

    ``fold_case`` takes A-Z for a-z.  Null and blank texts have no words.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    blank = _BLANK[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[bounds] = True
    begins = ~blank
    begins[1:] &= blank[:-1] | edge[1:-1]
    stops = ~blank
    stops[:-1] &= blank[1:] | edge[1:-1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return span_hashes(data, begins, stops, fold_case), np.searchsorted(begins, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; the n-th belongs to the run that begins at word n.

    Runs go on over the ends of texts; callers leave those out.
    """
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, PIECE_BYTES - size):
        part = words[at:at + PIECE_BYTES - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        found = (sums[size:] - sums[:-size]) * _DOWN[:len(part) - size + 1]
        out[at:at + len(found)] = found[:count - at]
    return mixed(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether ``size`` words begin there before its text ends."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return left >= size
