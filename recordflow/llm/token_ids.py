"""Encoding texts into the token ids of a public byte-level tokenizer file.

Such tokenizers first split a text by a pattern and never merge across its
splits.  So texts can be cut where the pattern always splits: where white space
begins, and between a letter and an ASCII sign.  Most pieces are words that
occur over and over.  Each worker keeps the ids of pieces it has seen, found by
hash for a whole batch at once, and only new pieces go through the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from recordflow.llm.word_hashes import span_hashes, text_bytes

#: Pieces whose ids a worker keeps, in some tens of MB, and places of their hash table.
KEPT_PIECES, PLACES_BITS = 1 << 20, 21
#: Bytes of text that are encoded at once.
STEP = 1 << 22

_CODES = np.arange(256)
_BLANK = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_SIGN = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57))
#: White space beyond ASCII, as the splitting pattern has it.
_WIDE_BLANKS = "\x85\xa0                　"
_WIDE_BLANK = re.compile("|".join(_WIDE_BLANKS).encode())

#: A piece that the splitting pattern leaves whole: one word in Latin letters.
_IS_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Characters that byte-level vocabularies write for the bytes 0 to 255: the printable ones of
#: Latin-1 stand for themselves, the others are numbered from 256.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTED]
_WRITTEN = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}
_LATIN = {c: "".join(_WRITTEN[b] for b in chr(c).encode()) for c in range(256)}


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, adding no special tokens.

    Pieces are told apart by 64-bit hashes.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [re.compile(re.escape(t.content.encode())) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._hashes = np.zeros(1 << PLACES_BITS, np.uint64)
        self._numbers = np.zeros(1 << PLACES_BITS, np.int32)
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of known pieces, -1 for others."""
        found = np.full(len(hashes), -1, np.int64)
        open_, place = np.arange(len(hashes)), (hashes >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
        while len(open_):
            there = self._hashes[place]
            hit = there == hashes[open_]
            found[open_[hit]] = self._numbers[place[hit]]
            on = ~hit & (there != 0)
            open_, place = open_[on], (place[on] + 1) % len(self._hashes)
        return found

    def _keep(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        place = (hashes >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
        while len(hashes):
            free = self._hashes[place] == 0
            self._hashes[place[free]] = hashes[free]
            own = free & (self._hashes[place] == hashes)
            self._numbers[place[own]] = numbers[own]
            hashes, numbers, place = hashes[~own], numbers[~own], (place[~own] + 1) % len(self._hashes)

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces to the tables."""
        of_word = self._tokenizer.model.tokenize
        found = [[t.id for t in of_word(p.translate(_LATIN))] if _IS_WORD(p) else None for p in pieces]
        others = [n for n, ids in enumerate(found) if ids is None]
        for n, e in zip(others, self._tokenizer.encode_batch_fast([pieces[n] for n in others], add_special_tokens=False), strict=True):
            found[n] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for own in found for i in own), np.uint32, int(lengths.sum()))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids])

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces begin."""
        blank = _BLANK[data]
        letter = _LETTER[data]
        if (data >= 0xC2).any():
            after = np.flatnonzero(data[:-1] == 0xC3) + 1  # À to ÿ, but for the signs × and ÷
            letter[after[(data[after] != 0x97) & (data[after] != 0xB7)]] = True
            for m in _WIDE_BLANK.finditer(data):
                blank[m.start():m.end()] = True
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = (blank[1:] & ~blank[:-1]) | (_SIGN[data[1:]] & letter[:-1])
        for special in self._special:
            for m in special.finditer(data):
                cuts[m.start() + 1:m.end()] = False
        cuts[bounds] = True
        return np.flatnonzero(cuts[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, as uint32, and where each text's begin (with a last end).

        Null texts have none.
        """
        data, bounds = text_bytes(texts)
        begins = self._cuts(data, bounds)
        stops = np.append(begins[1:], len(data))
        parts, counts = [np.zeros(0, np.uint32)], np.zeros(len(begins) + 1, np.int64)
        at = 0
        while at < len(begins):
            to = max(at + 1, int(np.searchsorted(stops, begins[at] + STEP, "right")))
            ids, lengths = self._encode_pieces(data, begins[at:to], stops[at:to])
            parts.append(ids)
            counts[at + 1:to + 1] = lengths
            at = to
        return np.concatenate(parts), np.cumsum(counts)[np.searchsorted(begins, bounds)]

    def _encode_pieces(self, data: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = span_hashes(data, begins, stops) | np.uint64(1)
        own = self._find(hashes)
        missing = np.flatnonzero(own < 0)
        if len(missing):
            new, first, number = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            known = len(self._ends) - 1
            self._learn([data[a:b].tobytes().decode() for a, b in zip(begins[first].tolist(), stops[first].tolist(), strict=True)])
            own[missing] = known + number
            room = max(KEPT_PIECES - known, 0)
            self._keep(new[:room], np.arange(known, known + len(new[:room]), dtype=np.int32))
        low = self._ends[own]
        lengths = self._ends[own + 1] - low
        total = np.cumsum(lengths)
        ids = self._ids[np.repeat(low - total + lengths, lengths) + np.arange(total[-1])]
        if len(self._ends) > KEPT_PIECES + 1:
            self._ends = self._ends[:KEPT_PIECES + 1]
            self._ids = self._ids[:self._ends[-1]]
        return ids, lengths


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, which later tasks go on using."""
    return TextEncoder(path)
