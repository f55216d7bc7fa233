"""Token ids of whole text columns, encoding each distinct word once per task.

Byte-pair encoding a word costs far more than finding it, and words repeat. Texts are
therefore cut into units that the tokenizer can never join, equal units are found by hash,
and only new ones are encoded. This needs a tokenizer that drops white space, splits
letters from punctuation and lower-cases (as those with word-end marks do); then the ids
of a text are exactly those of its units in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplens.llm.words import IS_WORD, span_hashes, utf8

# Known units are found by the low bits of their hash; a unit may take another's place.
SLOTS = 1 << 21
# Beyond this many remembered ids, memory starts anew.
KNOWN_IDS = 12_000_000


def _byte_kinds() -> np.ndarray:
    """0: white space, 1: ASCII letter or digit, 2: ASCII punctuation, 3: what may join
    either (the apostrophe of contractions and every byte of other characters)."""
    kinds = np.full(256, 2, np.uint8)
    kinds[~IS_WORD] = 0
    for low, high in ((48, 57), (65, 90), (97, 122)):
        kinds[low:high + 1] = 1
    kinds[39] = 3
    kinds[128:] = 3
    return kinds


KINDS = _byte_kinds()


# Places where tokenizers differ: white space, case, accents, contractions, digits, punctuation.
SAMPLE = "It's  ONE word-break,\n\tnot two: a1b2c3 \u00c9t\u00e9 e\u0301t\u00e9 (3.14) don't_stop 42nd\u4f60\u597d... <b>end</b> "


class TextEncoder:
    """Encodes batches of texts, remembering the ids of the units it has met.

    A tokenizer whose ids of a text are not those of its units encodes whole texts instead,
    which is slower. ``SAMPLE`` tells them apart.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        self.by_units = True
        expected = self.tokenizer.encode(SAMPLE, add_special_tokens=False).ids
        self.by_units = next(self.encode(pa.array([SAMPLE]))).tolist() == expected
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(SLOTS, np.uint64)
        self.number = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.length = np.zeros(0, np.int32)
        self.start = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order (null: none)."""
        if not self.by_units:
            for found in self.tokenizer.encode_batch([x or "" for x in texts.to_pylist()], add_special_tokens=False):
                yield np.array(found.ids, np.uint32)
            return
        data, offsets = utf8(texts)
        start, end = self._units(data, offsets)
        first = np.searchsorted(start, offsets)
        unit = self._lookup(data, start, end)
        length = self.length[unit]
        after = np.cumsum(length)
        ids = self.ids[np.repeat(self.start[unit] - after + length, length)
                       + np.arange(int(length.sum()))]
        at = np.concatenate([[0], after])[first]
        direct = self._holding_special(texts)
        for i in range(len(texts)):
            if direct[i]:
                found = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                yield np.array(found, np.uint32)
            else:
                yield ids[at[i]:at[i + 1]]

    def _units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = KINDS[data]
        # A unit begins after white space, at a text's start and where 1 and 2 meet.
        begins = np.ones(len(data), bool)
        begins[1:] = (kind[:-1] == 0) | ((kind[1:] ^ kind[:-1]) == 3) & (kind[1:] != 0) & (kind[:-1] != 3) & (kind[1:] != 3)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(begins & (kind != 0))
        ends = np.ones(len(data), bool)
        ends[:-1] = begins[1:] | (kind[1:] == 0)
        return start, np.flatnonzero(ends & (kind != 0)) + 1

    def _lookup(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each unit among those known; new ones are encoded."""
        codes, distinct = pd.factorize(span_hashes(data, start, end, fold_case=True))
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        slot = (distinct & np.uint64(SLOTS - 1)).astype(np.int64)
        number = np.where(self.hash[slot] == distinct, self.number[slot], -1)
        new = np.flatnonzero(number < 0)
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            ids, length = self._encode_units(
                [raw[a:b].decode() for a, b in zip(start[example[new]].tolist(),
                                                   end[example[new]].tolist(), strict=True)])
            number[new] = np.arange(len(new)) + len(self.length)
            self.hash[slot[new]], self.number[slot[new]] = distinct[new], number[new]
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, ids])
        return number[codes]

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the units, one after another, and how many each has.

        Many units go to the tokenizer as one text; where a token begins in it tells its
        unit.
        """
        texts = [units[i:i + 1000] for i in range(0, len(units), 1000)]
        found = self.tokenizer.encode_batch([" ".join(x) for x in texts], add_special_tokens=False)
        ids, length = [], []
        for text, encoding in zip(texts, found, strict=True):
            begins = np.cumsum([0] + [len(x) + 1 for x in text])
            at = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding))
            length.append(np.diff(np.searchsorted(at, begins)))
            ids.append(np.array(encoding.ids, np.uint32))
        return np.concatenate(ids), np.concatenate(length).astype(np.int32)

    def _holding_special(self, texts: pa.Array) -> np.ndarray:
        """Which texts contain a token that is matched as written, across units."""
        out = np.zeros(len(texts), bool)
        for token in self.special:
            out |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return out
