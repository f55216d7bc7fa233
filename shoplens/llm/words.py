"""Words of Arrow text columns as NumPy arrays: positions and rolling hashes.

A word is a run of characters other than space and the control characters tab to
carriage return. Texts are read as UTF-8 bytes, where those separators are single bytes,
so a whole batch is split and hashed with a few array operations and no Python strings.

All hashes are polynomials modulo 2**64 with an odd base. Because an odd base has an
inverse, the hash of any span follows from two prefix sums: a Rabin-Karp hash of every
span without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
BASE = 0x9E3779B97F4A7C15 ^ 0x6  # odd, and 3 modulo 8: its powers share few low bits
BATCH_BYTES = 1 << 20
_SLICE = 1 << 15

_powers: dict[str, np.ndarray] = {}


def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)


def _folded(values: np.ndarray) -> np.ndarray:
    """The same values with A-Z taking those of a-z."""
    out = values.copy()
    out[65:91] = values[97:123]
    return out


BYTE_VALUES = _byte_values()
FOLDED_VALUES = _folded(BYTE_VALUES)
IS_WORD = ~np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` (or more) powers of the base and of its inverse."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(_SLICE + 1, n)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _letter_bytes() -> np.ndarray:
    """ASCII letters and digits and all bytes of other characters."""
    letters = np.zeros(256, bool)
    for low, high in ((48, 57), (65, 90), (97, 122), (128, 255)):
        letters[low:high + 1] = True
    return letters


LETTERS = _letter_bytes()


class Words(NamedTuple):
    """The words of a batch of texts: byte ``start`` and ``end`` of each in ``data``;
    text i holds the words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, fold_case)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(at):
        at = np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def letter_words(texts: pa.Array) -> Words:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return split_words(pc.utf8_lower(texts), LETTERS)


def split_words(texts: pa.Array, is_word: np.ndarray = IS_WORD) -> Words:
    """The words of each text; ``is_word`` tells for each byte whether words may hold it."""
    data, offsets = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    inside = is_word[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap.

    ``fold_case`` gives A-Z the values of a-z. Bytes are taken in slices, so memory does
    not grow with the batch, only with its longest span.
    """
    return span_hashes_of(data, start, end, FOLDED_VALUES if fold_case else BYTE_VALUES)


def span_hashes_of(items: np.ndarray, start: np.ndarray, end: np.ndarray,
                   values: np.ndarray | None = None) -> np.ndarray:
    """The same for spans of any 64-bit items, or of small ones that ``values`` maps."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _SLICE, "right")))
        low, high = int(start[i]), int(end[j - 1])
        part = items[low:high] if values is None else values[items[low:high]]
        up, down = powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(part * up[:high - low], out=sums[1:])
        out[i:j] = (sums[end[i:j] - low] - sums[start[i:j] - low]) * down[start[i:j] - low]
        i = j
    return mixed(out + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive values (as many as fit)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(0, n, _SLICE):
        part = hashes[i:min(i + _SLICE, n) + size - 1]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        m = len(part) - size + 1
        out[i:i + m] = (sums[size:] - sums[:m]) * down[:m]
    return mixed(out)


def small_batches(batches: Iterator[pa.RecordBatch], text: str,
                  limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths)
        i = 0
        while i < len(total):
            floor = total[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(total, floor + limit, "right")))
            yield batch.slice(i, j - i)
            i = j


def by_small_batches(texts: pa.Array, function, limit: int = BATCH_BYTES) -> pa.Array:
    """Apply ``function`` to a text column piece by piece, to bound its memory."""
    column = pa.RecordBatch.from_arrays([texts], names=["text"])
    done = [function(b.column(0)) for b in small_batches(iter([column]), "text", limit)]
    return pa.concat_arrays(done) if done else function(texts)
