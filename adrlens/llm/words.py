"""Word sequences of whole Arrow columns as 64-bit hashes, without a Python loop over words.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Those six are single bytes in UTF-8 that occur
in no other character, so words can be cut and hashed on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
#: Bytes worked on at once; the arrays of one block take about 40 times as much.
BLOCK_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_EXACT = np.arange(1, 257, dtype=np.uint64)
_PLAIN = np.where([bytes([b]) in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for b in range(256)], np.uint64(0), _EXACT)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_BASE, BLOCK_BYTES), powers(_INVERSE, BLOCK_BYTES)


@dataclass
class Words:
    """The words of several texts in a row.

    hashes: one value per word; starts and ends: its bytes in ``data``;
    offsets: text i has the words offsets[i] to offsets[i + 1].
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hash data[start:end] for each word: a polynomial in the bytes' weights, from prefix sums."""
    up, down = _UP, _DOWN
    if len(data) > len(up):  # one word longer than a block
        up, down = powers(_BASE, len(data)), powers(_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def cut_words(texts: pa.Array, plain: bool = False, inside: np.ndarray = _IS_WORD, weights: np.ndarray | None = None) -> Words:
    """Cut and hash the words of every text; null and empty texts have none.

    plain: words that differ only in ASCII punctuation at their end hash alike.
    inside: for each byte value, whether words are made of it. weights: for
    each byte value, what it counts in the hash; bytes of equal weight are alike.
    """
    if weights is None:
        weights = _PLAIN if plain else _EXACT
    data, at = _text_bytes(texts)
    edge = np.zeros(len(data) + 2, bool)
    edge[1:-1] = inside[data]
    turn = np.flatnonzero(edge[1:] != edge[:-1])
    touching = np.unique(at[edge[at] & edge[at + 1]])  # one text's last word ends where the next text's first starts
    if len(touching):
        turn = np.sort(np.concatenate([turn, touching, touching]))
    starts, ends = turn[0::2], turn[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        hashes[first:last] = _hash_block(data[low:high], starts[first:last] - low, ends[first:last] - low, weights)
        first = last
    return Words(data, hashes, starts, ends, np.searchsorted(starts, at))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most_bytes``; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values; the last length - 1 positions have none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, have, at = np.zeros(n, np.uint64), 0, hashes
    # Runs of 1, 2, 4, ... values; those that add up to the length are chained.
    size = 1
    while size <= length:
        if length & size:
            out = mix(out * np.uint64(_BASE) + at[have : have + n])
            have += size
        if size * 2 <= length:
            at = mix(at[:-size] * np.uint64(_INVERSE) + at[size:])
        size *= 2
    return out
