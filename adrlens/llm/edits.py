"""Edit distance between word sequences, worked out on bit vectors.

Each step handles a whole column of the alignment as one integer whose bits
say where neighbouring cells differ (Myers 1999, Hyyrö 2003).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def _places(words: Sequence[int]) -> dict[int, int]:
    """For each word, the bits of the positions that hold it."""
    places: dict[int, int] = defaultdict(int)
    for i, w in enumerate(words):
        places[w] |= 1 << i
    return places


def banded_distance(a: Sequence[int], b: Sequence[int], limit: int) -> int:
    """Insertions, deletions and replacements that turn a into b; limit + 1 if more than ``limit``.

    Only the band of cells within ``limit`` of the diagonal is aligned.
    """
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    a, b = a[first : len(a) - last], b[first : len(b) - last]
    if not a or not b:
        return max(len(a), len(b))
    count = Counter(a)
    count.subtract(b)
    if max(sum(n for n in count.values() if n > 0), -sum(n for n in count.values() if n < 0)) > limit:
        return limit + 1
    limit_band = min(limit, max(len(a), len(b)))
    # Bit k of column j stands for row j - band + k.
    band, rows, places = limit_band, len(a), _places(a)
    mask, top = (1 << (2 * band + 1)) - 1, 2 * band
    up, down = ((1 << (band + 1)) - 1) << band, 0
    score = min(band, rows)
    for j, word in enumerate(b, 1):
        shift = j - band - 1
        same = places.get(word, 0)
        same = (same >> shift if shift >= 0 else same << -shift) & mask
        level = ((((same & up) + up) ^ up) | same | down) & mask
        right_up = (down | ~(level | up)) & mask
        right_down = level & up
        if j + band <= rows:
            score += 1 - (level >> top & 1)
        else:
            at = rows - j + band
            score += (right_up >> at & 1) - (right_down >> at & 1)
        up = (right_down | ~((level >> 1) | right_up)) & mask
        down = (level >> 1) & right_up
    return min(score, limit + 1)


def closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Smallest distance of ``item`` to any run of words in ``text``, and where the first such run ends."""
    places, mask, high = _places(item), (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = mask, 0, len(item), (len(item), 0)
    for j, word in enumerate(text, 1):
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(level | up)
        right_down = level & up
        score += bool(right_up & high) - bool(right_down & high)
        right_up, right_down = (right_up << 1) & mask, (right_down << 1) & mask
        up = (right_down | ~(level | right_up)) & mask
        down = level & right_up
        if score < best[0]:
            best = (score, j)
    return best
