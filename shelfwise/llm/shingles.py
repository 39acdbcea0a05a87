"""Sets of word shingles as sorted 64-bit hashes.

Words are runs of characters other than ASCII white space, compared with A-Z
in lower case. A text with fewer words than a shingle has its whole word
sequence as its only shingle; a text without words has an empty set.
"""

from __future__ import annotations

import functools
import re

import numpy as np

_SEED = np.random.default_rng(20240607)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _SEED.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, np.bool_)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GAP = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word. Long texts are read in pieces that end between words, which bounds the memory."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        found.append(_piece_hashes(text[at:end]))
        at = end
    return np.concatenate(found)


def _piece_hashes(text: bytes) -> np.ndarray:
    """Word hashes from running sums of a polynomial over the bytes."""
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(1 << 17, 1 << (len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as ascending hashes."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    last = len(hashes) - size + 1
    total = np.full(last, size, np.uint64)
    for at in range(size):
        total += hashes[at:at + last] * _PLACE[at % 64]
        if at % 64 == 63:
            total = mix(total)
    found = np.sort(mix(total))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id that equal sets share."""
    total = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.asarray([total], np.uint64)).view(np.int64)[0])
