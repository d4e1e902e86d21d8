"""Words and word shingles of whole texts.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240101)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def words(text: str | None) -> list[bytes]:
    """The lower-cased UTF-8 words of a text; none for null."""
    return text.encode().lower().split() if text else []


def _power(step: int, count: int) -> np.ndarray:
    """step**0, step**1, ... modulo 2**64, kept for later texts."""
    table = _powers.get(step)
    if table is None or len(table) < count:
        size = 1 << max(16, (count - 1).bit_length())
        with np.errstate(over="ignore"):
            table = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, step, np.uint64)], dtype=np.uint64)
        _powers[step] = table
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    data = (text or "").encode()
    data = np.frombuffer(data.lower() if lower else data, np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power(_STEP, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_STEP_BACK, len(data))[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """A hash of each stretch of ``width`` bytes; none if there are fewer."""
    count = len(data) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[np.frombuffer(data, np.uint8)] * _power(_STEP, len(data)), out=total[1:])
    return (total[width:] - total[:count]) * _power(_STEP_BACK, count)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words; of the whole sequence if it is shorter."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_STEP) + hashes[i : i + count])
    return total


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles."""
    return np.unique(sequence_hashes(word_hashes(text), width))
