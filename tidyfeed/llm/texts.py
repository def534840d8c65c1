"""Byte-level text helpers that run inside tasks, on Arrow columns and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = np.uint64


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8, one at a time; null gives b''."""
    for value in column:
        buffer = value.as_buffer()
        yield b"" if buffer is None else buffer.to_pybytes()


def byte_set(separators: bytes) -> np.ndarray:
    """A lookup of 256 flags: true for bytes that belong to words."""
    flags = np.ones(256, dtype=bool)
    flags[list(separators)] = False
    return flags


#: Words end at white space.
PLAIN_WORDS = byte_set(SPACES)
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
LETTER_WORDS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so nothing new collides)."""
    x = values ^ (values >> _WORD(30))
    x = x * _WORD(0xBF58476D1CE4E5B9)
    x ^= x >> _WORD(27)
    x = x * _WORD(0x94D049BB133111EB)
    return x ^ (x >> _WORD(31))


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, as long as asked for so far."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)
    code = mix(np.arange(1, 257, dtype=np.uint64))

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            n = max(n, 1 << 16)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))


def word_edges(raw: bytes, words: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of ``raw``."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = words[np.frombuffer(raw, dtype=np.uint8)]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(raw: bytes, words: np.ndarray = PLAIN_WORDS) -> np.ndarray:
    """A 64-bit hash of every word of ``raw``, in order.

    Long texts are hashed in segments cut between words, so memory stays bounded.
    """
    if len(raw) > _SEGMENT:
        starts, _ = word_edges(raw, words)
        cuts = starts[np.searchsorted(starts, np.arange(_SEGMENT, len(raw), _SEGMENT)).clip(max=len(starts) - 1)] \
            if len(starts) else starts
        cuts = np.unique(np.r_[0, cuts, len(raw)]).tolist()
        return np.concatenate([_hash_segment(raw[a:b], words) for a, b in zip(cuts, cuts[1:])])
    return _hash_segment(raw, words)


def _hash_segment(raw: bytes, words: np.ndarray) -> np.ndarray:
    starts, ends = word_edges(raw, words)
    _Powers.reach(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_Powers.code[np.frombuffer(raw, dtype=np.uint8)] * _Powers.up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words; of all words if there are fewer."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k: n - width + 1 + k] * _WORD(2 * k * k + 6 * k + 0x2545F4914F6CDD1D)
        total = total * _WORD(0xD1342543DE82EF95)
    return mix(total)
