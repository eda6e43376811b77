"""Vectorised hashing of the words of a text, for use inside Spark tasks.

Works on UTF-8 bytes with NumPy, so the cost per text is a few array passes
and no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

#: The six ASCII white-space bytes that separate words: space, tab to carriage return.
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_WINDOW = 1 << 20

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACE_BYTES)] = False

#: Bytes of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(codes: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the maximal runs of ``word_bytes`` in ``codes``."""
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[codes]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hashes`` reads any span's hash."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers_of(_MULTIPLIER, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def windows(data: bytes, size: int = _WINDOW):
    """Cut ``data`` at white space into parts of about ``size`` bytes, so that a text of any length needs bounded memory."""
    start = 0
    while len(data) - start > size:
        end = start + size
        while end < len(data) and NOT_SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of every word (run of non-space characters) in order, with A-Z lower-cased."""
    parts = []
    for part in windows((text or "").encode("utf-8", "surrogatepass").lower()):
        codes = np.frombuffer(part, dtype=np.uint8)
        parts.append(span_hashes(prefix_sums(codes), *word_spans(codes)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run of all its words."""
    if len(words) == 0:
        return words
    span = min(width, len(words))
    n = len(words) - span + 1
    total = np.full(n, span, dtype=np.uint64)
    for i in range(span):
        total = total * np.uint64(_MULTIPLIER) + words[i:i + n]
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))
