"""Hashed words and word shingles of many texts at once, in numpy.

Texts arrive as Arrow string arrays.  A word is a run of ASCII letters, digits
and non-ASCII bytes, so texts should be lower-cased first (Spark's `lower`).
Hashes come from one polynomial prefix sum over the bytes, so no Python loop
runs per word, and they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at a time; bounds the temporary arrays, not the texts.
CHUNK = 1 << 20
#: Low bits of an element key that hold the shingle; the rest hold the text's place in its slice.
KEY_BITS = 44

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least n positions."""
    size = CHUNK
    while size < n:
        size *= 2
    if size not in _powers:
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, _INVERSE, dtype=np.uint64)
        steps[0] = back[0] = 1
        tables = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
        if size > CHUNK:
            return tables
        _powers[size] = tables
    return _powers[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets between them; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


def slices(offsets: np.ndarray, most: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most `most` bytes together, or a single longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1
        j = min(n, max(i + 1, j))
        yield i, j
        i = j


def _cuts(word: np.ndarray, text_starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about CHUNK bytes that split no word."""
    lo, n = 0, len(word)
    while lo < n:
        hi = min(n, lo + CHUNK)
        while hi < n and word[hi] and word[hi - 1] and hi not in text_starts:
            rest = np.flatnonzero(~word[hi : hi + CHUNK])
            hi = hi + int(rest[0]) if len(rest) else min(n, hi + CHUNK)
        yield lo, hi
        lo = hi


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, in order, and the index of the text it is in."""
    word = _IS_WORD[raw]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(raw)]
    starts[inner] = word[inner]
    first = np.flatnonzero(starts)
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    before = inner[inner > 0] - 1
    ends[before] = word[before]
    last = np.flatnonzero(ends) + 1
    out = np.empty(len(first), dtype=np.uint64)
    for lo, hi in _cuts(word, inner):
        a, b = np.searchsorted(first, (lo, hi))
        if a == b:
            continue
        power, inverse = _power_tables(hi - lo)
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[raw[lo:hi]] * power[: hi - lo], out=total[1:])
        s, e = first[a:b] - lo, last[a:b] - lo
        out[a:b] = mix((total[e] - total[s]) * inverse[s])
    return out, np.searchsorted(offsets, first, side="right") - 1


def shingle_hashes(words: np.ndarray, text: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `width` words of a text; a shorter text gives one for all its words."""
    n = len(words)
    if not n:
        return words, text
    total = np.zeros(n, dtype=np.uint64)
    whole = np.zeros(n, dtype=bool)
    for k in range(width):
        rest = max(n - k, 0)
        same = np.zeros(n, dtype=bool)
        same[:rest] = text[:rest] == text[k:]
        factor = np.uint64(((2 * k + 1) * 0xD6E8FEB86659FD93 + 2 * k) & 0xFFFFFFFFFFFFFFFF | 1)
        shifted = np.zeros(n, dtype=np.uint64)
        shifted[:rest] = words[k:]
        total += np.where(same, shifted * factor, np.uint64(0))
        whole = same
    first = np.ones(n, dtype=bool)
    first[1:] = text[1:] != text[:-1]
    keep = whole | first  # the first word of a shorter text stands for all of it
    return mix(total[keep]), text[keep]


def counted_shingles(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text index, shingle (KEY_BITS bits), times it occurs."""
    words, text = word_hashes(raw, offsets)
    shingles, text = shingle_hashes(words, text)
    key = (text.astype(np.uint64) << np.uint64(KEY_BITS)) | (shingles >> np.uint64(64 - KEY_BITS))
    key.sort()
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(key)))
    key = key[at]
    return (key >> np.uint64(KEY_BITS)).astype(np.int64), key & np.uint64((1 << KEY_BITS) - 1), times
