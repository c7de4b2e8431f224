"""Word and shingle hashes of many texts at once, in NumPy.

Texts arrive as the byte buffer of an Arrow column.  A word is a run of bytes
other than space and ``\\t \\n \\v \\f \\r``, with A-Z lower-cased; its hash is a
polynomial over its bytes, read off one running sum over the whole buffer, so
no Python code runs per word.  Polynomials modulo 2^64 collide on some long words
whatever their base, so long words, which are rare, are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 18  # texts hashed together; keeps the work arrays in cache
LONG_WORD = 64  # bytes; up to here no two words are known to collide
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (a one-to-one map)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_LETTERS = np.arange(256, dtype=np.uint64)
_EXACT_VALUE = mix(_LETTERS + np.uint64(1))
_LETTERS[65:91] += np.uint64(32)
_LOWER_CASE = _LETTERS.astype(np.uint8)
_BYTE_VALUE = mix(_LETTERS + np.uint64(1))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of rows of about ``SLICE_BYTES``.

    Yields (first row, end row, bytes, row offsets within those bytes); a
    null counts as an empty text and a very long text is a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, ignore_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that ``offsets`` cuts from ``data``.

    Returns (hash per word, word offsets per text, start byte, end byte).
    """
    n = len(data)
    in_word = ~_IS_SPACE[data]
    opens, closes = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    opens[0], closes[n] = True, True
    opens[1:n] = closes[1:n] = in_word[1:] != in_word[:-1]
    opens[offsets], closes[offsets] = True, True
    starts = np.flatnonzero(opens[:n] & in_word)
    ends = np.flatnonzero(closes[1:] & in_word) + 1
    powers, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    values = _BYTE_VALUE if ignore_case else _EXACT_VALUE
    np.cumsum(values[data] * powers[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        word = data[starts[k] : ends[k]]
        hashes[k] = xxh3_64_intdigest((_LOWER_CASE[word] if ignore_case else word).tobytes())
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words per text, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.  Returns (shingles, offsets per text).
    """
    words, bounds, _, _ = word_hashes(data, offsets)
    counts = np.diff(bounds)
    step = np.uint64(0xA24BAED4963EE407)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * step + words[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for start, count in zip(bounds[:-1].tolist(), counts.tolist()):
        if count >= width:
            shingles = np.sort(rolled[start : start + count - width + 1])
            keep = np.ones(len(shingles), bool)
            keep[1:] = shingles[1:] != shingles[:-1]
            sets.append(shingles[keep])
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for word in words[start : start + count]:
                    whole = whole * step + word
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])
