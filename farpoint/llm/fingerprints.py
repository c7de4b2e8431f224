"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the polynomial hash of each of its prefixes.  The
hash of any span then follows from two of them, so two spans are compared in
constant time and the longest common extension of two positions is found by
binary search.  A fingerprint keeps the hashes of beginnings and endings of
growing lengths, which lets the same search run on fingerprints alone.  It also
keeps the smallest hashes of all spans of one fixed length: the content chooses
them, so texts that share passages anywhere share some of these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_566_083_941)
STEPS = 4  # lengths that a fingerprint keeps per doubling
WINDOW = 32  # code points in the spans that the content chooses
KEPT_WINDOWS = 64
_DIGITS = 6  # hexadecimal digits kept of each hash
_LENGTHS = np.unique(np.floor(2 ** (np.arange(31 * STEPS) / STEPS)).astype(np.int64))


def _reduced(values: np.ndarray) -> np.ndarray:
    """Non-negative values below 2**62 modulo the Mersenne prime."""
    values = (values & PRIME) + (values >> 31)
    values = (values & PRIME) + (values >> 31)
    return np.where(values >= PRIME, values - PRIME, values)


class _Powers:
    """Powers of the bases and of their inverses, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones((len(BASES), 1), np.int64)

    def grow(self, n: int) -> None:
        while self.up.shape[1] < n:
            size = self.up.shape[1]
            for name, bases in (("up", BASES), ("down", [pow(base, -1, PRIME) for base in BASES])):
                known = getattr(self, name)
                factor = np.array([[pow(base, size, PRIME)] for base in bases])
                setattr(self, name, np.concatenate([known, _reduced(known * factor)], axis=1))


_powers = _Powers()


class PrefixHashes:
    """Hashes of all prefixes of a text; lengths and positions are in code points."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.length = len(codes)
        _powers.grow(self.length + 1)
        self.sums = np.zeros((len(BASES), self.length + 1), np.int64)
        np.cumsum(_reduced(codes * _powers.up[:, : self.length]), axis=1, out=self.sums[:, 1:])

    def span(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """62-bit hashes of the spans from ``start`` to ``end``; equal spans have equal hashes."""
        inside = _reduced(self.sums[:, end] - self.sums[:, start])
        first, second = _reduced(inside * _powers.down[:, start])
        return first << 31 | second

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How far the text from ``start`` on equals ``other`` from ``other_start`` on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def chosen_windows(hashes: PrefixHashes) -> np.ndarray:
    """The smallest distinct hashes among all spans of ``WINDOW`` code points."""
    count = hashes.length - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    inside = _reduced(hashes.sums[0, WINDOW:] - hashes.sums[0, :count])
    windows = _reduced(inside * _powers.down[0, :count])
    # Few hashes lie below this bound, yet nearly always enough of them.
    low = np.unique(windows[windows < 2 * KEPT_WINDOWS * PRIME // count])
    return (low if len(low) >= KEPT_WINDOWS else np.unique(windows))[:KEPT_WINDOWS]


def text_fingerprint(text: str) -> str:
    """``length:whole:windows:beginnings:endings`` in hexadecimal digits."""
    hashes = PrefixHashes(text)
    lengths = _LENGTHS[: np.searchsorted(_LENGTHS, hashes.length, "right")]
    spans = np.concatenate([hashes.span(lengths * 0, lengths), hashes.span(hashes.length - lengths, hashes.length + lengths * 0)])
    kept = (spans % (1 << 4 * _DIGITS)).astype(">u4").tobytes().hex()
    kept = "".join(kept[k + 8 - _DIGITS : k + 8] for k in range(0, len(kept), 8))
    half = len(lengths) * _DIGITS
    windows = chosen_windows(hashes).astype(">u4").tobytes().hex()
    return f"{hashes.length:x}:{int(hashes.span(0, hashes.length)):x}:{windows}:{kept[:half]}:{kept[half:]}"


def _common_ends(parts: list[str], other_parts: list[str]) -> int:
    """Code points that two texts have in common at their beginning and end;
    up to a fifth of each can be missed."""
    common = 0
    for mine, theirs in zip(parts, other_parts):
        low, high = 0, min(len(mine), len(theirs)) // _DIGITS
        while low < high:  # equal up to some length, different from there on
            middle = (low + high + 1) // 2
            at = slice((middle - 1) * _DIGITS, middle * _DIGITS)
            low, high = (middle, high) if mine[at] == theirs[at] else (low, middle - 1)
        common += int(_LENGTHS[low - 1]) if low else 0
    return common


def _shared_windows(windows: str, others: str) -> float:
    """Estimated share of all windows of two texts that are in both."""
    mine, theirs = ({text[k : k + 8] for k in range(0, len(text), 8)} for text in (windows, others))
    smallest = sorted(mine | theirs)[:KEPT_WINDOWS]
    return sum(window in mine and window in theirs for window in smallest) / max(1, len(smallest))


def fingerprint_likeness(a: str, b: str) -> float:
    """Share of the longer text that the other one has too, from 0 to 1.

    It is the larger of two values: what the texts have in common at their
    beginning and end, and an estimate from the windows that both share, in any
    place and order.  Texts shorter than a window only have the first.
    """
    (n, whole, windows, *parts), (m, other, others, *other_parts) = a.split(":"), b.split(":")
    if (n, whole) == (m, other):
        return 1.0
    shorter, longer = sorted((int(n, 16), int(m, 16)))
    shared = _shared_windows(windows, others)
    anywhere = shared / (1 + shared) * (shorter + longer)
    return min(shorter, max(_common_ends(parts, other_parts), anywhere)) / longer


def fingerprint(text: Column) -> Column:
    """Fingerprints of a text column; a null counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(text.as_py() or "") for text in texts), pa.string())

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null if one is null."""

    @F.arrow_udf("double")
    def likenesses(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array((None if x is None or y is None else fingerprint_likeness(x, y) for x, y in pairs), pa.float64())

    return likenesses(a, b)
