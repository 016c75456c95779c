"""Word and shingle hashes of whole texts, computed with numpy over UTF-8 bytes.

Words are maximal runs of bytes other than space and \\t \\n \\v \\f \\r, with
A-Z lower-cased. A word's hash is its value as a polynomial over random byte
codes modulo 2**64, read from one running sum over the text.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
CHUNK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
_codes[65:91] = _codes[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser; each seed gives another order of the same hashes."""
    x = (x ^ U(seed * 0xD1342543DE82EF95 % (1 << 64))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(31))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, CHUNK + 1), _powers(_INVERSE, CHUNK + 1)


def _chunk_words(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data)
    up, down = (_up, _down) if n <= CHUNK else (_powers(_BASE, n), _powers(_INVERSE, n))
    edge = np.empty(n + 1, bool)
    edge[0], edge[n] = not gap[0], not gap[-1]
    np.not_equal(gap[1:], gap[:-1], out=edge[1:n])
    at = np.flatnonzero(edge)
    start, end = at[::2], at[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_codes[data] * up[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start], 1), start, end


def words(data: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, the start and the end of each word of a text given as UTF-8 bytes.

    ``gaps`` says of each byte whether it separates words. Long texts go in
    chunks cut at gaps, so memory beyond the text's own size stays fixed
    unless a single word is longer than a chunk.
    """
    parts, at, n = [], 0, len(data)
    while at < n:
        end = min(at + CHUNK, n)
        gap = gaps[data[at:end]]
        while end < n and not gap[-1]:
            cut = np.flatnonzero(gap)
            if len(cut):
                gap = gap[: cut[-1] + 1]
                end = at + len(gap)
            else:
                end = min(at + 2 * (end - at), n)
                gap = gaps[data[at:end]]
        found, start, stop = _chunk_words(data[at:end], gap)
        parts.append((found, start + at, stop + at))
        at = end
    if len(parts) == 1:
        return parts[0]
    return tuple(np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64 if i else np.uint64) for i in range(3))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; none when there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out = out * U(_BASE) + hashes[i : n + i]
    return mix(out, 3)


def shingle_set(data: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than ``width`` words is one shingle."""
    hashes = words(data)[0]
    out = window_hashes(hashes, min(width, len(hashes)) or width)
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]]] if len(out) else out


def utf8_arrays(column):
    """The bytes of each value of an Arrow string or binary column, without copies; null gives an empty array."""
    import pyarrow as pa

    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1] if len(column) else [0]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i, ok in enumerate(valid):
        yield data[offsets[i] : offsets[i + 1]] if ok else data[:0]
