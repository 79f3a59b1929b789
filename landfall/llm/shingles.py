"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers with NumPy.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
A-Z count as a-z. Work arrays cover a bounded number of bytes at a time, so the
length of a text does not matter (a single word longer than that is hashed
alone and takes memory in proportion to its own length).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text whose work arrays are held at once.
CHUNK_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    is_space = np.zeros(256, bool)
    is_space[[0x20, *range(0x09, 0x0E)]] = True
    value = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    return is_space, value


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = int(_ODD)
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hash_piece(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; ``breaks`` are offsets where a new text begins."""
    is_space, value = _tables()
    word = ~is_space[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    begins[inner] |= word[inner]
    ends[inner - 1] |= word[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = max(CHUNK_BYTES, 1 << (len(data) - 1).bit_length())
    up, down = powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[: len(data)], out=total[1:])
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)), first


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and each text's first word."""
    is_space, _ = _tables()
    at, end, hashes, starts = int(offsets[0]), int(offsets[-1]), [], []
    while at < end:
        stop = min(end, at + CHUNK_BYTES)
        while stop < end:  # cut behind a white space or at the start of a text
            spaces = np.flatnonzero(is_space[data[at:stop]])
            text = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            cut = max(at + int(spaces[-1]) + 1 if len(spaces) else at, text)
            if cut > at:
                stop = cut
                break
            stop = min(end, at + 2 * (stop - at))
        lo, hi = np.searchsorted(offsets, [at, stop])
        h, s = _hash_piece(data[at:stop], offsets[lo:hi] - at)
        hashes.append(h)
        starts.append(s + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and offsets of a string column; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def text_groups(texts: pa.Array, size: int = 4 * CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes and offsets, in groups of whole texts of about ``size`` bytes each.

    Memory that Arrow keeps after use is given back behind each group, since a
    Python worker lives on from task to task beside others.
    """
    data, offsets = text_buffers(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(at + 1, to), len(texts))
        yield data, offsets[at : to + 1]
        at = to
        pa.default_memory_pool().release_unused()


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the ascending distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    for data, offsets in text_groups(texts):
        words, first = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined = joined * _ODD + words[k : k + len(joined)]
        joined = mix(joined)
        for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
            if hi - lo >= width:
                yield np.unique(joined[lo : hi - width + 1])
            elif hi > lo:
                h = np.full(1, hi - lo, np.uint64)
                for k in range(lo, hi):
                    h = mix(h * _ODD + words[k : k + 1])
                yield h
            else:
                yield np.empty(0, np.uint64)
