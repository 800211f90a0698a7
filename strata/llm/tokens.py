"""Words of many texts at once: places and hashes of all words of an Arrow batch, and hashes of runs of words.

The bytes of a batch are handled as numpy arrays, so no Python object is made per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
CHUNK = 1 << 18  # bytes of text handled at once, so that arrays stay in cache; a longer text makes a chunk of its own
LONG_WORD = 256  # bytes


@dataclass
class Words:
    """Words of some texts in order. ``text`` is each word's row, ``piece`` grows at every break between words."""
    hashes: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))  # the eight bytes from every place on
    left = ends - starts
    hashes = left.astype(np.uint64)
    at, todo = starts.copy(), np.flatnonzero(left <= LONG_WORD)
    while len(todo):
        unused = np.uint64(8) * (8 - np.minimum(left[todo], 8)).astype(np.uint64)
        hashes[todo] = mix(hashes[todo] * np.uint64(0x9E3779B97F4A7C15) + (eights[at[todo]] << unused))
        at[todo] += 8
        left[todo] -= 8
        todo = todo[left[todo] > 0]
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, blanks: bytes = BLANKS, breaks: bytes = b"") -> Words:
    """Words of the texts that lie between ``offsets`` in ``data``: runs of anything but blanks and breaks."""
    kind = np.zeros(256, np.uint8)
    kind[list(blanks)], kind[list(breaks)] = 1, 2
    kinds = kind[data]
    inside = np.concatenate([[False], kinds == 0, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = text + np.searchsorted(np.flatnonzero(kinds == 2), starts) if breaks else text
    return Words(hash_words(data, starts, ends), text, piece, starts, ends, data)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The bytes of an Arrow text column in chunks: first and last row, bytes, and offsets of the rows in them.

    Null texts are empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes, in order."""
    x = left * np.uint64(0xD6E8FEB86659FD93)
    x += right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each run of ``length`` neighbouring values, put together from runs of 1, 2, 4, ... values."""
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs, done, size = None, 0, 1
    while True:
        if length & size:
            part = values[done:done + count]
            runs = part if runs is None else join_hashes(runs, part)
            done += size
        if done == length:
            return runs
        values = join_hashes(values[:-size], values[size:])
        size *= 2


def least_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The least of each run of ``length`` neighbouring values."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values
