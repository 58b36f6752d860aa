"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Word rules here are stated on ASCII separators, so texts are split on their UTF-8 bytes.
Equal words have equal hashes in every task; two different words share one with a chance
of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are split at a time (a longer text is split whole), and words that are hashed at a time.
BLOCK_BYTES = 1 << 20
BLOCK_WORDS = 1 << 17

LOWER_A_TO_Z = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits, one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = scrambled(np.arange(1, 257))
# Odd factors, one for each place in a word or in a window of words.
_PLACE = scrambled(np.arange(1000, 1000 + 4096)) | np.uint64(1)


def word_bytes(separators: str) -> np.ndarray:
    """The bytes that words consist of, as a mask: all but the given ASCII characters."""
    mask = np.ones(256, bool)
    mask[list(separators.encode("ascii"))] = False
    return mask


WHITE_SPACE = word_bytes(" \t\n\x0b\x0c\r")
# Everything in ASCII but digits and letters.
PUNCTUATION = word_bytes("".join(c for c in map(chr, range(128)) if not c.isalnum()))


@dataclass
class Words:
    """Words of a block of texts: text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words that lie in one text, and the windows' hashes."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(np.arange(n) + size <= self.offsets[1:][self.text_of()[:n]])
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total += self.hashes[j : n + j] * _PLACE[j]
        return at, scrambled(total[at])


def split_words(texts: list[str | None], in_word: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split texts into words and hash these; a null text has none. ``lower`` folds A-Z only."""
    encoded = [(t or "").encode() for t in texts]
    data = b"\n".join(encoded)
    folded = np.frombuffer(data.translate(LOWER_A_TO_Z) if lower else data, np.uint8)
    edges = np.flatnonzero(np.diff(in_word[folded].view(np.int8), prepend=0, append=0))
    starts, ends = edges[0::2], edges[1::2]
    values, hashes = np.where(in_word, _BYTE, np.uint64(0)), np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), BLOCK_WORDS):
        first = starts[i : i + BLOCK_WORDS]
        part = folded[first[0] : ends[min(i + BLOCK_WORDS, len(ends)) - 1]]
        first = first - first[0]
        place = np.arange(len(part)) - np.repeat(first, np.diff(first, append=len(part)))
        weighed = values[part] * _PLACE[place & 4095]
        far = np.flatnonzero(place > 4095)  # in very long words only, so that others hash alike everywhere
        weighed[far] *= _PLACE[(place[far] >> 12) & 4095]
        hashes[i : i + BLOCK_WORDS] = np.add.reduceat(weighed, first)
    begins = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return Words(scrambled(hashes), np.searchsorted(starts, begins), data, starts, ends)


def text_blocks(batches: Iterator[pa.RecordBatch], text_at: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut Arrow batches into runs of rows with about ``BLOCK_BYTES`` of text each, and give their texts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // BLOCK_BYTES
        for at in np.flatnonzero(np.diff(block, prepend=-1)):
            rows = int(np.searchsorted(block, block[at], side="right") - at)
            part = batch.slice(int(at), rows)
            yield part, part.column(text_at).to_pylist()
