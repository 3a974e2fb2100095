"""Word shingles of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 19
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that equal inputs alone stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte: 0 for white space, one for both cases of A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(WHITE_SPACE)] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = _VALUES != 0


class WordHasher:
    """Hashes the words of many texts at once.

    A word is a run of bytes other than ASCII white space; A-Z equal a-z. Its
    hash is a polynomial of its bytes, summed over the whole chunk and then
    shifted back to the word's own start.
    """

    def __init__(self) -> None:
        self._grow(CHUNK_BYTES)

    def _grow(self, size: int) -> None:
        self._powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(size, _BASE_INVERSE, np.uint64))

    def chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        """The word hashes of each text, in order."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(data) > len(self._powers):
            self._grow(len(data))
        word = _IS_WORD[data]
        starts = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
        if not len(starts):
            return [np.empty(0, np.uint64) for _ in texts]
        sums = np.add.reduceat(_VALUES[data] * self._powers[:len(data)], starts)
        hashes = mix(sums * self._inverses[starts])
        ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(hashes, np.searchsorted(starts, ends[:-1]))

    def all(self, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        """The word hashes of each text, working on chunks of bounded size; null has none."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            if held and size + len(text or b"") > CHUNK_BYTES - len(held) - 1:
                yield from self.chunk(held)
                held, size = [], 0
            held.append(text or b"")
            size += len(held[-1])
        if held:
            yield from self.chunk(held)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles.

    A text with fewer words has one shingle, its whole sequence; without
    words it has none.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mix(out + words[k:k + count])
    return np.unique(out)
