"""Words and shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .text import as_bytes, byte_groups
from .token_counts import slices

SHINGLE_WORDS = 5
#: Odd factors that keep the places of a shingle's words apart.
FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD]
BASE = 0x9E3779B97F4A7C13
#: Bytes of text that are hashed together.
BATCH_BYTES = 1 << 19
#: Rows of a column that are held as Python objects at a time.
ROWS = 512
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> U(31))) * U(0x7FB5D329728EA185)
    x = (x ^ (x >> U(27))) * U(0x81DADEF4BC2DD44D)
    return x ^ (x >> U(33))


class Rolling:
    """Hashes of any substrings of a text, from sums over its prefixes modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U)

    def read(self, text: np.ndarray) -> None:
        if len(text) >= len(self.up):
            factors, inverse = np.full(2 * len(text), BASE, U), np.full(2 * len(text), pow(BASE, -1, 1 << 64), U)
            factors[0] = inverse[0] = 1
            self.up, self.down = np.cumprod(factors), np.cumprod(inverse)
        self.sums = np.zeros(len(text) + 1, U)
        np.cumsum((text.astype(U) + U(1)) * self.up[: len(text)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, size: int) -> np.ndarray:
        """Hashes of all substrings of one size."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])


class Words:
    """Hashes of the words of texts: runs without ASCII white space, A-Z in lower case."""

    def __init__(self) -> None:
        self.rolling = Rolling()
        self.in_word = np.ones(256, bool)
        self.in_word[[32, *range(9, 14)]] = False

    def _read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
        edges = np.flatnonzero(np.diff(self.in_word[data], prepend=False, append=False))
        self.rolling.read(data)
        ends = np.cumsum([len(x) + 1 for x in texts])
        counts = np.diff(np.searchsorted(edges[::2], ends), prepend=0)
        return self.rolling.hashes(edges[::2], edges[1::2]), counts

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and how many each text has."""
        if len(texts) > 1 or len(texts[0]) <= BATCH_BYTES:
            return self._read(texts)
        parts = [self._read([x])[0] for x in slices(texts[0], BATCH_BYTES)]
        return np.concatenate(parts), np.array([sum(map(len, parts))])

    def shingle_sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Every text's distinct shingles in ascending order; a text of fewer words is one shingle."""
        for a, b in byte_groups(texts, BATCH_BYTES):
            words, counts = self.read(texts[a:b])
            words = np.append(words, np.zeros(SHINGLE_WORDS, U))
            whole = np.zeros(len(words) - SHINGLE_WORDS, U)
            for i, factor in enumerate(FACTORS):
                whole += words[i : i + len(whole)] * U(factor)
            whole = mix(whole)
            end = 0
            for count in counts.tolist():
                start, end = end, end + count
                if count >= SHINGLE_WORDS:
                    found = np.sort(whole[start : end - SHINGLE_WORDS + 1])
                    yield found[np.append(True, found[1:] != found[:-1])]
                else:
                    short = words[start:end] * np.array(FACTORS[:count], U)
                    yield mix(np.array([short.sum() + U(count)], U)) if count else np.zeros(0, U)

    def of_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """``shingle_sets`` of an Arrow column of texts."""
        for i in range(0, len(texts), ROWS):
            yield from self.shingle_sets(as_bytes(texts.slice(i, ROWS)))
