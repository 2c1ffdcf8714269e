"""Hashed word shingles of whole texts, computed for many texts at a time.

Letters A-Z are lower-cased and words are what stands between ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)  # 5 modulo 8, so powers differ in high bits soon
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
# letters in lower case, white space as a blank
_PLAIN = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Shingler:
    """Turns texts into sorted arrays of different shingle hashes."""

    def __init__(self, width: int):
        self.width = width
        self.up = self.down = np.empty(0, np.uint64)

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """One array per text. A text with fewer words than a shingle has one of all its words."""
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text) + 1
            if size >= SLICE_BYTES:
                yield from self._slice(part)
                part, size = [], 0
        if part:
            yield from self._slice(part)

    def _slice(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        codes = np.frombuffer(b" ".join([b"", *texts, b""]).translate(_PLAIN), np.uint8)
        if len(self.up) < len(codes):
            self.up, self.down = (_powers(b, len(codes) * 5 // 4) for b in (_ODD, _INVERSE))
        sums = _LETTERS[codes]
        sums *= self.up[:len(codes)]
        np.cumsum(sums, out=sums)
        blank = codes == 32
        # the last blank before each word, and the last letter of it
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        before, last = edges[::2], edges[1::2]
        words = mix((sums[last] - sums[before]) * self.down[before + 1])
        runs = words[:max(len(words) - self.width + 1, 0)]
        runs = mix(runs)
        for i in range(1, self.width):
            runs = mix(runs + words[i:i + len(runs)])
        bounds = np.searchsorted(before, np.cumsum([0] + [len(t) + 1 for t in texts])).tolist()
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= self.width:
                own = np.sort(runs[start:end - self.width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif end > start:
                total = np.zeros(1, np.uint64)
                for word in words[start:end]:
                    total = mix(total + word)
                yield total
            else:
                yield np.empty(0, np.uint64)
