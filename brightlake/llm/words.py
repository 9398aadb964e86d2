"""The words of many texts at once, as numbers instead of strings.

Texts are joined and searched as bytes.  A word is known by a hash of its bytes
and by where it stands, so that nothing is done word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from brightlake.llm.hashing import BYTE_VALUES, SpanHashes, mixed

#: Bytes that are hashed at a time.
_SLAB = 1 << 21
_FACTORS = np.random.default_rng(11).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)


class Words:
    """All words of ``texts`` in order: ``starts`` and ``stops`` in the joined bytes, ``text`` the index of each word's text."""

    def __init__(self, texts: Sequence[bytes], spaces: bytes = b" \t\n\v\f\r") -> None:
        self.texts = len(texts)
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(np.isin(np.arange(256), list(spaces))[self.data], prepend=True))
        self.starts, self.stops = edges[::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        #: Where the words of each text begin and end, among all words.
        self.bounds = np.append(0, np.searchsorted(self.starts, ends))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of every word; bytes with the same of the 256 ``values`` count as equal."""
        out = np.empty(len(self), np.uint64)
        first = 0
        while first < len(self):
            at = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.stops, at + _SLAB, side="right")))
            out[first:last] = SpanHashes(self.data[at:self.stops[last - 1]], values).spans(
                self.starts[first:last] - at, self.stops[first:last] - at)
            first = last
        return out

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """For each text, the words to ``keep`` joined by one space."""
        kept = np.flatnonzero(keep)
        # each word is followed by one byte that is not part of it, which becomes the space
        data = self.data.copy()
        data[self.stops] = ord(" ")
        marks = np.zeros(len(data) + 1, np.int8)
        marks[self.starts[kept]] += 1
        marks[self.stops[kept] + 1] -= 1
        chosen = data[np.cumsum(marks[:-1], dtype=np.int8).view(bool)].tobytes()
        sizes = np.append(0, np.cumsum(self.stops[kept] - self.starts[kept] + 1))
        cuts = sizes[np.searchsorted(kept, self.bounds)].tolist()
        return [chosen[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])]


def windows(letters: np.ndarray, length: int, other: bool = False) -> np.ndarray:
    """A hash of each run of ``length`` adjacent ``letters``, by its start; ``other`` gives a second, independent one."""
    out = np.zeros(max(len(letters) - length + 1, 0), np.uint64)
    for i in range(length):
        out += letters[i:len(out) + i] * _FACTORS[-1 - i if other else i]
    return mixed(out)


def slabs(batches: Iterator[pd.DataFrame], size: int, text: str = "text") -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows of ``batches`` with their texts in UTF-8, in parts of about ``size`` bytes.  A null text is empty."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch[text]]
        ends = np.cumsum([len(t) for t in texts])
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.iloc[first:last], texts[first:last]
            first = last
