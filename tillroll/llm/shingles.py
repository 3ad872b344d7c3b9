"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

WORDS = 5
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Characters of the texts hashed together, which bound a task's memory.
BATCH = 4_000_000

_RNG = np.random.default_rng(20_240_229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))


def by_size(batches: Iterator[pd.DataFrame], column: str, size: int = BATCH) -> Iterator[pd.DataFrame]:
    """The rows in parts of about ``size`` characters of text."""
    for batch in batches:
        part = batch[column].str.len().fillna(0).cumsum() // size
        yield from (rows for _, rows in batch.groupby(part, sort=False))


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits may serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each run of bytes not marked in ``between``, by default those that are no white space."""
    edges = np.diff(np.concatenate([[True], between[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(_FACTOR, len(data)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]), starts


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    parts = [t.encode("utf-8", "surrogatepass").lower() + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    if not len(data):
        return [np.empty(0, np.uint64) for _ in texts]
    hashes, starts = word_hashes(data)
    ends = np.searchsorted(starts, np.cumsum([len(p) for p in parts]))
    weights = _powers(np.uint64(0xD1342543DE82EF95), words + 1)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    runs = sum((padded[k : k + len(hashes)] * weights[k + 1] for k in range(words)), np.zeros(len(hashes), np.uint64))
    runs = mix(runs)
    out = []
    for begin, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
        if end - begin >= words:
            out.append(np.unique(runs[begin : end - words + 1]))
        else:
            short = hashes[begin:end] * weights[1 : end - begin + 1]
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - begin))[: int(end > begin)])
    return out
