"""Tell texts in a known language from texts in none.

The scores of a classifier can't: over the known languages they add up to 1 for any text.
Here each language has the likelihoods of one letter after another, and a text is in none of
them if its letters are too unlikely in all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Weight of a pair that no text of a language shows.
UNSEEN = 0.01
#: A text counts as if it had so many more pairs of usual likelihood: a few words prove little.
DOUBT = 100
#: Share of the held-out texts on either side that the threshold may ignore, such as mislabelled ones.
STRAY = 0.05
#: Pairs of a passage; a text may change its language from one to the next.
PASSAGE = 100
#: Bytes looked up together.
BLOCK = 1 << 20

SPACE = 32
#: Letters without case; bytes of other characters than ASCII stay, the rest are blanks.
FOLD = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else SPACE for b in range(256)])


def _pairs(data: bytes) -> np.ndarray:
    own = FOLD[np.frombuffer(data, np.uint8)]
    pairs = own[:-1] * 256 + own[1:]
    return pairs[pairs != SPACE * 257]


@dataclass
class LetterPairs:
    """Log-likelihoods by language and pair, what is usual, and the least that a known language has."""

    likelihood: np.ndarray
    usual: float = 0.0
    least: float = -np.inf

    def means(self, data: bytes) -> tuple[np.ndarray, int]:
        """The mean log-likelihood of a text's pairs in each language, and their number."""
        total, count = np.zeros(len(self.likelihood)), 0
        for start in range(0, len(data), BLOCK):
            pairs = _pairs(data[start : start + BLOCK + 1])
            total += self.likelihood[:, pairs].sum(axis=1)
            count += len(pairs)
        return total / max(count, 1), count

    def covers(self, data: bytes) -> bool:
        """Whether the text may be in one of the languages, or in several by turns."""
        total, count = self.usual * DOUBT, DOUBT
        for start in range(0, len(data), BLOCK):
            pairs = _pairs(data[start : start + BLOCK + 1])
            if len(pairs):
                passages = np.add.reduceat(self.likelihood[:, pairs], np.arange(0, len(pairs), PASSAGE), axis=1)
                total += passages.max(axis=0).sum()
                count += len(pairs)
        return total / count >= self.least


def learn_pairs(sample: pd.DataFrame) -> LetterPairs | None:
    """Learn from half of the ``(label, text)`` rows and set the threshold by the others; None if there are none.

    To the other languages, a held-out text is one in a language that they don't know. The threshold
    lies midway between how likely such texts are and how likely they are with their own language.
    """
    if sample.empty:
        return None
    sample = sample.sort_values(["label", "text"])
    labels = sorted(sample["label"].unique())
    held_out = sample.groupby("label").cumcount() % 2 == 1
    tables = []
    for label in labels:
        texts = sample.loc[~held_out & (sample["label"] == label), "text"]
        counts = np.bincount(np.concatenate([_pairs(t.encode()) for t in texts]), minlength=1 << 16).reshape(256, 256) + UNSEEN
        tables.append(np.log(counts / counts.sum(axis=1, keepdims=True)).ravel())
    model = LetterPairs(np.array(tables))
    known, foreign = [], []
    for label, text in sample.loc[held_out, ["label", "text"]].itertuples(index=False):
        means, _ = model.means(text.encode())
        known.append(means.max())
        # A single language has no other; text read backwards stands in for it.
        others = np.delete(means, labels.index(label)) if len(labels) > 1 else model.means(text.encode()[::-1])[0]
        foreign.append(others.max())
    if known:
        model.usual = float(np.median(known))
        model.least = float(np.quantile(known, STRAY) + np.quantile(foreign, 1 - STRAY)) / 2
    return model
