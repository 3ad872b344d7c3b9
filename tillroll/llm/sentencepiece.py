"""Encode texts into vocabulary pieces and back.

Encoding finds the segmentation with the largest sum of log scores (Viterbi) over the
pieces that a double-array trie finds at each byte. White space is marked by U+2581, a
marker is put before the text, and characters outside the vocabulary become one byte
piece per byte. Decoding returns the exact text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
_MARK = MARK.encode()
#: Characters of segmented words that a task remembers before it starts anew.
REMEMBERED = 6_000_000
#: Most characters of a word that is segmented together with others.
SHORT = 40
#: Rows encoded together.
ROWS = 256

_WORDS = re.compile(" *[^ ]+| +$")


@dataclass
class DoubleArrayTrie:
    """Byte trie in two arrays: the child of node n by byte b is ``base[n] + b + 1`` if its ``check`` is n."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> DoubleArrayTrie:
        """Place the nodes breadth first.

        A single child fills the first hole; siblings go behind the last ones placed, so
        that the search for a place where all fit never starts over.
        """
        ordered = sorted(keys)
        base, check, value = [0] * 1024, [-1] * 1024, [-1] * 1024
        check[0] = 0
        level = [(0, 0, len(ordered), 0)]
        hole, behind = 1, 1
        while level:
            below = []
            for node, first, last, depth in level:
                if first < last and len(ordered[first]) == depth:
                    value[node] = keys[ordered[first]]
                    first += 1
                if first == last:
                    continue
                starts = [i for i in range(first, last) if i == first or ordered[i][depth] != ordered[i - 1][depth]]
                codes = [ordered[i][depth] + 1 for i in starts]
                if len(codes) == 1:
                    while check[hole] >= 0 or hole < codes[0]:
                        hole += 1
                    at = hole - codes[0]
                else:
                    at = behind
                    while any(check[at + c] >= 0 for c in codes):
                        at += 1
                    behind = at
                if at + 1024 > len(check):
                    more = len(check)
                    base += [0] * more
                    check += [-1] * more
                    value += [-1] * more
                base[node] = at
                for code, begin, end in zip(codes, starts, [*starts[1:], last], strict=True):
                    check[at + code] = node
                    below.append((at + code, begin, end, depth + 1))
            level = below
        used = max(i for i, parent in enumerate(check) if parent >= 0) + 257
        return cls(*(np.array(a[:used], np.int32) for a in (base, check, value)))


@dataclass
class Ragged:
    """Rows of different lengths in one array."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray], kind: type) -> Ragged:
        return cls(np.empty(0, kind), np.empty(0, np.int64), np.empty(0, np.int64)).extended(rows)

    def extended(self, rows: list[np.ndarray]) -> Ragged:
        sizes = np.concatenate([self.sizes, np.fromiter(map(len, rows), np.int64)])
        return Ragged(np.concatenate([self.values, *rows]), np.cumsum(sizes) - sizes, sizes)

    def joined(self, chosen: np.ndarray) -> np.ndarray:
        """The chosen rows one after the other."""
        sizes = self.sizes[chosen]
        before = np.cumsum(sizes) - sizes
        return self.values[np.repeat(self.starts[chosen] - before, sizes) + np.arange(sizes.sum())]


@dataclass
class Vocabulary:
    """Pieces by id with their log scores, and the id of each byte piece."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    trie: DoubleArrayTrie = field(init=False)

    def __post_init__(self) -> None:
        special = set(self.byte_ids)
        self.trie = DoubleArrayTrie.build({p: i for i, p in enumerate(self.pieces) if p and i not in special})
        #: A fallback byte costs more than any piece, so it is used only where no piece fits.
        self.byte_score = min(self.scores) - 10.0


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file.

    Unigram models carry log scores. Merge-based ones only carry minus the merge rank,
    which is turned into the log probability of a Zipf law over the ranks.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_file} has no byte pieces to fall back to")
    normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    pieces = [model.id_to_piece(i).encode() if normal[i] else b"" for i in ids]
    raw = [model.get_score(i) if normal[i] else 0.0 for i in ids]
    if all(s == int(s) for s in raw):
        total = math.log(sum(1 / (1 + r) for r in range(len(raw))))
        raw = [-math.log(1 - s) - total for s in raw]
    return Vocabulary(pieces, raw, byte_ids)


class Codec:
    """Encodes and decodes texts with one vocabulary, remembering words already segmented."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()
        # A text can be cut before each run of blanks if no piece goes on after one.
        self.cuts = not any(_MARK in p.lstrip(_MARK) for p in vocabulary.pieces)
        plain = [p.replace(_MARK, b" ") for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            plain[i] = bytes([b])
        self.plain = Ragged.of([np.frombuffer(p, np.uint8) for p in plain], np.uint8)

    def forget(self) -> None:
        """Start anew with no remembered words."""
        self.words: dict[str, int] = {}
        self.known = Ragged.of([], np.int32)
        self.held = 0

    def _segment(self, words: list[bytes]) -> list[np.ndarray]:
        """Viterbi for many words at once, one byte position after the other."""
        v = self.vocabulary
        base, check, value = v.trie.base, v.trie.check, v.trie.value
        piece_scores, byte_ids = np.array(v.scores), np.array(v.byte_ids, np.int32)
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        lengths = np.array([len(words[i]) for i in order])
        width = int(lengths[0])
        # 0xFF starts and continues no piece, so the filling ends every walk through the trie.
        filled = np.frombuffer(b"".join(words[i].ljust(width, b"\xff") for i in order), np.uint8)
        data = np.ascontiguousarray(filled.reshape(-1, width).T).astype(np.int32)
        best = np.full((width + 1, len(words)), -np.inf)
        best[0] = 0
        start, piece = np.zeros((2, width + 1, len(words)), np.int32)
        for i in range(width):
            longer = int(np.searchsorted(-lengths, -i))
            here, after = best[i, :longer], best[i + 1, :longer]
            worse = np.flatnonzero(here + v.byte_score > after)
            after[worse], start[i + 1, worse], piece[i + 1, worse] = here[worse] + v.byte_score, i, byte_ids[data[i, worse]]
            rows, node = np.arange(longer), np.zeros(longer, np.int32)
            for j in range(i, width):
                child = base[node] + data[j, rows] + 1
                there = np.flatnonzero(check[child] == node)
                rows, node = rows[there], child[there]
                if not len(rows):
                    break
                found = value[node]
                score = best[i, rows] + piece_scores[found]
                better = np.flatnonzero((found >= 0) & (score > best[j + 1, rows]))
                own = rows[better]
                best[j + 1, own], start[j + 1, own], piece[j + 1, own] = score[better], i, found[better]
        rows, at = np.arange(len(words)), lengths
        steps = []
        while len(rows):
            steps.append((rows, piece[at, rows]))
            at = start[at, rows]
            rows, at = rows[at > 0], at[at > 0]
        owner, found = (np.concatenate(part[::-1]) for part in zip(*steps, strict=True))
        ids = found[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        out = [ids] * len(words)
        for i, begin, end in zip(order, [0, *ends], ends, strict=False):
            out[i] = ids[begin:end]
        return out

    def _segment_long(self, word: str) -> list[int]:
        """Viterbi for one text of any length. A literal U+2581 falls back to its bytes."""
        v = self.vocabulary
        base, check, value = v.trie.base, v.trie.check, v.trie.value
        data = b"\xff\xff\xff".join(part.replace(" ", MARK).encode() for part in word.split(MARK))
        real = word.replace(" ", MARK).encode()
        best, back = [0.0] + [-math.inf] * len(data), [(0, 0)] * (len(data) + 1)
        for i, byte in enumerate(data):
            if best[i] + v.byte_score > best[i + 1]:
                best[i + 1], back[i + 1] = best[i] + v.byte_score, (i, v.byte_ids[real[i]])
            node, j = 0, i
            while j < len(data) and check[child := int(base[node]) + data[j] + 1] == node:
                node, j = child, j + 1
                if (found := int(value[node])) >= 0 and best[i] + v.scores[found] > best[j]:
                    best[j], back[j] = best[i] + v.scores[found], (i, found)
        ids, at = [], len(data)
        while at:
            at, found = back[at]
            ids.append(found)
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty one has none."""
        parts = [(_WORDS.findall(" " + t) if self.cuts else [" " + t]) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.forget()
        new = list(set().union(*parts).difference(self.words))
        short = [w for w in new if len(w) <= SHORT and MARK not in w]
        long = [w for w in new if len(w) > SHORT or MARK in w]
        if new:
            found = self._segment([w.replace(" ", MARK).encode() for w in short]) if short else []
            found += [np.array(self._segment_long(w), np.int32) for w in long]
            self.words.update(zip(short + long, range(len(self.words), len(self.words) + len(new)), strict=True))
            self.known = self.known.extended(found)
            self.held += sum(map(len, new))
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), np.int64)
        ids = self.known.joined(numbers)
        words = np.cumsum([0, *map(len, parts)])
        at = np.concatenate([[0], np.cumsum(self.known.sizes[numbers])])[words]
        return [ids[begin:end] for begin, end in zip(at, at[1:], strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` encode, without the marker put before it."""
        return self.plain.joined(ids).tobytes().decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``(doc_id, ids, n_tokens, n_byte_tokens, exact)``.

    ``exact`` tells whether decoding gives the text back. NULL and empty texts have no
    ids and are exact. The vocabulary is read once, and its size does not depend on the
    corpus; rows are encoded independently of each other, so an empty table gives no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(vocabulary.value)
        is_byte = np.zeros(len(codec.vocabulary.pieces), bool)
        is_byte[codec.vocabulary.byte_ids] = True
        for batch in (whole[i : i + ROWS] for whole in batches for i in range(0, len(whole), ROWS)):
            ids = codec.encode(batch["text"].tolist())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "ids": ids,
                    "n_tokens": [len(x) for x in ids],
                    "n_byte_tokens": [int(is_byte[x].sum()) for x in ids],
                    "exact": [codec.decode(x) == text for x, text in zip(ids, batch["text"], strict=True)],
                }
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, ids array<int>, n_tokens long, n_byte_tokens long, exact boolean")
