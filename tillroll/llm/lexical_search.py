"""Rank documents by the words they share with search texts, exactly.

Documents are indexed in shards that fit in memory. Every word of the search texts has a list of the
documents that hold it. A long list is clustered by similarity of the documents into blocks, and each block stores
its coordinatewise maximum, the largest value that each word has in any of its documents. The product
of a search text with that summary is a bound for all scores in the block, so a block is skipped only
if it can't reach the k-th score found so far. Lists are visited from the shortest on; once all the
words left can't reach that score together, the longer lists are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shingles import by_size, word_hashes
from tillroll.staging import materialize

#: ASCII bytes other than letters and digits separate words.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Typical documents of a block, and lists short enough to be read whole.
BLOCK = 64
#: Entries (a word of a document) of a shard, and search texts that share one pass over the documents.
SHARD_ENTRIES, TEXTS = 2_000_000, 4096
#: Numbers that describe a document when lists are clustered.
SKETCH = 16

FORWARD = "doc_id long, n long, words binary, counts binary"
HITS = "item long, doc_id long, score long"


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, A-Z in lower case, and where each text's words end."""
    parts = [t.encode("utf-8", "surrogatepass").lower() + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    hashes, starts = word_hashes(data, BETWEEN)
    return hashes, np.searchsorted(starts, np.cumsum([len(p) for p in parts]))


@dataclass
class SearchTexts:
    """The words of the search texts. ``items`` holds each text's distinct words, as places in ``words``, and repeats."""

    words: np.ndarray
    items: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str]) -> SearchTexts:
        hashes, ends = split_words(texts)
        words = np.unique(hashes)
        parts = np.split(np.searchsorted(words, hashes), ends[:-1])
        return cls(words, [np.unique(part, return_counts=True) for part in parts])


def _forward(texts: SearchTexts):
    """Length of each document in words and its counts of the search texts' words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_size(batches, "text"):
            hashes, ends = split_words(rows["text"].tolist())
            lengths = np.diff(ends, prepend=0)
            at = np.minimum(np.searchsorted(texts.words, hashes), len(texts.words) - 1)
            known = texts.words[at] == hashes
            entry = np.repeat(np.arange(len(rows)), lengths)[known] * len(texts.words) + at[known]
            entry, counts = np.unique(entry, return_counts=True)
            cuts = np.searchsorted(entry // len(texts.words), np.arange(1, len(rows)))
            words = (entry % len(texts.words)).astype(np.int32)
            packed = [[part.tobytes() for part in np.split(values, cuts)] for values in (words, counts.astype(np.int32))]
            yield pd.DataFrame({"doc_id": rows["doc_id"].array, "n": lengths, "words": packed[0], "counts": packed[1]})

    return run


def _holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents hold each word, per batch."""
    for batch in batches:
        words, seen = np.unique(np.frombuffer(b"".join(batch["words"]), np.int32), return_counts=True)
        yield pd.DataFrame({"word": words, "seen": seen})


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``counts`` of each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Shard:
    """Documents with the value of each of their words, and a list of documents per word."""

    def __init__(self, rows: pd.DataFrame, documents: int, total: int, partners: list[np.ndarray]):
        self.ids = rows["doc_id"].to_numpy(np.int64)
        self.words = np.frombuffer(b"".join(rows["words"]), np.int32)
        counts = np.frombuffer(b"".join(rows["counts"]), np.int32).astype(np.int64)
        self.sizes = rows["words"].str.len().to_numpy() // 4
        self.starts = np.cumsum(self.sizes) - self.sizes
        middle = 25 + 75 * rows["n"].to_numpy(np.int64) * documents // total
        self.values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(middle, self.sizes))
        order = np.argsort(self.words, kind="stable")
        self.holders = np.repeat(np.arange(len(rows)), self.sizes)[order]
        self.lists = np.searchsorted(self.words[order], np.arange(len(partners) + 1))
        held = np.diff(self.lists) > 0
        self.highest = np.zeros(len(partners), np.int64)
        self.highest[held] = np.maximum.reduceat(self.values[order], self.lists[:-1][held])
        directions = np.random.default_rng(5).standard_normal((len(partners), SKETCH))
        sketches = np.add.reduceat(directions[self.words] * self.values[:, None], self.starts, axis=0)
        self.sketches = sketches / np.linalg.norm(sketches, axis=1, keepdims=True)
        self.partners = partners
        self.blocks: dict[int, tuple] = {}

    def list_of(self, word: int) -> np.ndarray:
        return self.holders[self.lists[word] : self.lists[word + 1]]

    def summarised(self, word: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """The blocks of a word's list and their summaries: words, maxima and where each block's begin.

        A document joins the block of the most similar of some documents spread over the list. Summaries
        hold the words that occur together with this one in a search text; no other is ever asked for.
        """
        if word not in self.blocks:
            own = self.list_of(word)
            centres = self.sketches[own[:: min(BLOCK, len(own))]]
            block = (self.sketches[own] @ centres.T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            own, block = own[order], np.unique(block[order], return_inverse=True)[1]
            entries = _ranges(self.starts[own], self.sizes[own])
            asked = np.zeros(len(self.partners), bool)
            asked[self.partners[word]] = True
            used = asked[self.words[entries]]
            key = (np.repeat(block, self.sizes[own]) * len(asked) + self.words[entries])[used]
            by_key = np.argsort(key, kind="stable")
            key, values = key[by_key], self.values[entries[used]][by_key]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            begins = np.searchsorted(key[first] // len(asked), np.arange(block[-1] + 1))
            parts = np.split(own, np.flatnonzero(np.diff(block)) + 1)
            self.blocks[word] = parts, key[first] % len(asked), np.maximum.reduceat(values, first), begins
        return self.blocks[word]

    def search(self, words: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the shard's best documents for one search text to those found before."""
        weight = np.zeros(len(self.partners), np.int64)
        weight[words] = weights
        lengths = self.lists[words + 1] - self.lists[words]
        order = words[np.argsort(lengths, kind="stable")]
        reachable = np.cumsum((weight * self.highest)[order][::-1])[::-1]  # by this word and those with longer lists
        unseen = np.ones(len(self.ids), bool)

        def score(documents: np.ndarray) -> None:
            new = documents[unseen[documents]]
            unseen[new] = False
            if len(new):
                entries = _ranges(self.starts[new], self.sizes[new])
                sizes = self.sizes[new]
                best.add(self.ids[new], np.add.reduceat(self.values[entries] * weight[self.words[entries]], np.cumsum(sizes) - sizes))

        for word, bound in zip(order.tolist(), reachable.tolist(), strict=True):
            if bound < best.least:
                break
            if self.lists[word + 1] - self.lists[word] <= BLOCK:
                score(self.list_of(word))
                continue
            parts, summary, maxima, begins = self.summarised(word)
            bounds = np.add.reduceat(maxima * weight[summary], begins)
            likely, done = np.argsort(-bounds, kind="stable"), 0
            while done < len(likely) and bounds[likely[done]] >= best.least:
                step = likely[done : 2 * done + 1]
                score(np.concatenate([parts[i] for i in step[bounds[step] >= best.least]]))
                done += len(step)


class Best:
    """The k best documents of a search text; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach, at least 1."""
        return max(int(self.scores[-1]), 1) if len(self.ids) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


def _ranked(texts: SearchTexts, weights: np.ndarray, documents: int, total: int, k: int):
    """The best documents of each partition for every search text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in texts.items]
        partners: list[set[int]] = [set() for _ in texts.words]
        for words, _ in texts.items:
            for word in words.tolist():
                partners[word].update(words.tolist())
        together = [np.fromiter(p, np.int64) for p in partners]

        def search(rows: list[pd.DataFrame]) -> None:
            shard = Shard(pd.concat(rows, ignore_index=True), documents, total, together)
            for (words, repeats), found in zip(texts.items, best, strict=True):
                if len(words):
                    shard.search(words, weights[words] * repeats, found)

        held, size = [], 0
        for batch in batches:
            entries = batch["words"].str.len() // 4
            for _, rows in batch[entries > 0].groupby(entries.cumsum() // SHARD_ENTRIES, sort=False):
                held.append(rows)
                size += int(entries[rows.index].sum())
                if size >= SHARD_ENTRIES:
                    search(held)
                    held, size = [], 0
        if held:
            search(held)
        for item, found in enumerate(best):
            yield pd.DataFrame({"item": item, "doc_id": found.ids, "score": found.scores})

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: ``(item_id, rank, doc_id, score)``.

    ``docs`` has ``(doc_id, text)`` and ``items`` ``(item_id, text)``; other columns are ignored. Words are runs of
    letters, digits and characters beyond ASCII; only A-Z are lower-cased. A word weighs more the fewer documents hold it,
    and counts less with each repeat and in long documents. All numbers are whole, so scores are exact and
    equal ones go to the smaller id.

    NULL and empty texts have no words: such documents are not counted, such items get no rows. Documents without an id take no
    part. Repeated rows are ranked as documents, or answered as items, of their own. Texts of any length are read whole. An empty table
    gives no rows.
    """
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = items.schema["item_id"].dataType
    asked = materialize(items.select("item_id", F.coalesce("text", F.lit("")).alias("text")), "search-texts")
    # Tasks are sent so many search texts at a time; more of them take further passes over the documents.
    parts = -(-asked.count() // TEXTS)
    found = [_rank(rows, asked.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == part), k) for part in range(parts)]
    out = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for part in found:
        out = out.unionByName(part)
    return out


def _rank(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    own = asked.collect()
    texts = SearchTexts.of([row.text for row in own])
    named = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(own)], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    empty = named.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    if not len(texts.words):
        return empty
    forward = materialize(rows.mapInPandas(_forward(texts), FORWARD), "document-words")
    documents, total = forward.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return empty
    seen = forward.select("words").mapInPandas(_holders, "word int, seen long").groupBy("word").agg(F.sum("seen")).collect()
    weights = np.zeros(len(texts.words), np.int64)
    for word, holders in seen:
        weights[word] = floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))
    hits = forward.mapInPandas(_ranked(texts, weights, documents, total, k), HITS)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
