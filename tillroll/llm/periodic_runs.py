"""Find stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period q, at least two periods and ``LEAST`` words long,
that no neighbouring word extends. Periods are searched in octaves, each with tiles of its own size: a
run of an octave is long enough to cover the start of a tile, where two Z-functions, one over the words
after the start and one over those before it, give the part of the run near the tile for all periods at
once. Tiles are solved independently of each other. Their fragments meet by text and period and
are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shingles import by_size, mix, word_hashes
from tillroll.operators.joins import sized_broadcast
from tillroll.staging import materialize

#: Fewest words of a run.
LEAST = 12
#: Words that must match at a tile's start before the tile is solved.
SEED = 4
#: The first octave holds the periods below this number.
FIRST = 8
#: Comparisons made at once.
CELLS = 4_000_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def z_function(words: list[int]) -> list[int]:
    """For each position, how many words from there on equal the first words of the list."""
    n, left, right = len(words), 0, 0
    out = [0] * n
    for i in range(1, n):
        same = 0
        if i < right:
            same = out[i - left]
            if same < right - i:
                out[i] = same
                continue
            same = right - i
        while i + same < n and words[same] == words[i + same]:
            same += 1
        out[i] = same
        if i + same > right:
            left, right = i, i + same
    return out


def octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """(smallest period, end of periods, distance between tiles) for texts of up to ``longest`` words.

    The words of a run that match those one period later number at least ``max(LEAST - q, q)``, so
    some tile starts at the first of ``SEED`` such words.
    """
    yield 1, FIRST, 2
    low = FIRST
    while 2 * low <= longest:
        yield low, 2 * low, low // 2
        low *= 2


def solve_tile(words: np.ndarray, at: int, periods: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(period, begin, end) of the words around ``at`` that equal the word one period later.

    A tile reaches ``high`` words back and beyond its largest period, so that fragments of
    neighbouring tiles overlap. Fragments whose words repeat with less than half the octave's
    smallest period belong to a run of another octave and are left out.
    """
    after = z_function(words[at : at + 2 * high].tolist())
    small = next((p for p in range(1, low // 2 + 1) if p + after[p] >= low), None)
    if small and small + after[small] == len(after):
        return  # what a run of this octave has here is short enough for the tile before this one
    begin, last = max(at - high, 0), int(periods[-1])
    back = words[begin:at][::-1].tolist()
    before = z_function([*back, None, *words[begin : at + last][::-1].tolist()])[len(back) + 1 :]
    for q in periods.tolist():
        left, right = before[last - q], after[q]
        inner = small and left + right >= small and before[last - small] >= left and small + after[small] >= right + q
        if not inner:
            yield q, at - left, at + right


def fragments(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, period, begin, end) of each tile of texts that end at ``ends`` in ``words``."""
    starts = np.concatenate([[0], ends[:-1]])
    longest = int((ends - starts).max(initial=0))
    padded = np.concatenate([words, np.zeros(2 * longest + 2 * FIRST + SEED, np.uint64)])
    seeds = mix(sum(padded[k : len(padded) - SEED + k + 1] * np.uint64(2 * k + 3) ** np.uint64(5) for k in range(SEED)))
    text_of = np.repeat(np.arange(len(ends)), ends - starts)
    out = []
    for low, high, step in octaves(longest):
        tiles = np.arange(0, len(words), step)
        tiles = tiles[ends[text_of[tiles]] - tiles >= low + SEED]
        ahead = np.lib.stride_tricks.sliding_window_view(seeds, high - low)
        for part in np.array_split(tiles, max(1, len(tiles) * (high - low) // CELLS)):
            row, column = np.nonzero(ahead[part + low] == seeds[part][:, None])
            at, period = part[row], column + low
            inside = at + period + SEED <= ends[text_of[at]]
            at, period = at[inside], period[inside]
            for tile, own in zip(*_grouped(at, period), strict=True):
                text = text_of[tile]
                base = starts[text]
                whole, place = words[base : ends[text]], int(tile - base)
                own = own if low == 1 or len(own) > FIRST else _long_enough(whole, place, own, step)
                if len(own):
                    out += [(int(text), *found) for found in solve_tile(whole, place, own, low, high)]
    return out


def _grouped(at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    tiles, first = np.unique(at, return_index=True)
    return tiles, np.split(period, first[1:]) if len(tiles) else []


def _long_enough(words: np.ndarray, at: int, periods: np.ndarray, step: int) -> np.ndarray:
    """The periods with ``step`` matches on one side of the tile's start, as every run has there."""

    def match(begin: int, q: int) -> bool:
        end = begin + step
        return begin >= 0 and end + q <= len(words) and np.array_equal(words[begin:end], words[begin + q : end + q])

    return np.array([q for q in periods.tolist() if match(at, q) or match(at - step, q)], dtype=np.int64)


def _encoded(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The hashed words of all texts and where each text's words end."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    hashes, starts = word_hashes(data) if len(data) else (np.empty(0, np.uint64), np.empty(0, np.int64))
    return hashes, np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts])), parts


def stitched(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for fragments of the same text and period that overlap or touch."""
    parts = parts.sort_values(["text", "period", "begin"], ignore_index=True)
    group = parts.groupby(["text", "period"], sort=False).ngroup().to_numpy() * (int(parts["end"].max()) + 1)
    reached = np.maximum.accumulate(parts["end"].to_numpy() + group)
    first = np.concatenate([[True], parts["begin"].to_numpy()[1:] + group[1:] > reached[:-1]])
    last = np.concatenate([first[1:], [True]])
    return parts[first].assign(end=(reached - group)[last])


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in by_size(batches, "text"):
        words, ends, parts = _encoded(batch["text"].tolist())
        found = pd.DataFrame(fragments(words, ends), columns=["text", "period", "begin", "end"], dtype=np.int64)
        if len(found):
            found = stitched(found)
            names = {i: md5(parts[i]).digest() for i in found["text"].unique()}
            yield found.assign(digest=found["text"].map(names))[["digest", "period", "begin", "end"]]


def runs_by_text(texts: DataFrame) -> DataFrame:
    """``(digest, runs)`` for the texts of the column ``text`` that have runs, each run by start, then period."""
    # Copies of a text give the same parts, which combine before they move.
    parts = texts.mapInPandas(_find, "digest binary, period bigint, begin bigint, `end` bigint").distinct()
    order = Window.partitionBy("digest", "period").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("begin") > reached).cast("int"), F.lit(0))
    stitched = (
        parts.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("digest", "period", "run")
        .agg(F.min("begin").alias("start"), (F.max("end") + F.col("period")).alias("stop"))
        .filter(F.col("stop") - F.col("start") >= F.greatest(2 * F.col("period"), F.lit(LEAST)))
    )
    # A stretch that also has multiples of its smallest period was found for each of them.
    smallest = stitched.groupBy("digest", "start", "stop").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    by_start = F.array_sort(F.collect_list(F.struct("start", "period", run.alias("run"))))
    return smallest.groupBy("digest").agg(by_start["run"].cast(RUNS).alias("runs"))


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the words of each text by one space, without those that repeat a run's first period."""
    for batch in by_size(batches, "text"):
        texts, counts = [], []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            counts.append(len(words))
            if runs is not None and len(runs):
                repeats = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    repeats[run["start"] + run["period"]] += 1
                    repeats[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
            texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield batch.drop(columns="text").assign(n_words=counts, collapsed=texts)


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, runs, n_words, collapsed)``.

    ``runs`` lists start, length and period of each run in words, by start, then period; ``collapsed`` is the
    text's words joined by one space, of each run only the first period. Words are separated by ASCII white
    space and compared by 64-bit hashes. NULL texts count as empty: no words, no runs. Repeated rows and ids,
    NULL ids included, give a row each, other columns are ignored, and an empty table gives no rows. Texts of any
    length are searched whole, in time proportional to their length times its logarithm.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = materialize(runs_by_text(rows.select("text")), "text-runs")
    found = rows.withColumn("digest", F.unhex(F.md5("text"))).join(sized_broadcast(runs), "digest", "left")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "runs").mapInPandas(
        _collapse, f"doc_id {kind}, runs {RUNS}, n_words bigint, collapsed string"
    )
