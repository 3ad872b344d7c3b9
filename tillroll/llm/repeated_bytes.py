"""Remove byte strings that occur more than once in the corpus.

Strings are compared in two steps, as in blockwise suffix sorting with a difference cover.
First come the samples: shorter strings that start at the positions of the cover. Two equal
strings of ``LENGTH`` bytes, wherever they start, hold equal samples at a common distance from
their starts. So only strings that hold a shared sample can repeat, and only these are sorted
in full, one range at a time. Whatever the size of the corpus, the strings of one range are
all that is on disk together.

Strings are sorted by 128-bit names, since ties end after ``LENGTH`` bytes. The place that sorts a
name tells its first bits, so 96 others are sent there. Samples need only 32 of them: one that is
taken for another by chance opens a few strings more, which are then compared in full. A range reports
one bit per name, and each chunk of documents turns its bits back into positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.staging import materialize

LENGTH = 200
#: A difference cover: each distance is the difference of two of its positions, modulo ``PERIOD``.
COVER, PERIOD = (1, 2, 4, 8, 16, 32, 37, 55, 64), 73
#: Bytes of a sample. Each string of ``LENGTH`` bytes holds all samples of one period.
SAMPLE = LENGTH - PERIOD + 1
#: Ranges of names that are sorted one after the other.
RANGES = 4
#: Text bytes of a chunk. Strings repeated within one are combined before they move.
CHUNK_BYTES = 1 << 20
#: Text bytes named at once, so that a very long document takes no more memory for it.
BLOCK = 1 << 16
#: Bytes of chunks that a Python worker is sent at once.
BATCH_BYTES = 8 << 20
#: Bytes of a row group of stored chunks. Spark reads and writes a row group as a whole.
ROW_GROUP_BYTES = 16 << 20
#: Text bytes for each task that sorts a range, and the fewest tasks.
TASK_BYTES, MIN_TASKS = 4_000_000, 48

_BYTES = np.random.default_rng(20_240_301).integers(1, 2**63, (2, 256), dtype=np.uint64)
_FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_SPAN = 1 << 64

CHUNK = "chunk long, ids array<string>, sizes array<long>, data binary"
REPORT = "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _powers(factor: int) -> np.ndarray:
    out = np.full(BLOCK + LENGTH, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = [_powers(f) for f in _FACTORS]
_DOWN = [_powers(pow(f, -1, _SPAN)) for f in _FACTORS]


def _half_names(half: int, data: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """Either 64-bit half of the names of the strings at ``starts``, which ascend."""
    out = np.empty(len(starts), np.uint64)
    edges = np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK))
    for block in np.flatnonzero(np.diff(edges)):
        begin, end = edges[block], edges[block + 1]
        part = data[block * BLOCK : (block + 1) * BLOCK + length]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[half][part] * _UP[half][: len(part)], out=sums[1:])
        at = starts[begin:end] - block * BLOCK
        out[begin:end] = (sums[at + length] - sums[at]) * _DOWN[half][at]
    return out


@contextmanager
def _small_footprint(spark: SparkSession) -> Iterator[None]:
    """Send workers a few chunks at a time, and drop the files of an exchange once its table is written."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _inside(sizes: np.ndarray, length: int) -> np.ndarray:
    """For each byte of a chunk, whether the string that starts there ends in the same document."""
    inside = np.ones(int(sizes.sum()), bool)
    for end, size in zip(np.cumsum(sizes), sizes, strict=True):
        inside[end - min(size, length - 1) : end] = False
    return inside


def _ordered(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of names, and where in it a new name begins."""

    def changes(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.diff(half[order], prepend=~half[order[:1]]) != 0 for half in (high, low))

    order = np.argsort(high)
    new, other = changes(order)
    if (other & ~new).any():
        order = np.lexsort((low, high))
        new, other = changes(order)
    return order, new | other


class Strings:
    """The strings of a chunk that are compared: its samples, or those that ``open_bits`` marks.

    Only those with names from ``first`` to ``last`` are held.
    """

    def __init__(self, sizes: np.ndarray, data: bytes, open_bits: bytes | None, first: int = 0, last: int = _SPAN - 1):
        if open_bits is None:
            cover = np.isin(np.arange(PERIOD), COVER)
            marked, length = _inside(sizes, SAMPLE) & np.tile(cover, len(data) // PERIOD + 1)[: len(data)], SAMPLE
        else:
            marked, length = np.unpackbits(np.frombuffer(open_bits, np.uint8), count=len(data)).astype(bool), LENGTH
        starts = np.flatnonzero(marked)
        whole = np.frombuffer(data, np.uint8)
        high = _half_names(0, whole, length, starts)
        if (first, last) != (0, _SPAN - 1):
            held = (high >= np.uint64(first)) & (high <= np.uint64(last))
            starts, high = starts[held], high[held]
        # Samples only rule strings out, so half a name is enough for them.
        low = high if open_bits is None else _half_names(1, whole, length, starts)
        order, new = _ordered(high, low)
        self.starts, self.which = starts[order], np.cumsum(new) - 1
        self.high, self.low = high[order][new], low[order][new]

    def repeated(self, places: pd.Series, bits: pd.Series, width: int) -> np.ndarray:
        """Starts of the strings that occur again, here or in the chunks that ``bits`` tell of."""
        again = np.bincount(self.which, minlength=len(self.high)) > 1
        for place, found in zip(places, bits, strict=True):
            begin = np.searchsorted(self.high, np.uint64(place * width))
            end = np.searchsorted(self.high, np.uint64(min((place + 1) * width, _SPAN) - 1), side="right")
            again[begin:end] |= np.unpackbits(np.frombuffer(found, np.uint8), count=end - begin).astype(bool)
        return self.starts[again[self.which]]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents packed into chunks of about ``CHUNK_BYTES``."""
    ids: list[str | None] = []
    texts: list[bytes] = []
    held = 0

    def packed() -> pd.DataFrame:
        return pd.DataFrame({"ids": [ids], "sizes": [[len(t) for t in texts]], "data": [b"".join(texts)]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            data = text.encode()
            if ids and held + len(data) > CHUNK_BYTES:
                yield packed()
                ids, texts, held = [], [], 0
            ids.append(doc_id)
            texts.append(data)
            held += len(data)
    if ids:
        yield packed()


def _names(first: int, last: int, width: int):
    """The distinct names of each chunk from ``first`` to ``last``, packed by the place that sorts them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, sizes, data, bits in zip(batch["chunk"], batch["sizes"], batch["data"], batch["open"], strict=True):
                strings = Strings(np.asarray(sizes), data, bits, first, last)
                if not len(strings.high):
                    continue
                place, within = np.divmod(strings.high, np.uint64(width))
                places, at = np.unique(place, return_index=True)
                near = (within >> np.uint64(max(width.bit_length() - 32, 0))).astype(np.uint32)
                rest = strings.low if bits is not None else strings.low[:0]
                packed = {"names": near, "rests": rest}
                parts = {name: [part.tobytes() for part in np.split(half, at[1:])] for name, half in packed.items()}
                yield pd.DataFrame({"place": places.astype(np.int64), "chunk": chunk, **parts})

    return run


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """One bit for each name of each chunk: whether another chunk has it too."""
    names = np.frombuffer(b"".join(rows["names"]), np.uint32)
    rests = np.frombuffer(b"".join(rows["rests"]), np.uint64)
    order, new = _ordered(names, rests if len(rests) else names)
    again = np.empty(len(names), bool)
    again[order] = ~(new & np.append(new[1:], True))
    ends = np.cumsum(rows["names"].str.len().to_numpy() // names.itemsize)
    bits = [np.packbits(part).tobytes() for part in np.split(again, ends[:-1])]
    return pd.DataFrame({"r_chunk": rows["chunk"], "place": rows["place"], "bits": bits})


def _shared_names(chunks: DataFrame, ranges: int, tasks: int, label: str) -> DataFrame:
    """``(r_chunk, place, bits)``: which names of each chunk others share, sorted range by range."""
    width = -(-_SPAN // (ranges * tasks))
    found = None
    for part in range(ranges):
        first, last = part * tasks * width, min((part + 1) * tasks * width, _SPAN) - 1
        names = chunks.select("chunk", "sizes", "data", "open").mapInPandas(
            _names(first, last, width), "place long, chunk long, names binary, rests binary"
        )
        bits = materialize(names.groupBy("place").applyInPandas(_shared, "r_chunk long, place long, bits binary"), label)
        found = bits if found is None else found.unionByName(bits)
    return found


def _opened(width: int):
    """Mark the strings of a chunk that hold a shared sample."""

    def run(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        marks = []
        for sizes, data in zip(chunk["sizes"], chunk["data"], strict=True):
            sizes = np.asarray(sizes)
            shared = Strings(sizes, data, None).repeated(found["place"], found["bits"], width)
            # A sample opens the strings that start at it or up to a period before.
            edges = np.zeros(len(data) + PERIOD + 1, np.int32)
            edges[shared] += 1
            edges[shared + PERIOD] -= 1
            near = np.cumsum(edges)[PERIOD - 1 : PERIOD - 1 + len(data)] > 0
            marks.append(np.packbits(near & _inside(sizes, LENGTH)).tobytes())
        return chunk.assign(open=marks)[["chunk", "ids", "sizes", "data", "open"]]

    return run


def _cut(width: int):
    """Per document of a chunk: what is removed and a digest of what stays."""

    def run(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for ids, sizes, data, bits in zip(chunk["ids"], chunk["sizes"], chunk["data"], chunk["open"], strict=True):
            sizes = np.asarray(sizes)
            repeated = Strings(sizes, data, bits).repeated(found["place"], found["bits"], width)
            edges = np.zeros(len(data) + 1, np.int32)
            edges[repeated] += 1
            edges[repeated + LENGTH] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            whole = np.frombuffer(data, np.uint8)
            for doc_id, end, size in zip(ids, np.cumsum(sizes), sizes, strict=True):
                own_gone = gone[end - size : end]
                spans = int(np.count_nonzero(np.diff(own_gone.astype(np.int8), prepend=0) == 1))
                kept = hashlib.sha256(whole[end - size : end][~own_gone].tobytes()).hexdigest()
                out.append((doc_id, int(size), int(own_gone.sum()), spans, kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``.

    Each byte covered by a string of ``LENGTH`` bytes that also starts elsewhere, in the same
    document or another, is removed; all occurrences go. Strings never cross documents. NULL
    texts count as empty. Rows without an id or with repeated ids are documents of their own.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    packed = rows.mapInPandas(_chunks, "ids array<string>, sizes array<long>, data binary")
    with _small_footprint(docs.sparkSession):
        chunks = materialize(packed.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks", ROW_GROUP_BYTES)
        total = chunks.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
        tasks = max(MIN_TASKS, -(-total // (RANGES * TASK_BYTES)))
        sample_width, width = (-(-_SPAN // (ranges * tasks)) for ranges in (1, RANGES))
        samples = _shared_names(chunks.withColumn("open", F.lit(None).cast("binary")), 1, tasks, "shared-samples")
        opened = chunks.groupBy("chunk").cogroup(samples.groupBy("r_chunk")).applyInPandas(_opened(sample_width), f"{CHUNK}, open binary")
        opened = materialize(opened, "opened-chunks", ROW_GROUP_BYTES)
        strings = _shared_names(opened, RANGES, tasks, "shared-strings")
    cut = opened.groupBy("chunk").cogroup(strings.groupBy("r_chunk")).applyInPandas(_cut(width), REPORT)
    return cut.withColumn("doc_id", F.col("doc_id").cast(kind))
