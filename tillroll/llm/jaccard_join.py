"""Link documents whose word shingles are similar, by prefix filtering.

Two sets with a Jaccard similarity of at least t share k shingles among the first
``n - ceil(t n) + k`` of each, in any order common to all. The order here is rare-first:
shingles that only few documents hold are ordered by hash, and those that many hold follow, from the
rarest to the most frequent, so prefixes seldom hold them. Documents whose prefixes share enough are
candidates if their lengths and the shingles' positions allow the similarity; each pair
of candidates is verified once.

Equal sets count as one. Where many documents share a shingle, they are first compared with
the one among them that shares most with others, as the original of a group of near copies does.
Only those that this leaves in different components are compared pairwise. Pairs whose distances to the original
differ by more than two linked sets can be apart are left out, as Jaccard distances obey the triangle inequality. Then a suffix filter: the
shingles of a set are counted by ranges of their hashes, and where the counts of two sets differ by
more than the similarity allows, the pair is dropped in the task that found it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shingles import by_size, shingle_sets
from tillroll.staging import materialize

#: Similarity as a fraction of whole numbers, so that the test is exact.
SHARED, OF_UNION = 75, 100
#: How many shingles tasks are sent to be ordered by frequency: the most frequent ones.
FREQUENT = 2_000_000
#: Postings of a bucket, which one task joins, and the fewest buckets.
BUCKET_ROWS, MIN_BUCKETS = 250_000, 64
#: Sets that share a shingle are paired at once up to this number; longer lists are first
#: compared with one of their sets. Pairs are made in parts of ``PAIRS``.
LONG, PAIRS = 16, 125_000
#: Ranges of hashes by which the shingles of a set are counted.
RANGES = 512
#: Most common shingles that prefixes are long enough to demand.
COMMON = 8
JOINED = ["a", "b", "shingle", "place", "n"]


def needed_overlap(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Fewest common shingles that link sets of n and m."""
    return -(-SHARED * (n + m) // (SHARED + OF_UNION))


def shared_prefix(n: np.ndarray) -> np.ndarray:
    """How many shingles the prefix of a set of n must share with a similar one's."""
    return np.clip(-(-SHARED * n // OF_UNION) // 4, 1, COMMON)


def most_different(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Most shingles that only one of two linked sets of n and m may hold."""
    return n + m - 2 * needed_overlap(n, m)


def range_counts(shingles: np.ndarray) -> bytes:
    """How many shingles of a set lie in each of ``RANGES`` equal ranges of hashes, up to 255."""
    counts = np.bincount((shingles >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64), minlength=RANGES)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets share it."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, key and counts by range of each document's set."""
    for batch in by_size(batches, "text"):
        sets = shingle_sets(batch["text"].tolist())
        parts = {"n": map(len, sets), "key": map(set_key, sets), "ranges": map(range_counts, sets)}
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, **{name: list(values) for name, values in parts.items()}})


def _early_shingles(buckets: int):
    """The lower half of all hashes, packed by bucket. Prefixes begin with the smallest, so others seldom get there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in by_size(batches, "text"):
            shingles = np.concatenate(shingle_sets(batch["text"].tolist()))
            shingles = shingles[shingles < np.uint64(2**63)]
            bucket = (shingles % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            parts = np.split(shingles[order], first[1:]) if len(names) else []
            yield pd.DataFrame({"bucket": names, "shingle": [part.tobytes() for part in parts]})

    return run


def _frequent(packed: pd.DataFrame) -> pd.DataFrame:
    """The shingles of a bucket that more than ``LONG`` documents hold."""
    shingles, seen = np.unique(np.frombuffer(b"".join(packed["shingle"]), np.int64), return_counts=True)
    return pd.DataFrame({"shingle": shingles[seen > LONG], "seen": seen[seen > LONG]})


def _postings(frequent: np.ndarray, rank: np.ndarray, buckets: int):
    """Prefix shingles of each set, packed by bucket so that they move as few large rows.

    ``frequent`` holds the shingles that come last, sorted by hash, and ``rank`` their order.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for batch in by_size(batches, "text"):
            columns: list[tuple] = []
            for own in shingle_sets(batch["text"].tolist()):
                key, n = set_key(own), len(own)
                if not n or key in done:
                    continue
                done.add(key)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    last = frequent[at] == own
                    own = np.concatenate([own[~last], own[last][np.argsort(rank[at[last]])]])
                prefix = own[: n - -(-SHARED * n // OF_UNION) + int(shared_prefix(n))]
                size = len(prefix)
                columns.append((prefix, np.full(size, key), np.arange(size, dtype=np.int32), np.full(size, n, np.int32)))
            if len(done) > 1_000_000:
                done.clear()
            if not columns:
                continue
            shingle, key, place, n = map(np.concatenate, zip(*columns, strict=True))
            bucket = (shingle % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            parts = {
                name: [part.tobytes() for part in np.split(values[order], first[1:])]
                for name, values in (("shingle", shingle), ("key", key), ("place", place), ("n", n))
            }
            yield pd.DataFrame({"bucket": names, **parts})

    return run


def _unpacked(packed: pd.DataFrame) -> pd.DataFrame:
    """Postings of the shingles that several sets share, each shingle's by size."""
    kinds = {"shingle": np.int64, "key": np.int64, "place": np.int32, "n": np.int32}
    rows = pd.DataFrame({c: np.frombuffer(b"".join(packed[c]), kind) for c, kind in kinds.items()})
    rows = rows[rows.duplicated("shingle", keep=False)].drop_duplicates(["shingle", "key"])
    return rows.sort_values(["shingle", "n", "key"], ignore_index=True)


def _counted(rows: pd.DataFrame, one: np.ndarray, low: np.ndarray, high: np.ndarray, roots: np.ndarray | None = None, ranges: np.ndarray | None = None, apart: np.ndarray | None = None) -> pd.DataFrame:
    """How many shingles each possible pair shares, pairing row ``one[i]`` with rows ``low[i]`` to ``high[i]``.

    A pair is possible if its sizes and the shingle's two places leave room for enough
    common shingles. With ``roots``, pairs within one component are left out, with ``ranges`` those
    whose counts by range differ too much, and with ``apart`` those whose distances to a third set do.
    """
    key, place, n = (rows[c].to_numpy(np.int64) for c in ("key", "place", "n"))
    counts = np.maximum(high - low, 0)
    found = []
    cuts = np.searchsorted(np.cumsum(counts), np.arange(PAIRS, counts.sum() + PAIRS, PAIRS), side="right")
    for begin, end in zip([0, *cuts], [*cuts, len(one)], strict=True):
        part = counts[begin:end]
        i = np.repeat(one[begin:end], part)
        j = np.arange(part.sum()) + np.repeat(low[begin:end] - np.cumsum(part) + part, part)
        most = np.minimum(place[i], place[j]) + np.minimum(n[i] - place[i], n[j] - place[j])
        keep = (most >= needed_overlap(n[i], n[j])) & (key[i] != key[j])
        if roots is not None:
            keep &= roots[i] != roots[j]
        if apart is not None:  # NaN, an unknown distance, rules nothing out
            keep &= ~(np.abs(apart[i] - apart[j]) > 1 - SHARED / OF_UNION + 1e-9)
        i, j = i[keep], j[keep]
        if ranges is not None:
            like = np.abs(ranges[i].astype(np.int16) - ranges[j]).sum(axis=1) <= most_different(n[i], n[j])
            i, j = i[like], j[like]
        pairs = _pairs(key[i], key[j]).assign(need=np.minimum(shared_prefix(n[i]), shared_prefix(n[j])))
        found.append(pairs.groupby(["a", "b", "need"], as_index=False).size())
    out = pd.concat(found).groupby(["a", "b", "need"], as_index=False)["size"].sum() if found else _pairs(*[np.empty(0)] * 2).assign(need=0, size=0)
    return out.rename(columns={"size": "common"})


def _pairs(left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": np.minimum(left, right), "b": np.maximum(left, right)}, dtype=np.int64)


def _join_bucket(packed: pd.DataFrame) -> pd.DataFrame:
    """Counted pairs of short lists, at place -1, and the members of long lists, with their key in both ``a`` and ``b``."""
    rows = _unpacked(packed)
    size = rows.groupby("shingle")["key"].transform("size").to_numpy()
    short = rows[size <= LONG].reset_index(drop=True)
    at = np.arange(len(short))
    last = short.groupby("shingle")["key"].transform("size").to_numpy() - short.groupby("shingle").cumcount().to_numpy()
    counted = _counted(short, at, at + 1, at + last)
    long = rows[size > LONG]
    parts = (counted.assign(shingle=counted["common"], n=counted["need"], place=-1), long.assign(a=long["key"], b=long["key"]))
    return pd.concat([part[JOINED].astype(np.int64) for part in parts])


def _first_pairs(lists: DataFrame) -> DataFrame:
    """Each member of a long list with the list's most connected set of like size: ``(a, b)``.

    Sets that can be linked lie in the same size class or in neighbouring ones.
    """
    level = F.floor(F.log(F.col("n")) / np.log(OF_UNION / SHARED) + 1e-9)
    known = lists.groupBy("key").agg(F.count("*").alias("lists"))
    rows = lists.join(known, "key").withColumn("level", level)
    centres = rows.groupBy("shingle", "level").agg(F.max(F.struct("lists", "key", "n")).alias("centre"))
    near = centres.select("shingle", F.explode(F.array(*(F.col("level") + up for up in (-1, 0, 1)))).alias("level"), "centre.key", "centre.n")
    near = near.toDF("shingle", "level", "centre", "centre_n")
    pairs = rows.join(near, ["shingle", "level"]).filter(OF_UNION * F.least("n", "centre_n") >= SHARED * F.greatest("n", "centre_n"))
    return pairs.filter("key <> centre").select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b")).distinct()


def _rest_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Counted pairs of the long lists' sets that lie in different components.

    The members of a list's largest component are not paired with each other.
    """
    rows = rows.sort_values(["shingle", "n", "key"], ignore_index=True)
    sizes = rows.groupby(["shingle", "root"], as_index=False).size().sort_values("size")
    largest = rows["shingle"].map(sizes.drop_duplicates("shingle", keep="last").set_index("shingle")["root"])
    other = (rows["root"] != largest).to_numpy()
    # Others are paired with the largest component from its side, and with each other once.
    rows = rows.assign(large=~other).sort_values(["shingle", "large"], kind="stable", ignore_index=True)
    other = ~rows["large"].to_numpy()
    ends = np.arange(len(rows)) - rows.groupby("shingle").cumcount().to_numpy() + rows.groupby("shingle")["key"].transform("size").to_numpy()
    one = np.flatnonzero(other)
    ranges = np.frombuffer(b"".join(rows["ranges"]), np.uint8).reshape(len(rows), RANGES)
    return _counted(rows, one, one + 1, ends[one], rows["root"].to_numpy(), ranges, rows["apart"].to_numpy(float))


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The Jaccard distance of each pair, and whether it is linked."""
    for batch in by_size(batches, "text_a"):
        left, right = shingle_sets(batch["text_a"].tolist()), shingle_sets(batch["text_b"].tolist())
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)])
        union = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]) - common
        yield batch[["a", "b"]].assign(apart=1 - common / union, linked=OF_UNION * common >= SHARED * union)


def _distances(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """How far the texts of each pair are apart; each pair is compared once."""
    a, b = (texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return both.mapInPandas(_compared, "a long, b long, apart double, linked boolean")


def _from_centre(lists: DataFrame, distances: DataFrame) -> DataFrame:
    """Add ``apart``, each set's distance to the set of its list that was compared most often; NULL if unknown.

    Two sets are at least as far apart as their distances to a third one differ.
    """
    both = F.array(F.struct(F.col("a").alias("key"), F.col("b").alias("centre")), F.struct(F.col("b").alias("key"), F.col("a").alias("centre")))
    known = distances.select(F.inline(both), "apart")
    met = known.groupBy("key").agg(F.count("*").alias("met"))
    centres = lists.join(met, "key").groupBy("shingle").agg(F.max(F.struct("met", "key")).alias("centre")).select("shingle", "centre.key")
    placed = lists.join(centres.toDF("shingle", "centre"), "shingle", "left").join(known, ["key", "centre"], "left")
    return placed.withColumn("apart", F.when(F.col("key") == F.col("centre"), 0.0).otherwise(F.col("apart"))).drop("centre")


def _texts(rows: DataFrame, by_key: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(key, text)`` of the sets in some pair."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = by_key.join(involved, "key").select("key", F.col("first_id").alias("doc_id"))
    return materialize(rows.join(wanted, "doc_id").dropDuplicates(["key"]).select("key", "text"), "near-texts")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    NULL and empty texts have no shingles and are linked with nothing. Rows without an id
    are reported with a NULL component and link nothing. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sets = materialize(rows.mapInPandas(_profile, f"doc_id {kind}, n long, key long, ranges binary"), "shingle-profile")
    known = sets.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    by_key = materialize(known.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("ranges").alias("ranges")), "shingle-sets")
    totals = by_key.agg(F.coalesce(F.sum("n"), F.lit(0))).first()
    buckets = max(MIN_BUCKETS, int(totals[0]) // (4 * BUCKET_ROWS))
    early = rows.filter(F.col("doc_id").isNotNull()).mapInPandas(_early_shingles(buckets), "bucket int, shingle binary")
    counts = early.groupBy("bucket").applyInPandas(_frequent, "shingle long, seen long")
    frequent = counts.orderBy(F.desc("seen"), "shingle").limit(FREQUENT).toPandas()
    hashes, seen = frequent["shingle"].to_numpy(np.int64).view(np.uint64), frequent["seen"].to_numpy()
    rank = np.argsort(np.lexsort((hashes, seen)))  # rare ones first
    by_hash = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[by_hash], rank[by_hash]))
    packed = rows.filter(F.col("doc_id").isNotNull()).mapInPandas(
        lambda batches: _postings(*shared.value, buckets)(batches),
        "bucket int, shingle binary, key binary, place binary, n binary",
    )
    joined = materialize(
        packed.groupBy("bucket").applyInPandas(_join_bucket, "a long, b long, shingle long, place long, n long"), "shingle-pairs"
    )
    counted = joined.filter("place = -1").select("a", "b", F.col("shingle").alias("common"), F.col("n").alias("need"))
    lists = joined.filter("place >= 0").select(F.col("a").alias("key"), "shingle", "place", "n")
    starred = materialize(_first_pairs(lists), "near-first-pairs")

    distances = materialize(_distances(starred, _texts(rows, by_key, starred)), "near-distances")
    links = distances.filter("linked").select("a", "b")
    roots = materialize(connected_components(links), "near-roots")
    placed = lists.join(roots, F.col("key") == F.col("node"), "left").select(
        "key", "shingle", "place", "n", F.coalesce("root", "key").alias("root")
    )
    placed = materialize(placed, "near-lists")
    mixed = placed.groupBy("shingle").agg((F.min("root") != F.max("root")).alias("mixed")).filter("mixed").select("shingle")
    across = (
        _from_centre(placed.join(mixed, "shingle", "left_semi"), distances)
        .join(by_key.select("key", "ranges"), "key")
        .groupBy(F.pmod("shingle", F.lit(buckets)).alias("bucket"))
        .applyInPandas(_rest_pairs, "a long, b long, common long, need long")
    )
    rest = (
        counted.unionByName(across)
        .groupBy("a", "b")
        .agg(F.sum("common").alias("common"), F.max("need").alias("need"))
        .filter("common >= need")
        .join(starred, ["a", "b"], "left_anti")
        .select("a", "b")
    )
    rest = materialize(rest, "near-rest")
    more = materialize(_distances(rest, _texts(rows, by_key, rest)).filter("linked").select("a", "b"), "near-more-links")
    if not more.isEmpty():
        roots = materialize(connected_components(links.unionByName(more)), "near-all-roots")

    rooted = materialize(
        by_key.join(roots, F.col("key") == F.col("node"), "left").select("key", "first_id", F.coalesce("root", "key").alias("root")),
        "set-roots",
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = materialize(rooted.join(smallest, "root").select("key", "component_id"), "set-components")
    own = sets.withColumn("key", F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("key")))
    return own.join(component, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
