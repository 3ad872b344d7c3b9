"""Ranked search against plain scoring of every document."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from tillroll.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, items, k=10):
    counts = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    documents, total = len(counts), sum(n for _, _, n in counts)
    holders = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 25 + 75 * n * documents // total
            score = 0
            for w in WORD.findall((text or "").translate(LOWER)):
                weight = floor(1000 * log((2 * documents + 2) / (2 * holders[w] + 1)))
                score += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
            scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("entries", [2_000_000, 500])
def test_ranks_equal_plain_scores(spark, documents, monkeypatch, entries):
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", entries)
    rng = random.Random(4)

    def text(n, topic):
        return " ".join(rng.choice([f"common{int(rng.expovariate(0.3))}", f"T{topic}x{rng.randrange(80)}", f"é{rng.randrange(900)}"]) for _ in range(n))

    docs = [(i, text(rng.randrange(1, 120), i % 5)) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, ".,-"), (2003, "common0 " * 50_000), (None, docs[7][1]), (2004, docs[3][1]), (2004, docs[3][1])]
    items = [(i, text(30, i % 5)) for i in range(20)] + [(50, docs[7][1]), (51, None), (52, "absent words"), (53, "COMMON0 Common0,É1 é1"), (None, "common1")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(documents(docs, extra=True), table).fillna(-1, "item_id").collect()
    assert sorted(map(tuple, got)) == plain(docs, [(-1 if i is None else i, t) for i, t in items])


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(documents([]), items).count() == 0
    assert lexical_search.rank_documents(documents({1: "a"}), items.limit(0)).count() == 0
    assert [tuple(r) for r in lexical_search.rank_documents(documents({1: "a"}), items).collect()][0][:3] == (1, 1, 1)


def test_many_search_texts_take_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "TEXTS", 3)
    docs = {i: f"w{i} w{i + 1} w{i + 2}" for i in range(20)}
    items = [(i, f"w{i} w{i + 2}") for i in range(10)]
    got = lexical_search.rank_documents(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain(docs.items(), items)
