"""Periodic runs against a comparison of all periods."""

import random

import pytest

from tillroll.llm.periodic_runs import LEAST, collapse_repeats


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(LEAST, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def texts():
    rng = random.Random(5)

    def some(n, k=500):
        return [f"w{rng.randrange(k)}" for _ in range(n)]

    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 700, "a b".split() * 6, some(400))
    for period in (3, 7, 8, 15, 16, 17, 31, 33, 64, 100, 129):
        yield some(rng.randrange(60)) + (some(period) * 9)[: 2 * period + rng.randrange(6 * period)] + some(rng.randrange(60))
    for _ in range(60):  # few different words, so that runs of many periods overlap
        yield some(rng.randrange(300), rng.choice([2, 2, 3]))
    word = ["a", "b"]
    for _ in range(11):
        word = [*word, *word[: len(word) // 2 + 1]]
        yield word[:1500]
    inner = some(5) * 6 + some(7)
    yield inner * 4 + some(20)
    yield [*some(50), *["x", "y", "z"] * 40, *some(30), *["x", "y", "z"] * 5]


def test_runs_equal_a_plain_search(documents):
    lists = list(texts())
    rows = [(i, " \n".join(words)) for i, words in enumerate(lists)]
    got = {r.doc_id: r for r in collapse_repeats(documents([*rows, (900, None), (901, " \t\n")], extra=True)).collect()}
    for i, words in enumerate(lists):
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs or []] == want, i
        assert (got[i].n_words, got[i].collapsed) == (len(words), plain_collapsed(words, want)), i
    assert all((got[i].runs, got[i].n_words, got[i].collapsed) == (None, 0, "") for i in (900, 901))


def test_repeated_rows_and_long_texts(documents):
    long = "word " * 200_000 + "é" * 100_000
    rows = [(1, long), (1, long), (None, "b " * 12), (2, "x")]
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs or []], len(r.collapsed)) for r in collapse_repeats(documents(rows)).collect())
    assert got == [(0, [(0, 12, 1)], 1), *[(1, [(0, 200_000, 1)], 100_005)] * 2, (2, [], 1)]
    assert collapse_repeats(documents([])).count() == 0


@pytest.mark.parametrize("other", ["\x0b", " "])
def test_only_ascii_space_separates_words(documents, other):
    row = collapse_repeats(documents({1: f"a{other}b"})).first()
    assert row.n_words == (2 if other == "\x0b" else 1)
