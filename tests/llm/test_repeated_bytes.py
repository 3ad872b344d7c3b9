"""Removal of repeated strings against a plain scan of all positions."""

import hashlib
import random
from collections import Counter

from tillroll.llm.repeated_bytes import COVER, LENGTH, PERIOD, remove_repeated_strings


def test_repeats_equal_plain_scan(documents):
    rng = random.Random(2)

    def text(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    shared, other = text(450), text(LENGTH)
    texts = {
        1: text(300) + shared + text(50),
        2: shared[100:420] + text(700),
        3: text(10) + other,
        4: other + text(3) + other,
        5: None,
        6: "",
        7: shared[: LENGTH // 2],
        8: "x" * 5000,
        9: text(900),
        10: shared,
        11: shared,
    }
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i : i + LENGTH] for d in data.values() for i in range(len(d) - LENGTH + 1))
    want = {}
    for i, d in data.items():
        gone = bytearray(len(d) + 1)
        for at in range(len(d) - LENGTH + 1):
            if seen[d[at : at + LENGTH]] > 1:
                gone[at : at + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        spans = sum(g and (not at or not gone[at - 1]) for at, g in enumerate(gone))
        want[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_strings(documents(texts, extra=True).repartition(3)).collect()}
    assert got == want
    assert remove_repeated_strings(documents([])).collect() == []


def test_cover_holds_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
