"""Number and date parsing against plain Python on generated odd strings."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import plain_decimal


def _plain_decimal_python(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    return float(s)


def _parse_date_python(s):
    if s is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", s):
        try:
            return dt.datetime.strptime(s[:10], "%Y-%m-%d").date()
        except ValueError:
            return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
    if m:
        try:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def test_plain_decimal_matches_python(spark):
    rnd = random.Random(21)
    alphabet = list("0123456789") * 3 + list("+-.. e$#?x")
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(800)]
    texts += ["0", "-0", "0.", ".0", "00.50", "+5", "-7.25", "12.34.77", " 5", "5 ", "1e3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(plain_decimal(F.col("s"))).collect()]
    assert got == [_plain_decimal_python(t) for t in texts]


def test_parse_date_matches_python(spark):
    rnd = random.Random(8)
    texts = []
    for _ in range(600):
        y, mo, d = rnd.choice([2023, 2024, 2025]), rnd.randint(0, 14), rnd.randint(0, 32)
        kind = rnd.random()
        if kind < 0.35:
            texts.append(f"{y}-{mo:02d}-{d:02d}")
        elif kind < 0.5:
            texts.append(f"{y}-{mo:02d}-{d:02d}T{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:00")
        elif kind < 0.8:
            texts.append(f"{mo}/{d}/{y}")
        elif kind < 0.9:
            texts.append(f"{mo:02d}/{d:02d}/{y}")
        else:
            texts.append(rnd.choice(["yesterday", "", "2024/01/05", "2024-1-5", "13/1/2024", "N/A"]))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date(F.col("s"))).collect()]
    expected = [_parse_date_python(t) for t in texts]
    mismatches = [(t, g, e) for t, g, e in zip(texts, got, expected) if g != e]
    assert not mismatches, mismatches[:10]
