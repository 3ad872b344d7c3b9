"""Every stage of the pipeline on odd rows, and scans and mixes that once went wrong."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import mixing, secrets

STAGES = dict(corpus_pipeline.STAGES)
KEEPING = list(STAGES)[:-1]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two languages, each in words of its own letters."""
    rng = random.Random(8)
    letters = {"en": "abcdefgh", "de": "mnopqrst"}

    def text(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=rng.randrange(2, 8))) for _ in range(n))

    rows = [(i, text(lang, 60 + i % 50), lang, f"src{i % 3}") for i in range(240) for lang in [("en", "de")[i % 2]]]
    rows += [(500, rows[7][1], "de", "src1"), (501, rows[7][1] + " end", None, None), (502, None, None, None), (503, "", "en", "src0")]
    rows += [rows[20]] * 2 + [(504, text("en", 20_000), "en", "src2"), (None, text("en", 50), "en", "src1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = {"score": F.lit(1), "lang_pred": F.lit("x"), "has_letter": F.lit(True), "lines_dropped": F.lit(2), "epoch": F.lit(3), "label": F.lit("y")}
    return df.withColumn("n_chars", F.length("text").cast("long")).withColumns(clashing)


@pytest.mark.parametrize("name", KEEPING)
def test_stages_keep_columns_and_clean_documents(spark, corpus, name):
    kept = STAGES[name](spark, corpus, "")
    assert kept.columns == corpus.columns
    rows = kept.collect()
    ids = {r.doc_id for r in rows}
    assert all((r.score, r.lang_pred, r.lines_dropped, r.epoch) == (1, "x", 2, 3) for r in rows)
    copies = sum(r.doc_id == 20 for r in rows)
    if name == "near-duplicate removal":
        assert 7 in ids and not {500, 501} & ids
    if name == "source mixing":
        assert copies % 3 == 0 and copies <= 3 * 4
    else:
        assert set(range(240)) <= ids and copies == 3
    assert STAGES[name](spark, corpus.limit(0), "").count() == 0


def test_encoding_takes_odd_rows(spark, corpus):
    encoded = STAGES["piece encoding"](spark, corpus, "")
    assert encoded.count() == corpus.count() and STAGES["piece encoding"](spark, corpus.limit(0), "").count() == 0


def test_long_upper_case_texts_are_scanned(documents):
    text = "-----BEGIN " + "WORD " * 100_000 + "PRIVATE KEY-----"
    got = secrets.secret_report(documents([(1, text), (1, text), (2, "-----BEGIN OPENSSH PRIVATE KEY-----")])).collect()
    assert sorted((r.doc_id, r.spans) for r in got) == [(1, ""), (1, ""), (2, "private_key:0:35")]
    assert secrets.secret_report(documents([])).count() == 0


def test_values_without_a_weight_get_a_stated_share(spark):
    rows = [(i, 10, "en" if i < 400 else None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, lang string")
    mixed = mixing.mix_sources(docs, ["lang"], {"lang": {"en": 0.9, mixing.OTHERS: 0.1}}, budget=4000)
    shares = {r.lang: r.tokens for r in mixed.groupBy("lang").agg(F.sum("tokens").alias("tokens")).collect()}
    assert shares == {"en": 3600, "unknown": 400}
