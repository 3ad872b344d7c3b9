"""Prepare a corpus for training: from raw documents to vocabulary pieces.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with all their columns; the last returns them encoded. ``run`` stores the
result of every step before the next one reads it.

No step fails on NULLs, empty or very long texts, or an empty table, which stays empty. Rows that repeat an
id count as one document: they stay or go together. Documents without an id are not mixed and end there.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jaccard_join, language_id, line_templates, mixing, sentencepiece
from tillroll.llm.letter_pairs import learn_pairs
from tillroll.llm.queries import LEVELS, WEIGHTS, piece_model, with_domain
from tillroll.staging import materialize


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keeping_columns(stage: Stage) -> Stage:
    """Set a table's other columns aside during a stage, so that none clashes with a column of the stage's own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, data_dir)
        packed = docs.select(*COLUMNS, F.struct(*(F.col(f"`{c}`") for c in others)).alias("columns_set_aside"))
        kept = stage(spark, packed, data_dir)
        return kept.select(*(F.col(c) if c in COLUMNS else F.col("columns_set_aside")[c].alias(c) for c in docs.columns))

    return run


@keeping_columns
def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language, and fill in languages that are missing."""
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label"))
    sample = language_id.learnable(labelled).toPandas()
    net, known = language_id.train(sample), learn_pairs(sample)
    found = language_id.predict_languages(docs, net, keep_text=True, known=known)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@keeping_columns
def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that consist of such lines."""
    rest = line_templates.drop_recurring_lines(docs)
    kept = rest.filter((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeping_columns
def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = jaccard_join.similar_documents(docs)
    copies = groups.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@keeping_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Meet the target weights; a document used in several epochs appears once for each."""
    counted = with_domain(docs).withColumn("tokens", mixing.word_count(F.col("text")))
    chosen = mixing.mix_sources(counted, LEVELS, WEIGHTS).select("doc_id", "epoch").distinct()
    return docs.join(chosen, "doc_id").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as vocabulary pieces."""
    return sentencepiece.encode_documents(docs, piece_model())


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
