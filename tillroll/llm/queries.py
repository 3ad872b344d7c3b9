"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads whole tables: ``documents``,
``embeddings`` or ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    ball_tree,
    exact_dedup,
    jaccard_join,
    language_id,
    lexical_search,
    line_templates,
    mixing,
    repeated_bytes,
    secrets,
    sentencepiece,
    stable_hashing,
    warc,
)

#: The feed that is a crawl; the other sources are curated.
CRAWL = "src0"
LEVELS = ("domain", "lang", "source")
WEIGHTS = {"domain": {"crawl": 0.4, "curated": 0.6}, "lang": {"en": 0.55, "de": 0.14, "fr": 0.14, "es": 0.14, "*": 0.03}}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def piece_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the spans, and the spans."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings").filter(ball_tree.usable(F.col("embedding")))
    whole = vectors.select("vec_id", ball_tree.integer_vector(F.col("embedding")).alias("vector"))
    return ball_tree.exact_top_k(whole, F.col("vec_id") % 100 == 0)


def neighbour_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty vectors with the largest inner product for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return stable_hashing.nearest(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, with a check that decoding returns its text."""
    return sentencepiece.encode_documents(_table(spark, data_dir, "documents"), piece_model())


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    return warc.archive_round_trip(_table(spark, data_dir, "pages"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the domain of each document's source."""
    return docs.withColumn("domain", F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, once per epoch, that meet the target weights of domains, languages and sources."""
    docs = with_domain(_table(spark, data_dir, "documents")).withColumn("tokens", mixing.word_count(F.col("text")))
    return mixing.mix_sources(docs, LEVELS, WEIGHTS)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the long strings that occur elsewhere too."""
    return repeated_bytes.remove_repeated_strings(_table(spark, data_dir, "documents"))
