"""Exact deduplication of documents by content hash.

Documents are grouped by a 128-bit hash of their normalised text; the smallest id
of each group stays. The hash only proposes groups: the smallest and largest text
of a group are compared byte for byte, and a group that holds different texts is
split by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.staging import materialize

SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per document with the id that stays for its text.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. NULL texts equal
    empty ones. Rows that repeat an id and its text are all marked kept where that id
    stays. A row without an id is never kept, and its ``keep_id`` is NULL if no row of
    its group has an id. Other columns are ignored; an empty table gives no rows.

    Each partition first reduces its copies to one row per hash, so a text that fills a
    third of the table costs one row per task in the exchange.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), normalized_text(F.col(text_col)).alias("body")).select(
        "doc_id", "body", digest(F.col("body")).alias("digest")
    )
    groups = materialize(
        keyed.groupBy("digest")
        .agg(
            F.min("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            (F.min("body") != F.max("body")).alias("mixed"),
        ),
        "text-groups",
    )
    hashed = keyed.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    found = hashed.join(groups.filter(~F.col("mixed")), "digest")
    colliding = groups.filter("mixed").select("digest")
    if not colliding.isEmpty():
        clashing = keyed.join(colliding, "digest", "left_semi")
        by_text = materialize(
            clashing.groupBy("digest", "body").agg(
                F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
            ),
            "colliding-texts",
        )
        found = found.drop("mixed").unionByName(
            clashing.join(by_text, ["digest", "body"]).select(
                "digest", "doc_id", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"
            )
        )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )
