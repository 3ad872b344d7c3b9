"""Drop lines whose template recurs across documents.

Lines are parsed down a tree of fixed depth: first by their number of tokens, then by
their leading tokens. Tokens with digits are variable fields. So are, up to a share of the
line, the tokens that fewer lines of the leaf hold at their place than hold the line's other
tokens. Counts are only compared with each other, so a template stays the same however large
the corpus is and whatever else is in its leaf. One that many documents share is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.staging import materialize

#: Leading tokens that form the path to a leaf.
DEPTH = 3
#: Documents that must share a template before it counts as recurring.
MIN_DOCUMENTS = 5
#: Lines with fewer tokens recur by chance more easily: they have no variable fields, and
#: ``SHORT_FACTOR`` times as many documents must share them.
SHORT, SHORT_FACTOR = 3, 2
#: Lines with more tokens don't recur by chance, so ``LONG_DOCUMENTS`` are enough.
LONG, LONG_DOCUMENTS = 50, 2
#: One in this many of a line's tokens may be variable besides those with digits.
TOKENS_PER_FIELD = 5

FIELD = "<*>"


def masked_line(spaced: Column) -> Column:
    """A single-spaced line with each token that holds a digit as a variable field.

    Lines that are mostly such tokens, as in tables of numbers, stay as they are.
    """
    field = F.lit(r"(?<!\S)[^\s\d]*+\d\S*")
    few = 2 * F.regexp_count(spaced, field) <= token_count(spaced)
    return F.when(spaced.rlike(r"\d") & few, F.regexp_replace(spaced, field, F.lit(FIELD))).otherwise(spaced)


def token_count(line: Column) -> Column:
    """Tokens of a single-spaced line."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def documents_needed(tokens: Column, min_documents: int) -> Column:
    """How many documents must share a template of so many tokens."""
    few = min(LONG_DOCUMENTS, min_documents)
    return F.when(tokens < SHORT, SHORT_FACTOR * min_documents).when(tokens > LONG, few).otherwise(min_documents)


def _lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(doc_id, line_no, masked, tokens, needed, leaf)`` for each line that is not blank."""
    exploded = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # Blank lines go before the steps below: a filter after them would be pushed down and repeat them all.
    written = exploded.filter(F.col("line").rlike(r"\S"))
    # Each step is a projection of its own, so that no expression is computed more than once.
    spaced = written.select("doc_id", "line_no", F.trim(F.regexp_replace("line", r"\s\s+|[^\S ]", " ")).alias("spaced"))
    counted = spaced.withColumn("tokens", token_count(F.col("spaced")))
    masked = F.when(F.col("tokens") < SHORT, F.col("spaced")).otherwise(masked_line(F.col("spaced")))
    lines = counted.select("doc_id", "line_no", "tokens", masked.alias("masked"))
    # Lines in which no token may vary are in no leaf. It is 0, as a filter on NULL would be pushed down too.
    lead = F.substring_index("masked", " ", DEPTH)
    leaf = F.when(F.col("tokens") >= TOKENS_PER_FIELD, F.xxhash64("tokens", lead)).otherwise(F.lit(0))
    return lines.select("*", documents_needed(F.col("tokens"), min_documents).alias("needed"), leaf.alias("leaf"))


def _generalised(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(own, template)`` for lines that agree with others of their leaf but for a few positions."""
    # The leading tokens are the same in all lines of a leaf.
    rest = F.slice(F.split("masked", " "), DEPTH + 1, F.col("tokens"))
    tokens = (
        lines.join(leaves, "leaf", "left_semi")
        .groupBy("leaf", "masked", "tokens", "needed")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("own", F.md5("masked"))
        .select("leaf", "own", "tokens", "needed", "rows", F.posexplode(rest).alias("place", "token"))
    )
    tokens = materialize(tokens, "template-tokens")
    held = tokens.groupBy("leaf", "place", "token").agg(F.sum("rows").alias("seen"), F.first("needed").alias("needed"))
    shared = held.filter(F.col("seen") >= F.col("needed")).drop("needed")
    marked = tokens.join(shared, ["leaf", "place", "token"], "left")
    path = F.array_sort(F.collect_list(F.struct("place", "token", F.coalesce("seen", F.lit(0)).alias("seen"))))
    whole = marked.groupBy("leaf", "own", "tokens", "needed").agg(path.alias("path"))
    # As many lines hold the rarest of the tokens that must be fixed.
    must = F.col("tokens") - F.floor(F.col("tokens") / TOKENS_PER_FIELD) - DEPTH
    least = F.element_at(F.sort_array("path.seen", asc=False), must.cast("int"))
    fields = F.transform("path", lambda t: F.when(t.seen < F.col("least"), F.lit(FIELD)).otherwise(t.token))
    return (
        whole.withColumn("least", least)
        .filter(F.col("least") >= F.col("needed"))
        .select("own", F.md5(F.concat_ws(" ", F.col("leaf").cast("string"), fields)).alias("template"))
    )


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, line_no)`` of each line to drop: all of a recurring template but those of its first document."""
    lines = _lines(docs, min_documents)
    stored = materialize(lines.select("doc_id", "line_no", "needed", "leaf", F.md5("masked").alias("own")), "template-lines")
    # Copies of a line within one document count once; rows are combined before they move.
    leaves = (
        stored.filter(F.col("leaf") != 0)
        .groupBy("leaf", "own", "needed")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("leaf", "needed")
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("spellings"))
        .filter((F.col("rows") >= F.col("needed")) & (F.col("spellings") > 1))
        .select("leaf")
    )
    # Once stored, their size is known: few leaves are broadcast, and other lines are not moved.
    leaves = materialize(leaves, "template-leaves")
    general = materialize(_generalised(lines, leaves), "template-general")
    placed = stored.join(general, "own", "left").select(
        "doc_id", "line_no", "needed", F.coalesce("template", "own").alias("template")
    )
    placed = materialize(placed, "template-places")
    recurring = (
        placed.groupBy("template", "doc_id")
        .agg(F.first("needed").alias("needed"))
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_id"), F.first("needed").alias("needed"))
        .filter(F.col("documents") >= F.col("needed"))
    )
    recurring = materialize(recurring, "template-recurring")
    return placed.join(recurring, "template").filter(F.col("doc_id") != F.col("first_id")).select("doc_id", "line_no")


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The documents without the lines that other documents share, and ``lines_dropped``.

    All columns are kept. The document with the smallest id keeps its lines, so no
    content leaves the corpus altogether. NULL texts stay NULL; a text that loses all its lines
    becomes empty. Rows without an id keep their text. Rows that repeat an id count as one
    document, and a line is dropped from all of them.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter(F.col("doc_id").isNotNull())
    found = recurring_lines(keyed, min_documents).groupBy("doc_id").agg(F.collect_set("line_no").alias("__drop"))
    joined = docs.join(found.withColumnRenamed("doc_id", "__dropped_id"), docs[id_col] == F.col("__dropped_id"), "left")

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__drop"))
        return F.transform(left, lambda n: lines[n])

    # The one-element array binds the split text once for all its lines.
    kept = F.array_join(F.transform(F.array(F.split(F.col(text_col), "\n")), rest)[0], "\n")
    text = F.when(F.col("__drop").isNull(), F.col(text_col)).otherwise(kept)
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.array_size("__drop"), F.lit(0)).cast("long").alias("lines_dropped"),
    )
