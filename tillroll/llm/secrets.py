"""Scan documents for credentials with a trigram inverted index.

Each rule is a regular expression. Its mandatory trigrams form a Boolean query, the
postings of those trigrams are intersected per document, and only candidates are
verified with the expression itself. A rule without mandatory trigrams reads every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches, and how long its ``group`` must be at least.

    Spans of base rules are counted and digested in reports; the others are only listed.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    base: bool = True


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Bounded, as Java matches a repeated group by recursion: a long text would overflow the stack.
    Rule("private_key", r"-----BEGIN (?:[A-Z]{1,20} ){0,4}PRIVATE KEY-----", base=False),
    Rule("repo_token", r"gh[pousr]_[A-Za-z0-9]{36,}", base=False),
)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index ``(trigram, doc_id)`` of the given trigrams, case folded."""
    grams = F.array(*map(F.lit, trigrams)) if trigrams else F.array().cast("array<string>")
    # The one-element array binds the lower-cased text once for all trigrams.
    present = F.transform(
        F.array(F.lower("text")), lambda low: F.filter(grams, lambda gram: F.contains(low, gram))
    )[0]
    return docs.select(F.explode(present).alias("trigram"), "doc_id")


def _holds(found: Column, clauses) -> Column:
    def all_of(grams) -> Column:
        return reduce(Column.__and__, [F.array_contains(found, g) for g in sorted(grams)])

    return reduce(Column.__and__, [reduce(Column.__or__, [all_of(a) for a in sorted(c, key=sorted)]) for c in clauses])


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, rules)``: the indexed rules whose trigram query each document fulfils."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    wanted = sorted({g for q in queries.values() for clause in q for alternative in clause for g in alternative})
    found = postings(docs, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("grams"))
    fulfilled = [F.when(_holds(F.col("grams"), q), F.lit(kind)) for kind, q in queries.items() if q]
    kinds = F.array_compact(F.array(*fulfilled)) if fulfilled else F.array().cast("array<string>")
    return found.select("doc_id", kinds.alias("rules")).filter(F.size("rules") > 0)


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as an array of ``(start, order, end, kind)``, in code points.

    The pieces between the matches and the matches themselves alternate, so running
    sums of their lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    span = "struct<start:int,order:int,end:int,kind:string>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        one = F.array(
            F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        )
        keep = F.coalesce(F.length(piece["value"]) >= rule.min_chars, F.lit(False))
        return F.struct(
            end.alias("at"),
            F.when(keep, F.concat(state["spans"], one.cast(f"array<{span}>"))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``(doc_id, spans)``, the spans by start, then rule order.

    Matches are leftmost and do not overlap within a rule. NULL texts count as empty and
    have no spans. Rows without an id are scanned in full, and repeated ids share their
    candidates, so neither loses a match. Texts of any length are searched whole, other columns are
    ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = texts.join(candidates(texts, rules), "doc_id", "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        maybe = F.col("text").rlike(rule.pattern)
        if trigram_query(rule.pattern):
            maybe = (F.col("doc_id").isNull() | F.coalesce(F.array_contains("rules", rule.kind), F.lit(False))) & maybe
        found.append(F.when(maybe, match_spans(F.col("text"), rule, order)).otherwise(none))
    return joined.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: the number of spans of each base rule, a digest of the base spans
    and the full list of spans as ``kind:start:end``, comma-joined."""
    found = find_secrets(docs, rules)

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    base = [r.kind for r in rules if r.base]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
