"""Sales preparation, with its quarantine of rejected rows and its step audit.

Rules, in order (a row leaves at the first rule it fails):

1. Rows with any missing field go (``missing_field``); of identical rows only
   the first in file order stays (``duplicate_row``).
2. ``sale_date``: ISO ``yyyy-MM-dd`` (optionally with a time), else
   ``M/d/yyyy``; unreadable or impossible dates become 2025-05-04.
3. Keep ``0 <= discount_percent <= 100`` (``discount_out_of_range``).
4. ``sale_amount`` text that is a plain decimal number gives a number; a zero
   amount sets the discount to 100.
5. The amount loses its sign.
6. Keep ``0 <= sale_amount <= p``, p the exact 0.99 quantile of the amounts of
   the rows reaching this step; rows without an amount go too
   (``bad_or_outlying_amount``).
7. ``payment_method`` without spaces, lower-cased, maps to Credit Card, PayPal
   or GiftCard; other rows go (``unknown_payment_method``).
8. ``campaign_id`` becomes a whole number.

One aggregate over the nine stored columns does the duplicate removal and
keeps, per distinct row, its copy count, the file position of its first
copy and whether its transaction has other rows. Every later rule runs on that aggregate, which
is materialised once; the quantile passes, the prepared rows, the quarantine
and the audit counts are all read from it, not from the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import DEFAULT_FALLBACK_FORMATS, parse_date
from tillroll.functions.missing import is_missing
from tillroll.functions.numbers import plain_decimal
from tillroll.functions.text import lookup
from tillroll.operators.categories import without_spaces_lower
from tillroll.operators.dedup import deal_by_key
from tillroll.operators.filters import quantile_cap
from tillroll.operators.joins import hot_keys
from tillroll.sources.feeds import ORDER, SALES, SCHEMAS, read_feed
from tillroll.staging import materialize, staging_scope

# Payment spelling with spaces removed, lower case -> standard label.
PAYMENT_METHODS = {"creditcard": "Credit Card", "paypal": "PayPal", "giftcard": "GiftCard"}
FALLBACK_DATE = "2025-05-04"
COPY_BLOCK = 10_000
# Raw rows that one task compares with each other, which bounds its memory.
ROWS_PER_TASK = 300_000
AMOUNT_QUANTILE = 0.99
DISCOUNT_RANGE = (0.0, 100.0)

# True for a row whose transaction may have other rows that differ from it.
RESENT = "_resent"

RAW_COLUMNS = [f.name for f in SCHEMAS[SALES].fields]
SNAKE_COLUMNS = [
    "transaction_id",
    "sale_date",
    "customer_id",
    "product_id",
    "store_id",
    "campaign_id",
    "sale_amount",
    "discount_percent",
    "payment_method",
]
COLUMNS = SNAKE_COLUMNS

MISSING_FIELD = "missing_field"
DUPLICATE_ROW = "duplicate_row"
DISCOUNT_OUT_OF_RANGE = "discount_out_of_range"
BAD_AMOUNT = "bad_or_outlying_amount"
UNKNOWN_PAYMENT = "unknown_payment_method"

AUDIT_STEPS = [
    "read",
    "missing_dropped",
    "duplicates_dropped",
    "dates_defaulted",
    "discount_dropped",
    "zero_amount_repaired",
    "amount_dropped",
    "payment_dropped",
    "written",
]


def payment_label(c: Column) -> Column:
    """Standard payment label, or NULL for a method that is not accepted."""
    return lookup(without_spaces_lower(c), PAYMENT_METHODS)


def sale_date(c: Column) -> Column:
    """Parsed sale date, or the fallback date when the text cannot be read."""
    return F.coalesce(parse_date(c, DEFAULT_FALLBACK_FORMATS), F.to_date(F.lit(FALLBACK_DATE)))


def row_rules(stored: DataFrame) -> DataFrame:
    """Rules 1 to 5 and 7 to 8 for each distinct stored row, as flag columns.

    Input: the nine stored columns in snake_case plus ``_copies``, ``_ord`` and ``_resent``.
    """
    schema = stored.schema
    missing = F.lit(False)
    for c in SNAKE_COLUMNS:
        missing = missing | is_missing(F.col(c), schema[c].dataType)
    amount = plain_decimal(F.col("sale_amount"))
    discount_ok = F.col("discount_percent").between(F.lit(DISCOUNT_RANGE[0]), F.lit(DISCOUNT_RANGE[1]))
    zero = amount == F.lit(0.0)
    return stored.select(
        *SNAKE_COLUMNS,
        "_copies",
        ORDER,
        RESENT,
        missing.alias("_missing"),
        parse_date(F.col("sale_date"), DEFAULT_FALLBACK_FORMATS).isNull().alias("_date_defaulted"),
        sale_date(F.col("sale_date")).alias("_sale_date"),
        discount_ok.alias("_discount_ok"),
        F.coalesce(zero, F.lit(False)).alias("_zero_amount"),
        F.when(zero, F.lit(100.0)).otherwise(F.col("discount_percent")).alias("_discount"),
        F.abs(amount).alias("_amount"),
        payment_label(F.col("payment_method")).alias("_payment"),
    )


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with ``_copies``, the ``_ord`` of its first copy and ``_resent``.

    Copies share their transaction_id. Rows are dealt out by it before they are compared, to more tasks
    the more rows there are, so that the memory of a task stays the same. The rows of a transaction are
    then together, and those that are alone are told apart here, where it costs no shuffle. Rows of frequent ids are combined before they
    move, so a row repeated a million times moves once per task.
    """
    key = F.col("transaction_id")
    frequent = key.isNull() | key.isin([k for (k,) in hot_keys(raw, ["transaction_id"])])

    def combined(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SNAKE_COLUMNS).agg(F.count("*").cast("bigint").alias("_copies"), F.min(ORDER).alias(ORDER))

    rest = combined(deal_by_key(raw, "transaction_id", ROWS_PER_TASK).where(~frequent))
    rest = rest.withColumn(RESENT, F.count("*").over(Window.partitionBy("transaction_id")) > 1)
    return rest.unionByName(combined(raw.where(frequent)).withColumn(RESENT, F.lit(True)))


@dataclass
class SalesPreparation:
    """Everything one preparation run produces."""

    staged: DataFrame  # one row per distinct stored row, with rule flags and reason
    amount_cap: float | None

    @property
    def prepared(self) -> DataFrame:
        """Prepared sales with ``_ord`` (file position of the row's first copy)."""
        return self.marked.drop(RESENT)

    @property
    def marked(self) -> DataFrame:
        """Prepared sales with ``_ord`` and ``_resent``, from which the sale fact is built without moving every row."""
        s = self.staged.where(F.col("_reason").isNull())
        return s.select(
            F.col("transaction_id"),
            F.col("_sale_date").alias("sale_date"),
            F.col("customer_id"),
            F.col("product_id"),
            F.col("store_id"),
            F.col("campaign_id").cast("bigint").alias("campaign_id"),
            F.col("_amount").alias("sale_amount"),
            F.col("_discount").alias("discount_percent"),
            F.col("_payment").alias("payment_method"),
            F.col(ORDER),
            F.col(RESENT),
        )

    @property
    def quarantine(self) -> DataFrame:
        """Every rejected raw row, values as stored, with the first rule it failed.

        A distinct row stands for ``_copies`` identical raw rows: all copies of a
        row with a missing field are rejected; otherwise the first copy follows
        the later rules and the others are duplicates.
        """
        s = self.staged
        first_reason = F.when(~F.col("_missing"), F.col("_reason"))
        missing_n = F.when(F.col("_missing"), F.col("_copies")).otherwise(F.lit(0))
        dup_n = F.when(~F.col("_missing"), F.col("_copies") - 1).otherwise(F.lit(0))
        first_n = F.when(first_reason.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        reasons = F.array(
            *[
                F.struct(reason.alias("reason"), n.cast("bigint").alias("n"))
                for reason, n in ((F.lit(MISSING_FIELD), missing_n), (F.lit(DUPLICATE_ROW), dup_n), (first_reason, first_n))
            ]
        )
        rejected = s.where(F.col("_missing") | (F.col("_copies") > 1) | F.col("_reason").isNotNull())
        counted = rejected.select(*SNAKE_COLUMNS, F.explode(reasons).alias("_r")).where("_r.n > 0")
        # Copies are written out in blocks, so that no row holds an array of them all.
        blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_r.n") - 1, F.lit(COPY_BLOCK).cast("bigint"))))
        size = F.least(F.lit(COPY_BLOCK), F.col("_r.n") - F.col("_from")).cast("int")
        out = blocks.select(*SNAKE_COLUMNS, F.explode(F.array_repeat("_r.reason", size)).alias("reason"))
        return out.select(*[F.col(s2).alias(r) for s2, r in zip(SNAKE_COLUMNS, RAW_COLUMNS)], "reason")

    @property
    def audit(self) -> DataFrame:
        """Rows read, removed, repaired and written at each step, from one aggregate."""
        s = self.staged
        first = ~F.col("_missing")
        reached_2 = first
        reached_4 = first & F.col("_discount_ok")

        def n(cond: Column, weight: Column | None = None) -> Column:
            w = F.lit(1) if weight is None else weight
            return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("bigint")

        counts = s.agg(
            F.sum("_copies").cast("bigint").alias("read"),
            n(F.col("_missing"), F.col("_copies")).alias("missing_dropped"),
            n(first, F.col("_copies") - 1).alias("duplicates_dropped"),
            n(reached_2 & F.col("_date_defaulted")).alias("dates_defaulted"),
            n(F.col("_reason") == DISCOUNT_OUT_OF_RANGE).alias("discount_dropped"),
            n(reached_4 & F.col("_zero_amount")).alias("zero_amount_repaired"),
            n(F.col("_reason") == BAD_AMOUNT).alias("amount_dropped"),
            n(F.col("_reason") == UNKNOWN_PAYMENT).alias("payment_dropped"),
            n(first & F.col("_reason").isNull()).alias("written"),
        )
        stack = ", ".join(f"'{k}', `{k}`" for k in AUDIT_STEPS)
        return counts.selectExpr(f"stack({len(AUDIT_STEPS)}, {stack}) as (step, rows_affected)")


def run_sales_preparation(raw: DataFrame) -> SalesPreparation:
    """Apply the rules to a raw sales feed read with snake_case names, stored
    values (missing tokens not yet nulled) and ``_ord``."""
    flagged = materialize(row_rules(distinct_rows(raw)))
    reaches_6 = ~F.col("_missing") & F.col("_discount_ok")
    candidates = flagged.where(reaches_6 & F.col("_amount").isNotNull())
    _, cap = quantile_cap(candidates, "_amount", AMOUNT_QUANTILE, 0.0)
    if cap is None:
        amount_ok = F.lit(False)
    else:
        amount_ok = F.col("_amount").isNotNull() & F.col("_amount").between(F.lit(0.0), F.lit(cap))
    reason = (
        F.when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(~F.col("_discount_ok"), F.lit(DISCOUNT_OUT_OF_RANGE))
        .when(~amount_ok, F.lit(BAD_AMOUNT))
        .when(F.col("_payment").isNull(), F.lit(UNKNOWN_PAYMENT))
    )
    staged = flagged.withColumn("_reason", reason)
    return SalesPreparation(staged=staged, amount_cap=cap)


def read_raw_sales(spark: SparkSession, input_path: str) -> DataFrame:
    """Raw sales with snake_case names, stored values and ``_ord``."""
    return read_feed(spark, input_path, SALES, snake_case=True, null_missing=False)


def prepare_sales(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Prepare the raw sales feed; overwrite ``output_path`` (and the quarantine).

    Fails with ValueError, writing nothing, when no row survives. The written
    table keeps ``_ord`` so later loads can tell which copy of a transaction
    came first; the returned rows have exactly the prepared columns.
    """
    if output_path is None:
        return run_sales_preparation(read_raw_sales(spark, input_path)).prepared.drop(ORDER)
    with staging_scope(spark):
        run = run_sales_preparation(read_raw_sales(spark, input_path))
        prepared = run.prepared
        if prepared.isEmpty():
            raise ValueError("sales preparation left no rows; nothing written")
        prepared.write.mode("overwrite").parquet(output_path)
        if quarantine_path is not None:
            run.quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(output_path).drop(ORDER)
