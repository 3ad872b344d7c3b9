"""Product preparation and the product value rules.

``prepare_products_frame`` steps, in order:

1. Keep the first row per ``product_id`` in file order.
2. Fill every missing cell: 0 in numeric columns, ``'0'`` in text ones.
3. Replace infinite numbers with 0.
4. Truncate ``stock_level`` toward zero.
5. Keep ``0 <= stock_level <= p``, p the exact 0.99 quantile over step 4.
6. Reduce ``supplier_tier`` to Basic, Preferred, Premium or Standard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_infinite, truncate_toward_zero
from tillroll.functions.text import title_case_runs, trim_space
from tillroll.operators.categories import map_categories
from tillroll.operators.dedup import dedup_keep_first
from tillroll.operators.filters import quantile_cap
from tillroll.operators.repairs import fill_constant, replace_infinite
from tillroll.sources.feeds import ORDER, PRODUCTS, read_feed
from tillroll.staging import materialize, staging_scope

# Normalised spelling (trimmed, lower case) -> supplier tier label.
SUPPLIER_TIERS = {"basic": "Basic", "preferred": "Preferred", "premium": "Premium"}
DEFAULT_TIER = "Standard"
# Tier labels kept by the value rules; "Unknown" is renamed to the default.
KNOWN_TIERS = ("Basic", "Preferred", "Premium", "Standard")
STOCK_QUANTILE = 0.99

COLUMNS = ["product_id", "product_name", "category", "unit_price", "stock_level", "supplier_tier"]


AUDIT_STEPS = [
    "read",
    "duplicates_dropped",
    "stock_filled",
    "infinite_repaired",
    "stock_dropped",
    "tiers_standard",
    "written",
]


@dataclass
class ProductPreparation:
    """One product preparation run: the staged rows (first per product, cells
    filled, infinities repaired, stock truncated; stored once) and the stock cap."""

    raw_rows: DataFrame
    staged: DataFrame
    stock_cap: float | None

    def _kept(self) -> Column:
        if self.stock_cap is None:
            return F.lit(False)
        return F.col("stock_level").between(F.lit(0.0), F.lit(self.stock_cap))

    def prepared(self, keep_order: bool = False) -> DataFrame:
        tiered = map_categories(self.staged.where(self._kept()), "supplier_tier", SUPPLIER_TIERS, DEFAULT_TIER)
        out = tiered.select(
            "product_id",
            "product_name",
            "category",
            F.col("unit_price").cast("double").alias("unit_price"),
            F.col("stock_level").cast("bigint").alias("stock_level"),
            F.col("supplier_tier"),
            ORDER,
        )
        return out if keep_order else out.drop(ORDER)

    @property
    def audit(self) -> DataFrame:
        """Rows read, dropped, filled, repaired and written at each step."""
        kept = self._kept()
        tiered = map_categories(self.staged, "supplier_tier", SUPPLIER_TIERS, DEFAULT_TIER)
        counts = tiered.agg(
            F.count("*").cast("bigint").alias("_first"),
            F.count_if(F.col("_stock_missing")).cast("bigint").alias("stock_filled"),
            F.count_if(F.col("_infinite")).cast("bigint").alias("infinite_repaired"),
            F.count_if(~kept).cast("bigint").alias("stock_dropped"),
            F.count_if(kept & (F.col("supplier_tier") == DEFAULT_TIER)).cast("bigint").alias("tiers_standard"),
            F.count_if(kept).cast("bigint").alias("written"),
        )
        read = F.lit(self.raw_rows.count()).cast("bigint")
        wide = counts.withColumn("read", read).withColumn("duplicates_dropped", F.col("read") - F.col("_first"))
        stack = ", ".join(f"'{k}', `{k}`" for k in AUDIT_STEPS)
        return wide.selectExpr(f"stack({len(AUDIT_STEPS)}, {stack}) as (step, rows_affected)")


def run_product_preparation(raw: DataFrame) -> ProductPreparation:
    """Steps 1 to 5 on a raw feed read with snake_case names and ``_ord``."""
    first = dedup_keep_first(raw, "product_id", ORDER)
    flagged = first.withColumn("_stock_missing", F.col("stock_level").isNull()).withColumn(
        "_infinite", is_infinite(F.col("unit_price")) | is_infinite(F.col("stock_level"))
    )
    data_cols = [c for c in first.columns if c != ORDER]
    filled = fill_constant(flagged, 0, data_cols)
    repaired = replace_infinite(filled, 0.0)
    whole = repaired.withColumn("stock_level", truncate_toward_zero(F.col("stock_level").cast("double")))
    staged = materialize(whole)
    _, cap = quantile_cap(staged, "stock_level", STOCK_QUANTILE, 0.0)
    return ProductPreparation(raw_rows=raw, staged=staged, stock_cap=cap)


def prepare_products_frame(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Prepared products from a raw feed read with snake_case names and ``_ord``."""
    return run_product_preparation(raw).prepared(keep_order)


def prepare_products(spark: SparkSession, input_path: str, output_path: str | None = None) -> DataFrame:
    """Read the raw product feed, prepare it and, if given, overwrite ``output_path``."""
    raw = read_feed(spark, input_path, PRODUCTS, snake_case=True)
    if output_path is None:
        return prepare_products_frame(raw)
    with staging_scope(spark):
        prepare_products_frame(raw).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def clean_product_values(products: DataFrame) -> DataFrame:
    """Product value rules on a snake_case product table (missing already NULL).

    Drops rows whose stock is missing, negative or infinite and truncates stock toward
    zero. ``supplier_tier`` is trimmed and title-cased per letter run
    (``UnknownTier`` gives ``Unknowntier``); ``Unknown`` becomes Standard and
    anything outside the four known tiers, missing included, becomes Standard.
    Steps whose column is absent are skipped.
    """
    df = products
    if "stock_level" in df.columns:
        s = F.col("stock_level").cast("double")
        df = df.where(s.isNotNull() & (s >= 0) & (s < float("inf"))).withColumn(
            "stock_level", truncate_toward_zero(s).cast("bigint")
        )
    if "supplier_tier" in df.columns:
        titled = title_case_runs(trim_space(F.col("supplier_tier")))
        renamed = F.when(titled == "Unknown", F.lit(DEFAULT_TIER)).otherwise(titled)
        df = df.withColumn(
            "supplier_tier",
            F.when(renamed.isin(*KNOWN_TIERS), renamed).otherwise(F.lit(DEFAULT_TIER)),
        )
    return df
