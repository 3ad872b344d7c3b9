"""Customer preparation: one clean row per customer.

Steps, in order (each threshold depends on the rows that survive before it):

1. Keep the first row per ``customer_id`` in file order.
2. ``region``: trim Unicode white space, capitalise every run of letters.
3. Fill every missing cell: 0 for ``loyalty_points``, ``'0'`` for text.
4. Keep ``0 <= loyalty_points <= p``, p the exact 0.99 quantile over step 3.
5. Truncate ``loyalty_points`` to a whole number.
6. Map ``engagement_style`` to Mobile, Desktop, InStore or Unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.missing import is_missing_text
from tillroll.functions.numbers import truncate_toward_zero
from tillroll.functions.text import title_case_runs, trim_space
from tillroll.operators.categories import map_categories
from tillroll.operators.dedup import dedup_keep_first
from tillroll.operators.filters import quantile_cap
from tillroll.operators.repairs import fill_constant
from tillroll.sources.feeds import CUSTOMERS, ORDER, read_feed
from tillroll.staging import materialize, staging_scope

# Normalised spelling (trimmed, lower case) -> engagement style label.
ENGAGEMENT_STYLES = {
    "mobile": "Mobile",
    "tablet": "Mobile",
    "desktop": "Desktop",
    "instore": "InStore",
    "kiosk": "InStore",
}
UNKNOWN_STYLE = "Unknown"
POINTS_QUANTILE = 0.99

COLUMNS = ["customer_id", "name", "region", "join_date", "loyalty_points", "engagement_style"]


AUDIT_STEPS = ["read", "duplicates_dropped", "points_filled", "points_dropped", "styles_unknown", "written"]


@dataclass
class CustomerPreparation:
    """One customer preparation run: the staged rows (first per customer,
    regions title-cased, cells filled; stored once) and the points cap."""

    raw_rows: DataFrame
    staged: DataFrame
    points_cap: float | None

    def _kept(self) -> Column:
        if self.points_cap is None:
            return F.lit(False)
        return F.col("loyalty_points").between(F.lit(0.0), F.lit(self.points_cap))

    def prepared(self, keep_order: bool = False) -> DataFrame:
        styled = map_categories(self.staged.where(self._kept()), "engagement_style", ENGAGEMENT_STYLES, UNKNOWN_STYLE)
        out = styled.select(
            F.col("customer_id"),
            F.col("name"),
            F.col("region"),
            F.col("join_date"),
            truncate_toward_zero(F.col("loyalty_points")).cast("bigint").alias("loyalty_points"),
            F.col("engagement_style"),
            F.col(ORDER),
        )
        return out if keep_order else out.drop(ORDER)

    @property
    def audit(self) -> DataFrame:
        """Rows read, dropped, filled and written at each step, from one aggregate
        over the staged rows plus the raw row count."""
        kept = self._kept()
        unknown = map_categories(self.staged, "engagement_style", ENGAGEMENT_STYLES, UNKNOWN_STYLE)
        counts = unknown.agg(
            F.count("*").cast("bigint").alias("_first"),
            F.count_if(F.col("_points_missing")).cast("bigint").alias("points_filled"),
            F.count_if(~kept).cast("bigint").alias("points_dropped"),
            F.count_if(kept & (F.col("engagement_style") == UNKNOWN_STYLE)).cast("bigint").alias("styles_unknown"),
            F.count_if(kept).cast("bigint").alias("written"),
        )
        read = F.lit(self.raw_rows.count()).cast("bigint")
        wide = counts.withColumn("read", read).withColumn("duplicates_dropped", F.col("read") - F.col("_first"))
        stack = ", ".join(f"'{k}', `{k}`" for k in AUDIT_STEPS)
        return wide.selectExpr(f"stack({len(AUDIT_STEPS)}, {stack}) as (step, rows_affected)")


def run_customer_preparation(raw: DataFrame) -> CustomerPreparation:
    """Steps 1 to 4 on a raw feed read with snake_case names and ``_ord``."""
    first = dedup_keep_first(raw, "customer_id", ORDER)
    titled = first.withColumn("region", title_case_runs(trim_space(F.col("region"))))
    # Trimming and casing can turn a region into one of the spellings of "missing".
    titled = titled.withColumn("region", F.when(~is_missing_text(F.col("region")), F.col("region")))
    flagged = titled.withColumn("_points_missing", F.col("loyalty_points").isNull())
    filled = fill_constant(flagged, 0, [c for c in titled.columns if c != ORDER])
    filled = filled.withColumn("loyalty_points", F.col("loyalty_points").cast("double"))
    staged = materialize(filled)
    _, cap = quantile_cap(staged, "loyalty_points", POINTS_QUANTILE, 0.0)
    return CustomerPreparation(raw_rows=raw, staged=staged, points_cap=cap)


def prepare_customers_frame(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Prepared customers from a raw feed read with snake_case names and ``_ord``."""
    return run_customer_preparation(raw).prepared(keep_order)


def prepare_customers(spark: SparkSession, input_path: str, output_path: str | None = None) -> DataFrame:
    """Read the raw customer feed, prepare it and, if given, overwrite ``output_path``.

    Returns the prepared rows (read back from ``output_path`` when written).
    """
    raw = read_feed(spark, input_path, CUSTOMERS, snake_case=True)
    if output_path is None:
        return prepare_customers_frame(raw)
    with staging_scope(spark):
        prepare_customers_frame(raw).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
