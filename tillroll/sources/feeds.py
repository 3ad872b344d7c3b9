"""Raw retail feeds and lookup dimensions.

Each feed is read with its declared schema. A hidden order column ``_ord``
records file order, which decides which copy of a repeated key is "first": the
rank of the file's name among the table's files, shifted left by 40 bits, plus
the row's position in its file (the scan's ``_metadata.row_index``, stable
under any split of the files). A single BIGINT keeps keep-first windows and
``min(_ord)`` aggregates on Spark's hash-based, code-generated paths.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.missing import nulls_for_missing
from tillroll.operators.columns import snake_case_columns

ORDER = "_ord"

CUSTOMERS = "customers_data"
PRODUCTS = "products_data"
SALES = "sales_data"
RETURNS = "returns_data"
SLIPS = "slips_data"
STORES = "stores_data"
CAMPAIGNS = "campaigns_data"

SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: T.StructType(
        [
            T.StructField("CustomerID", T.LongType()),
            T.StructField("Name", T.StringType()),
            T.StructField("Region", T.StringType()),
            T.StructField("JoinDate", T.StringType()),
            T.StructField("LoyaltyPoints", T.DoubleType()),
            T.StructField("EngagementStyle", T.StringType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("ProductID", T.LongType()),
            T.StructField("ProductName", T.StringType()),
            T.StructField("Category", T.StringType()),
            T.StructField("UnitPrice", T.DoubleType()),
            T.StructField("StockLevel", T.DoubleType()),
            T.StructField("SupplierTier", T.StringType()),
        ]
    ),
    SALES: T.StructType(
        [
            T.StructField("TransactionID", T.LongType()),
            T.StructField("SaleDate", T.StringType()),
            T.StructField("CustomerID", T.LongType()),
            T.StructField("ProductID", T.LongType()),
            T.StructField("StoreID", T.LongType()),
            T.StructField("CampaignID", T.DoubleType()),
            T.StructField("SaleAmount", T.StringType()),
            T.StructField("DiscountPercent", T.DoubleType()),
            T.StructField("PaymentMethod", T.StringType()),
        ]
    ),
    RETURNS: T.StructType(
        [
            T.StructField("ReturnID", T.LongType()),
            T.StructField("TransactionID", T.LongType()),
            T.StructField("ReturnDate", T.StringType()),
            T.StructField("RefundAmount", T.DoubleType()),
            T.StructField("Reason", T.StringType()),
        ]
    ),
    SLIPS: T.StructType(
        [
            T.StructField("SlipID", T.LongType()),
            T.StructField("SaleDate", T.StringType()),
            T.StructField("StoreID", T.LongType()),
            T.StructField("ProductID", T.LongType()),
            T.StructField("Quantity", T.LongType()),
            T.StructField("SaleAmount", T.DoubleType()),
        ]
    ),
    STORES: T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("store_name", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    CAMPAIGNS: T.StructType(
        [
            T.StructField("campaign_id", T.LongType()),
            T.StructField("campaign_name", T.StringType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
        ]
    ),
}

# Primary key of each raw table.
KEYS: dict[str, str] = {
    CUSTOMERS: "CustomerID",
    PRODUCTS: "ProductID",
    SALES: "TransactionID",
    RETURNS: "ReturnID",
    SLIPS: "SlipID",
    STORES: "store_id",
    CAMPAIGNS: "campaign_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table named ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def feed_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the table ``name`` lies under ``data_dir``: in ``name.csv`` if that exists, else in ``name.parquet``."""
    path = os.path.join(data_dir, f"{name}.csv")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
    return path if exists else table_path(data_dir, name)


ROW_BITS = 40
# Beyond this many files the name-to-rank lookup is a broadcast join rather
# than a literal map in the plan.
LITERAL_RANK_FILES = 1000


def _file_location(uri: str) -> str:
    """The path of a file without scheme, host and escapes."""
    return unquote(urlparse(uri).path)


def files_in_order(df: DataFrame) -> list[str]:
    """The files of a scan, by name, those of one name by their full path."""

    def rank(uri: str) -> tuple[str, str]:
        path = _file_location(uri)
        return os.path.basename(path), path

    return sorted(df.inputFiles(), key=rank)


def with_file_order(df: DataFrame, row: Column | None = None) -> DataFrame:
    """``df`` (a file scan) with ``_ord`` = file rank << 40 | row position.

    Files rank by name, those of one name by their full path. ``row`` is the position
    in the file, by default that of a Parquet scan.
    """
    files = [_file_location(uri) for uri in files_in_order(df)]
    names = [os.path.basename(path) for path in files]
    tag = F.col("_metadata.file_name")
    if len(set(names)) < len(names):
        names = files
        tag = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[a-z0-9+]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    cols = [F.col(f"`{c}`") for c in df.columns]
    row = F.col("_metadata.row_index") if row is None else row
    if len(names) <= 1:
        return df.select(*cols, row.cast("bigint").alias(ORDER))
    if len(names) <= LITERAL_RANK_FILES:
        pairs = []
        for i, n in enumerate(names):
            pairs += [F.lit(n), F.lit(i)]
        rank = F.element_at(F.create_map(*pairs), tag)
        return df.select(*cols, (F.shiftleft(rank.cast("bigint"), ROW_BITS) + row).alias(ORDER))
    ranks = df.sparkSession.createDataFrame(list(enumerate(names)), "_rank bigint, _file string")
    tagged = df.select(*cols, tag.alias("_file"), row.alias("_row"))
    joined = tagged.join(F.broadcast(ranks), "_file")
    return joined.select(*cols, (F.shiftleft(F.col("_rank"), ROW_BITS) + F.col("_row")).alias(ORDER))


def order_column() -> "F.Column":
    """Row position of a single-file scan (use ``with_file_order`` for tables)."""
    return F.col("_metadata.row_index").cast("bigint").alias(ORDER)


def read_parquet_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, with_order: bool = False
) -> DataFrame:
    """Read a Parquet table, optionally with its declared schema and ``_ord``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if with_order:
        df = with_file_order(df)
    return df


def feed_format(path: str) -> str:
    """``csv`` for paths ending in .csv, else ``parquet``."""
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def read_feed(
    spark: SparkSession,
    path: str,
    name: str,
    *,
    snake_case: bool = False,
    null_missing: bool = True,
    with_order: bool = True,
    fmt: str | None = None,
) -> DataFrame:
    """Read one raw feed (Parquet, or headed CSV) with its declared schema.

    ``null_missing`` turns missing tokens into NULL, ``snake_case`` renames the
    columns (``CustomerID`` to ``customer_id``) and ``with_order`` appends ``_ord``.
    """
    if (fmt or feed_format(path)) == "csv":
        from tillroll.sources.csv import csv_scan

        df = csv_scan(spark, path, SCHEMAS[name], null_missing=False, with_order=with_order)
    else:
        df = read_parquet_table(spark, path, SCHEMAS[name], with_order=with_order)
    data_cols = [c for c in df.columns if c != ORDER]
    if null_missing:
        df = nulls_for_missing(df, data_cols)
    if snake_case:
        renamed = snake_case_columns(df.select(*data_cols))
        cols = [F.col(f"`{o}`").alias(n) for o, n in zip(data_cols, renamed.columns)]
        if with_order:
            cols.append(F.col(ORDER))
        df = df.select(*cols)
    return df


def read_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a clean lookup dimension (stores or campaigns)."""
    return read_parquet_table(spark, path, SCHEMAS[name])


def feed(spark: SparkSession, data_dir: str, name: str, **kwargs) -> DataFrame:
    """``read_feed`` for the table ``name`` under ``data_dir``."""
    return read_feed(spark, feed_path(spark, data_dir, name), name, **kwargs)


def dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``read_dimension`` for the table ``name`` under ``data_dir``."""
    return read_dimension(spark, table_path(data_dir, name), name)
